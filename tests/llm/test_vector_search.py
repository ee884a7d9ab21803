import math
import random

import pytest
from pyspark.sql import functions as F

from textlens.llm import vector_search


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_equals_brute_force_with_ties_and_odd_vectors(spark, block_rows):
    rng = random.Random(block_rows)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in centres[i % 4]]) for i in range(300)]
    rows += [(300 + i, [0.5] * 6) for i in range(200)] + [(600, None), (610, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (620, [math.inf] * 6), (630, [math.nan] * 6), (None, [9.0] * 6)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, block string")
    got = {}
    for r in vector_search.top_k(vectors, F.col("vec_id") % 10 == 0, block_rows=block_rows).collect():
        got.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:500]}
    assert got.keys() == {i for i in whole if i % 10 == 0}
    for q, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert sorted(found) == [(n + 1, *s) for n, s in enumerate(scores[:5])]


def test_fewer_rows_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    got = vector_search.top_k(vectors, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 1, 131072), (2, 2, -65536)]
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).count() == 0
    assert vector_search.top_k(vectors, F.lit(False)).count() == 0


def test_copies_of_query_trees_are_not_broadcast(spark):
    vectors = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 10 == 0, block_rows=100)
    assert len(found.collect()) == 1500
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_nodes_cover_their_rows():
    import numpy as np

    vectors = np.random.default_rng(1).normal(size=(900, 5))
    root, order = vector_search.cover_tree(vectors)
    nodes = [root]
    for node in nodes:
        away = np.linalg.norm(vectors[order[node.start:node.end]] - node.centre, axis=1)
        assert away.max() <= node.radius + 1e-9
        assert not node.children or (node.children[0].start, node.children[-1].end) == (node.start, node.end)
        nodes += node.children
    assert sorted(order) == list(range(900)) and len(nodes) > 10
