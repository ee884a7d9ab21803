"""Exact top-k search by inner product over vectors, with two cover trees at a time."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

LEAF, FANOUT = 64, 8


@dataclass
class Node:
    """Rows ``start`` to ``end`` of a block lie within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    length: float
    radius: float
    children: list[Node]


def cover_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """A cover tree over the rows, and the order of rows in which each node is one slice.

    A node's children are centred on points picked farthest-first, so they lie
    apart by at least the distance within which they cover the rest.
    """
    order = np.arange(len(vectors))

    def build(start: int, end: int, centre: np.ndarray) -> Node:
        rows = vectors[order[start:end]].astype(np.float64)
        away = np.sqrt(((rows - centre) ** 2).sum(axis=1))
        node = Node(start, end, centre, float(np.sqrt((centre**2).sum())), float(away.max()), [])
        if end - start > LEAF and node.radius > 0:
            nearest, owner, centres = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=np.int64), []
            pick = int(away.argmax())
            for n in range(FANOUT):
                centres.append(rows[pick])
                distance = ((rows - rows[pick]) ** 2).sum(axis=1)
                owner[distance < nearest] = n
                nearest = np.minimum(nearest, distance)
                pick = int(nearest.argmax())
                if nearest[pick] == 0:
                    break
            order[start:end] = order[start:end][np.argsort(owner, kind="stable")]
            at = start
            for n, size in enumerate(np.bincount(owner, minlength=len(centres))):
                if size:
                    node.children.append(build(at, at + int(size), centres[n]))
                    at += int(size)
        return node

    return build(0, len(vectors), vectors.astype(np.float64).mean(axis=0)), order


@dataclass
class Best:
    """The k best scores of each query so far, best first, ties by smaller id."""

    scores: np.ndarray
    ids: np.ndarray

    def add(self, queries: slice, query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        worst = self.scores[queries, -1:]
        hits = (scores >= worst) & (query_ids[:, None] != ids)
        for row in np.flatnonzero(hits.any(axis=1)):
            hit, at = hits[row], queries.start + row
            s, i = np.append(self.scores[at], scores[row, hit]), np.append(self.ids[at], ids[hit])
            first = np.lexsort((i, -s))[:self.scores.shape[1]]
            self.scores[at], self.ids[at] = s[first], i[first]


def search(queries: tuple, data: tuple, k: int) -> Best:
    """Traverse both trees together. By the covering radii no product between
    two nodes exceeds ``c·d + r|d| + s|c| + rs``; a pair of nodes whose bound is
    below the worst k-th score of its queries is skipped."""
    q_root, q_ids, q_vectors = queries
    d_root, d_ids, d_vectors = data
    best = Best(np.full((len(q_ids), k), -np.inf), np.full((len(q_ids), k), np.iinfo(np.int64).max))
    q_vectors, d_vectors = q_vectors.astype(np.float64), d_vectors.astype(np.float64)

    def bound(q: Node, d: Node) -> float:
        value = float(q.centre @ d.centre) + q.radius * d.length + d.radius * q.length + q.radius * d.radius
        return value + 1e-9 * abs(value) + 1e-6

    def visit(q: Node, d: Node, limit: float) -> None:
        if limit < best.scores[q.start:q.end, -1].min():
            return
        if not q.children and not d.children:
            part = slice(q.start, q.end)
            best.add(part, q_ids[part], q_vectors[part] @ d_vectors[d.start:d.end].T, d_ids[d.start:d.end])
            return
        split_query = q.children and (not d.children or q.radius > d.radius)
        pairs = [(q_, d) for q_ in q.children] if split_query else [(q, d_) for d_ in d.children]
        for limit, _, pair in sorted(((bound(*p), n, p) for n, p in enumerate(pairs)), key=lambda x: -x[0]):
            visit(*pair, limit)

    visit(q_root, d_root, bound(q_root, d_root))
    return best


def _blocks(rows: DataFrame, count: int, name: str) -> DataFrame:
    """``(dimensions, name, tree)``: the rows dealt evenly over ``count`` blocks, each as one indexed row."""

    def index(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = np.floor(np.stack(frame["vector"]) * frame["scale"].iloc[0])
        root, order = cover_tree(vectors)
        small = np.int16 if np.abs(vectors).max(initial=0) < 2**15 else np.float64
        tree = pickle.dumps((root, frame["id"].to_numpy()[order], vectors[order].astype(small)))
        return pd.DataFrame({"dimensions": [frame["dimensions"].iloc[0]], name: [frame["block"].iloc[0]], "tree": [tree]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
    return dealt.groupBy("dimensions", "block").applyInPandas(index, f"dimensions int, {name} long, tree binary")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: float = 256.0, block_rows: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product for each query row.

    Components are floor(``scale`` * x); products are exact while they stay
    below 2**53. Candidates are all rows but the query's own, ties go to the
    smaller id. Rows without an id, and vectors that are null, empty or hold
    null or non-finite components take no part. Only vectors of the same length are compared.

    Queries and data lie in blocks of some ``block_rows`` rows, each with its
    own tree. Every query block meets every data block, and only the k best of
    each query leave a task.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & usable)
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("dimensions"),
                    F.lit(float(scale)).alias("scale"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    asking = rows.where("asks")
    sizes = rows.agg(F.count("*").alias("data"), F.count_if("asks").alias("queries")).first()
    parts = 1 + sizes["data"] // block_rows
    data = _blocks(rows, parts, "data_block")
    queries = (_blocks(asking, 1 + sizes["queries"] // block_rows, "query_block")
               .select("dimensions", F.col("tree").alias("query_tree"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("data_block")))

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for query_tree, tree in zip(frame["query_tree"], frame["tree"]):
                asked = pickle.loads(query_tree)
                best = search(asked, pickle.loads(tree), k)
                found = np.isfinite(best.scores)
                yield pd.DataFrame({"query_id": np.repeat(asked[1], found.sum(axis=1)), "vec_id": best.ids[found],
                                    "score": best.scores[found].astype(np.int64)})

    # Spark's size estimate doesn't count the copies of the query trees; without the hint it may broadcast them all through the driver
    place = [parts, "dimensions", "data_block"]
    scored = queries.repartition(*place).hint("merge").join(data.repartition(*place), ["dimensions", "data_block"]).select("query_tree", "tree").mapInPandas(pairs, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
