"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from textlens.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor
    costs no more than a reread and later steps don't compute it again."""
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node that can be reached. Links may repeat,
    point either way or join a node to itself; rows with a null are ignored.
    Nodes without a link to another node are not listed.

    Each pass hangs the neighbours of every node on the smallest one among
    them, first the larger neighbours, then the smaller ones, until all
    components are stars. Only links move between machines; a hub's links are
    reduced to one minimum per task before the shuffle, and joins on a hub
    are split by adaptive execution.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("a <> b").distinct())
    state = _state(edges)
    while state[0]:
        edges = saved(_hang_smaller(_hang_larger(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", "m")).distinct()
