"""Removal of single rows that a deduplication has decided on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from textlens.llm.components import saved
from textlens.session import broadcast_if_small

# a list of rows to remove up to this size goes to every executor, so that the texts stay where they are
LIST_BYTES = 16 << 20


def remaining_rows(docs: DataFrame, decided: DataFrame, row_id: Column, row_key: Column) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    ``decided`` has ``(id, key, stays)`` for each row of ``docs``, where ``id``
    and ``key`` equal ``row_id`` and ``row_key``. Rows that share both are
    copies of each other: as they can't be told apart, one of them is returned
    if any stays.

    Only the list of rows that go is joined with the texts. It is broadcast if
    its measured size allows it.
    """
    listed = saved(decided.groupBy("id", "key").agg(F.count_if("stays").alias("stay"), F.count("*").alias("n")).where("stay = 0 or n > 1"))
    rows = docs.select(F.struct("*").alias("row"), row_id.alias("id"), row_key.alias("key"))

    def matching(some: DataFrame, how: str) -> DataFrame:
        named = some.select(F.col("id").alias("listed_id"), F.col("key").alias("listed_key"))
        return rows.join(broadcast_if_small(named, LIST_BYTES), F.col("id").eqNullSafe(F.col("listed_id"))
                         & F.col("key").eqNullSafe(F.col("listed_key")), how)

    untouched = matching(listed, "left_anti")
    repeated = listed.where("stay > 0")
    if repeated.isEmpty():
        return untouched.select("row.*")
    return untouched.union(matching(repeated, "left_semi").dropDuplicates(["id", "key"])).select("row.*")
