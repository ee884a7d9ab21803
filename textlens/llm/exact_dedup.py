"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row per
distinct text ever seen. New rows are reduced to distinct digests, matched with
the index by a sort-merge anti-join that leaves the index where it lies, and
appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from textlens.llm.components import saved
from textlens.llm.copies import remaining_rows


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class DigestIndex:
    """The index in ``folder``, which may be new or hold the texts of earlier deliveries.

    ``id_type`` is the type of the row ids and ``buckets`` the number of
    buckets; both must stay the same for one folder. Choose ``buckets`` so that
    one holds some million digests in the end.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "long", buckets: int = 16):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        # the catalogue only names the files, so a later session finds the same index under its own name
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")

    def entries(self) -> DataFrame:
        """``(digest, keep_id)``: every known text and the id of the row that stays."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Enter the texts of ``docs`` and return ``(doc_id, keep_id, group_size, kept, digest)`` for each row.

        Of equal texts that the index doesn't know, the row with the largest id
        stays; of repeated rows with that id, one. A text that the index knows
        keeps the row that brought it, so ``keep_id`` may lie in an earlier
        delivery, and adding the same rows again changes nothing.
        ``group_size`` counts the rows of ``docs`` with that text. A null text
        counts as empty; a null id loses against any other.
        """
        rows = saved(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))
                     .withColumn("row", F.monotonically_increasing_id()))
        groups = saved(rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")))
        new = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        (new.select("digest", F.col("last.doc_id").alias("keep_id")).repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)
        stays = saved(groups.join(self.entries().hint("merge"), "digest"))
        return _with_group(rows, stays).select(
            "doc_id", "keep_id", "group_size",
            (F.col("row").eqNullSafe(F.col("last.row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest")


def _with_group(rows: DataFrame, groups: DataFrame, most_large: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group, however large a group is.

    At most ``most_large`` groups can hold more than that share of all rows.
    They are broadcast, so their rows stay where they are; the others are
    joined by digest, and none of them is large.
    """
    large = F.col("group_size") > rows.count() / most_large
    found = rows.join(F.broadcast(groups.where(large).withColumnRenamed("digest", "large")), F.col("digest") == F.col("large"), "left")
    rest = found.where("large is null").select(*rows.columns).join(groups.where(~large), "digest")
    columns = [*rows.columns, "keep_id", "group_size", "last"]
    return found.where("large is not null").select(*columns).union(rest.select(*columns))


def without_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts ``index`` didn't know, one for each text, with all their columns.

    Adds them to the index.
    """
    decided = index.add(docs, id_col, text_col).select(F.col("doc_id").alias("id"), F.col("digest").alias("key"), F.col("kept").alias("stays"))
    return remaining_rows(docs, decided, F.col(id_col), text_digest(F.col(text_col)))
