"""A table that a stream keeps current by adding small batches of partial results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Every so many batches the whole table is written once, so that a reader merges few batches.
WHOLE_EVERY = 32


class MergedTable:
    """One row per key, merged from the batches that hold the key.

    ``merge`` names the aggregate that joins partial values of each column; it
    must not depend on their order (a sum or a maximum). Each batch replaces
    its own partition, so one that runs again after a failure changes nothing,
    and writes only the keys that it holds.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], merge: dict[str, Callable[[str], Column]]):
        self.spark, self.path, self.keys, self.merge = spark, path, list(keys), merge

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[f(c).alias(c) for c, f in self.merge.items()])

    def _before(self, batch_id: int) -> DataFrame:
        """What the batches before ``batch_id`` hold, from the last one with the whole table on."""
        whole = batch_id // WHOLE_EVERY * WHOLE_EVERY - 1
        return self.spark.read.parquet(self.path).where(F.col("batch_id").between(whole, batch_id - 1)).drop("batch_id")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Merge ``batch``, which has the table's columns and any number of rows per key."""
        changed = batch.select(*self.keys, *self.merge)
        if (batch_id + 1) % WHOLE_EVERY == 0:
            changed = self._before(batch_id).select(changed.columns).unionByName(changed)
        self._merged(changed).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        last = self.spark.read.parquet(self.path).agg(F.max("batch_id")).first()[0]
        return self._merged(self._before(0 if last is None else last + 1))
