"""Stream sources over stored tables and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textlens.sources.tables import SCHEMAS, table_path

# Bytes of files per micro-batch
BATCH_BYTES = 256 << 20


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Read Parquet files as they arrive under ``path``, oldest first.

    A micro-batch takes waiting files up to ``max_bytes_per_trigger``, at least
    one, so its size is bounded and the number of batches grows with the data,
    not with the number of files.
    A table stored as a single file is streamed as a one-file folder.
    """
    reader = (spark.readStream.schema(schema)
              .option("maxBytesPerTrigger", max_bytes_per_trigger)
              .option("latestFirst", False))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    # A glob that matches only this file, under its folder as base path.
    pattern = name[:-1] + f"[{name[-1]}]"
    return reader.option("basePath", parent).parquet(f"{parent}/{pattern}")


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    return stream_parquet(spark, table_path(tables_dir, name), SCHEMAS[name], max_bytes_per_trigger)
