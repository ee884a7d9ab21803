"""Session-level helpers: where jobs keep their files, and input spreading."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, models, logs and streaming
    checkpoints under it, so every executor can read them after a failure
    and a rerun can resume from them. When the setting is absent and Spark
    runs in local mode, one fixed folder under the system temporary folder
    is used (and registered for RDD checkpoints), so reruns on the same
    machine still find earlier results. On a cluster an absent setting is an
    error: a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = os.path.join(tempfile.gettempdir(), "textlens-checkpoint")
    os.makedirs(folder, exist_ok=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over one set of inputs, under the checkpoint root.

    The folder name carries a digest of the input paths, so a rerun over the
    same tables finds what an earlier run saved (a model, a trial log) and a
    run over other tables does not.
    """
    digest = hashlib.sha1("\n".join(os.path.abspath(p) if "://" not in p else p
                                    for p in inputs).encode()).hexdigest()[:12]
    root = checkpoint_root(spark)
    return f"{root}/textlens/{job}-{digest}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return path


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a scan at least one partition per core before heavy row work.

    A table stored as one large file with one row group reads as a single
    partition, which would tokenise the whole corpus in one task. Inputs that
    already arrive in many partitions (the normal case for large tables) are
    left alone, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


# Upper bound for broadcasting a measured table; beyond it a join stays a
# shuffle join, which adaptive execution can still split when keys are skewed.
BROADCAST_LIMIT_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured size is below ``max_bytes``.

    The size is measured, not estimated: one aggregation counts the rows and
    the bytes of every string column. Use it on small model tables that are
    cached anyway (a vocabulary, a label table), so the measurement is cheap.
    """
    from pyspark.sql import functions as F
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    width = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in strings), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).collect()[0]
    size = 32 * row["n"] + (row["b"] or 0)
    return F.broadcast(df) if size <= max_bytes else df
