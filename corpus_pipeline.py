"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes ``(spark, docs, tables_dir)``; its result is
written as Parquet and read again as the next one's ``docs``, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from textlens.llm import language_id, line_dedup, near_duplicates, packing, personal_data
from textlens.session import checkpoint_root


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text and, if it has one, a character count that fits it."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _small_batches(spark: SparkSession) -> None:
    """Hand documents to Python some hundred at a time. Texts are long, and the
    default of 10,000 rows fills each worker with as many of them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language. Those without letters, and those that
    two languages fit about equally, go. Where no document has a ``lang`` to
    learn from, none can be judged and all stay."""
    _small_batches(spark)
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs
    found = language_id.language(model, F.col("text"))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where((F.col("found.lang") != language_id.UNDETERMINED) & ~F.col("found.ambiguous")).select("row.*")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return _with_text(line_dedup.remove_boilerplate(docs).select(*docs.columns), F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    _small_batches(spark)
    return near_duplicates.one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    _small_batches(spark)
    return _with_text(docs, personal_data.redacted(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens and their place in training sequences, which
    :func:`textlens.llm.packing.sequences` joins."""
    _small_batches(spark)
    return packing.packed_documents(docs, packing.default_tokenizer_file())


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", cut_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _finished(spark: SparkSession, folder: str, number: int) -> str | None:
    """Where an earlier run wrote the whole result of a stage."""
    mark, files = _path(spark, f"{folder}/{number}-*/_SUCCESS")
    found = files.globStatus(mark)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage is written below ``folder``. A run that was stopped goes on after
    its last finished stage if it is started again with the same folder, which
    must belong to the same documents. Without one, the run takes a new folder
    and removes each stage's copy of the corpus once the next is complete.
    """
    resumable = folder is not None
    folder = folder or f"{checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs, previous = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        written = _finished(spark, folder, number) if resumable else None
        if not written:
            written = f"{folder}/{number}-{uuid.uuid4().hex}"
            stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if previous and not resumable:
            path, files = _path(spark, previous)
            files.delete(path, True)
        previous = written
    return docs
