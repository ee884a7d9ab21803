"""Readers for the review tables, always with an explicit schema.

No reader infers a schema: inference costs an extra pass over the input and
can change type when the data changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.IntegerType())),
    T.StructField("review_text", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("review_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
])

REVIEW_LINES_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
])

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

TRIAL_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("trial_no", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("num_top_features", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("f1_train", T.DoubleType()),
    T.StructField("f1_val", T.DoubleType()),
    T.StructField("runtime_training", T.IntegerType()),
    T.StructField("runtime_train_pred", T.IntegerType()),
    T.StructField("runtime_train_val", T.IntegerType()),
    T.StructField("runtime_train_eval", T.IntegerType()),
])

CORPUS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("category", T.StringType()),
])

MARKET_REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("category", T.StringType()),
])

SCHEMAS = {
    "market_reviews": MARKET_REVIEWS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "review_lines": REVIEW_LINES_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "trial_log": TRIAL_LOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the review tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def read_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines")


def read_trial_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trial_log")


def as_corpus(reviews: DataFrame, key: str = "review_id", text: str = "review_text",
              category: str = "category") -> DataFrame:
    """Project a review table onto the corpus shape ``(doc_id, text, category)``.

    Every row is kept, repeats and unlabelled rows included. Null text becomes
    the empty string; text and category are otherwise unchanged.
    """
    return reviews.select(
        F.col(key).cast("long").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.col(category).cast("string").alias("category"),
    )


def stop_word_set(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Each distinct stop word once, compared exactly."""
    return stop_words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()


# Fields of a JSON-lines review record that the text jobs read.
JSON_REVIEW_SCHEMA = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("productID", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("category", T.StringType()),
])


def read_json_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Review JSON-lines files as the corpus ``(doc_id, text, category)``.

    The schema is declared, so no inference pass runs; lines that do not
    parse give null fields (use the review-line ingest to validate and
    quarantine them instead). The files carry no key, so ``doc_id`` is
    assigned from the scan position: unique, but tied to how the files are
    split, so write the corpus once and reuse the written table.
    """
    raw = spark.read.schema(JSON_REVIEW_SCHEMA).option("mode", "PERMISSIVE").json(path)
    return raw.select(F.monotonically_increasing_id().alias("doc_id"),
                      F.coalesce("reviewText", F.lit("")).alias("text"), "category")


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """A word-per-line stop-list file as distinct words."""
    return spark.read.text(path).select(F.col("value").alias("word")).where(
        F.col("word") != "").distinct()
