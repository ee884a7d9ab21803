"""Streaming versions of the counting, ranking, ingest and scoring jobs.

Each job reads its table as a stream of arriving files, keeps a checkpoint
in a job folder under ``spark.checkpoint.dir`` and writes its result table
idempotently, so a stop and restart at any point neither loses nor repeats
input. Run to completion with an available-now trigger, the result equals
the batch job over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.dates import utc_month
from textlens.operators import association as assoc
from textlens.operators import metrics as M
from textlens.operators.terms import labelled, nonempty, term_totals, with_terms
from textlens.plans.classifier import with_split
from textlens.plans.common import stop_words
from textlens.plans.term_ranking import TOP_TERMS
from textlens.plans.tuning import best_model
from textlens.session import job_folder, spread
from textlens.sources import review_lines as RL
from textlens.streaming.merged_table import MergedTable
from textlens.streaming.sources import stream_table


def term_counts_table(spark: SparkSession, path: str) -> MergedTable:
    """Documents and occurrences per (category, term); a null term stands for all reviews of the category."""
    return MergedTable(spark, path, ["category", "term"], {"documents": F.sum, "occurrences": F.sum})


def term_counts(reviews: DataFrame, words: list[str]) -> DataFrame:
    """What some reviews add to the table of term counts."""
    rows = labelled(with_terms(spread(reviews.select("review_text", "category")), words))
    sizes = rows.groupBy("category").agg(F.count(F.lit(1)).alias("documents"))
    return term_totals(rows, keys=("category",)).unionByName(
        sizes.withColumns({"term": F.lit(None).cast("string"), "occurrences": F.lit(0).cast("long")}))


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_category_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category term counts kept current as reviews arrive; a batch writes only the terms it holds."""
    folder, words = job_folder(spark, "stream-counts", tables_dir), stop_words(spark, tables_dir)
    table = term_counts_table(spark, f"{folder}/counts")
    reviews = stream_table(spark, tables_dir, "reviews")
    _run(reviews.writeStream.foreachBatch(lambda batch, batch_id: table.add(term_counts(batch, words), batch_id)), f"{folder}/checkpoint")
    return table.read().where(F.col("term").isNotNull())


def stream_rank_category_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term ranking, worked out again from the current counts after every batch."""
    folder, words = job_folder(spark, "stream-ranking", tables_dir), stop_words(spark, tables_dir)
    table, ranked = term_counts_table(spark, f"{folder}/counts"), f"{folder}/ranking"

    def write(batch: DataFrame, batch_id: int) -> None:
        table.add(term_counts(batch, words), batch_id)
        counts = table.read().persist()
        pairs = counts.where(F.col("term").isNotNull()).select("term", "category", F.col("documents").alias("a"))
        sizes = counts.where(F.col("term").isNull()).select("category", F.col("documents").alias("C"))
        sizes = sizes.withColumn("N", F.sum("C").over(assoc.Window.partitionBy()))
        cells = assoc.contingency_from_counts(pairs, sizes, "document")
        assoc.top_terms(assoc.with_chi_square(cells), TOP_TERMS).write.mode("overwrite").parquet(ranked)
        counts.unpersist()

    reviews = stream_table(spark, tables_dir, "reviews")
    _run(reviews.writeStream.foreachBatch(write), f"{folder}/checkpoint")
    return spark.read.parquet(ranked)


def stream_current_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every review, and how often it arrived, whatever the order of arrival.

    Of versions with the same time, the greater text counts, then the greater
    category; nulls are lowest.
    """
    folder = job_folder(spark, "stream-current-reviews", tables_dir)
    table = MergedTable(spark, f"{folder}/reviews", ["review_id"], {"latest": F.max, "n_arrivals": F.sum})

    def write(batch: DataFrame, batch_id: int) -> None:
        version = F.struct("ingested_at", "review_text", "category")
        table.add(batch.select("review_id", version.alias("latest"), F.lit(1).cast("long").alias("n_arrivals")), batch_id)

    reviews = stream_table(spark, tables_dir, "reviews")
    _run(reviews.writeStream.foreachBatch(write), f"{folder}/checkpoint")
    return table.read().select("review_id", "latest.*", "n_arrivals")


def stream_ingest_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, parse, quarantine and append raw lines as their files arrive.

    Each micro-batch writes its valid rows and its rejected lines into its
    own ``batch_id`` partition, replacing that partition, so a batch that
    runs again after a failure overwrites its earlier partial output instead
    of adding to it. Each batch has 2^40 document keys of its own.
    """
    folder = job_folder(spark, "stream-ingest", tables_dir)
    corpus, quarantine = f"{folder}/corpus", f"{folder}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = RL.with_outcome(batch).persist()
        RL.parsed_records(checked, batch_id << 40).write.mode("overwrite").parquet(f"{corpus}/batch_id={batch_id}")
        RL.rejects(checked).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        checked.unpersist()

    lines = stream_table(spark, tables_dir, "review_lines")
    _run(lines.writeStream.foreachBatch(write), f"{folder}/checkpoint")
    return spark.read.schema(RL.PARSED_SCHEMA).parquet(corpus).select(*RL.PARSED_SCHEMA.fieldNames())


def stream_score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a category for every arriving review with the tuned model.

    The model is loaded once when the stream starts and applied to each
    micro-batch; each batch's predictions replace that batch's partition of
    the prediction table, so a batch that runs again after a failure does
    not add rows twice.
    """
    model, words = best_model(spark, tables_dir), stop_words(spark, tables_dir)
    folder = job_folder(spark, "stream-scoring", tables_dir)
    table = f"{folder}/predictions"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_terms(spread(batch.select("review_id", "review_text", "ingested_at", "category")), words)
        scored = model.predict(rows, ["review_id", "ingested_at", "category"]).drop("prediction")
        scored.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    reviews = stream_table(spark, tables_dir, "reviews")
    _run(reviews.writeStream.foreachBatch(write), f"{folder}/checkpoint")
    return spark.read.parquet(table).select("review_id", "ingested_at", "category",
                                            "predicted_category")


def stream_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the tuned model predicts each month's reviews, kept current as they arrive.

    Judged are the reviews of the validation and test splits. The table holds
    the month's confusion counts, from which its weighted F1 follows, so late
    reviews change their own month.
    """
    model, words = best_model(spark, tables_dir), stop_words(spark, tables_dir)
    folder = job_folder(spark, "stream-quality", tables_dir)
    table = MergedTable(spark, f"{folder}/confusion", ["month", "true_class", "predicted_class"], {"n_rows": F.sum})

    def write(batch: DataFrame, batch_id: int) -> None:
        reviews = spread(batch.select("review_id", "review_text", "review_time", "category"))
        rows = with_split(nonempty(labelled(with_terms(reviews, words))))
        judged = rows.where(F.col("split") != "train").withColumn("month", utc_month("review_time"))
        found = model.predict(judged, ["month", "category"])
        table.add(M.confusion_counts(found, "category", "predicted_category", ["month"]), batch_id)

    reviews = stream_table(spark, tables_dir, "reviews")
    _run(reviews.writeStream.foreachBatch(write), f"{folder}/checkpoint")
    scores = M.scores_from_confusion(table.read(), ["month"])
    return scores.groupBy("month").agg(F.sum("support").alias("n_reviews"), F.sum("tp").alias("n_correct"),
                                       (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("f1"))
