"""Upkeep of the category classifier: retrain it on new deliveries, and find labels that are probably wrong."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.stats import hash_fraction
from textlens.operators import metrics as M
from textlens.operators.category_model import CategoryModel
from textlens.operators.terms import labelled, nonempty, with_terms
from textlens.plans import classifier as C
from textlens.plans import ingest, tuning
from textlens.plans.common import review_terms_table, stop_words
from textlens.sources import review_lines as RL
from textlens.sources.state import JobState
from textlens.sources.tables import read_review_lines, read_reviews, read_stop_words

PERSIST = StorageLevel.MEMORY_AND_DISK
HELD_OUT_FROM = 0.8
AUDIT_FOLDS = 3


def delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, terms, split)`` of the delivery's labelled records with a term; equal lines share a split."""
    valid = ingest.checked_lines(spark, tables_dir).where(F.col("outcome") == "valid")
    records = with_terms(valid.select("value", *RL.parse_record(F.col("v"))), stop_words(spark, tables_dir))
    split = F.when(hash_fraction(C.SPLIT_SEED, "value") < HELD_OUT_FROM, "train").otherwise("test")
    return nonempty(labelled(records)).select("category", "terms", split.alias("split"))


def retrain_on_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved best model against one fitted anew with the delivery, judged on delivery rows that neither has seen.

    The better of the two is saved with this job; the tuning job's model stays as it is.
    """
    best = tuning.grid_search(spark, tables_dir).best
    trial, words = best["trial"], stop_words(spark, tables_dir)
    corpus = C.job_rows(spark, tables_dir).where(F.col("split") == "train").select("category", "terms", "split")
    delivery = delivery_rows(spark, tables_dir).persist(PERSIST)
    rows = corpus.unionByName(delivery.where(F.col("split") == "train"))
    held_out = delivery.where(F.col("split") == "test")
    models = {
        "saved": CategoryModel.load(spark, best["model"]),
        "retrained": tuning.fit_chain(spark, rows, words, trial["num_top_features"], trial["reg_param"], trial["max_iter"], trial["p"])}
    sizes = {"saved": corpus.count(), "retrained": rows.count()}
    scores = {name: M.weighted_f1(model.predict(held_out, ["category"]), "category", "predicted_category").first() for name, model in models.items()}
    f1 = {name: r["weighted_f1"] for name, r in scores.items()}
    kept = "retrained" if f1["retrained"] is not None and f1["retrained"] > f1["saved"] else "saved"
    inputs = {"reviews": read_reviews(spark, tables_dir), "stop_words": read_stop_words(spark, tables_dir), "lines": read_review_lines(spark, tables_dir)}
    state = JobState(spark, "retrained-classifier", inputs)
    state.publish("model", model=models[kept].save(state.new_path("model")), kept=kept, f1_test=f1)
    delivery.unpersist()
    return spark.createDataFrame([(name, sizes[name], scores[name]["n"], f1[name], name == kept) for name in models],
                                 "model string, n_train long, n_test long, f1_test double, is_kept boolean")


def audit_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled review's category as predicted by a classifier that never saw its text.

    ``margin_gap`` tells how far the prediction's margin is above that of the
    review's own category. Reviews that disagree are written by falling gap,
    for people to check.
    """
    text_hash = F.conv(F.substring(F.md5(F.concat(F.lit(f"{C.SPLIT_SEED}:"), "review_text")), 1, 8), 16, 10).cast("long")
    rows = nonempty(labelled(review_terms_table(spark, tables_dir))).select(
        "review_id", "category", "terms", (text_hash % AUDIT_FOLDS).cast("int").alias("fold")).persist(PERSIST)
    state, words = C.classifier_state(spark, tables_dir), stop_words(spark, tables_dir)
    path, review = state.new_path("label-audit"), state.new_path("labels-to-check")
    for fold in range(AUDIT_FOLDS):
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold).withColumn("split", F.lit("train"))
        if others.isEmpty():
            found = own.withColumns({"predicted_category": F.lit(None).cast("string"), "margin_gap": F.lit(None).cast("double")})
        else:
            model = tuning.fit_chain(spark, others, words, C.DEFAULT_K, C.DEFAULT_REG, C.DEFAULT_ITER)
            found = model.compare(own, ["review_id", "category", "fold"])
        found.select("review_id", "category", "fold", "predicted_category", "margin_gap").write.mode("append").parquet(path)
    rows.unpersist()
    audit = spark.read.parquet(path)
    audit.where(F.col("predicted_category") != F.col("category")).orderBy(F.desc("margin_gap")).write.parquet(review)
    state.publish("label-audit", all=path, to_check=review)
    return audit
