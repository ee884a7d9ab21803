"""Multinomial naive Bayes over all terms: the yardstick for the SVMs, on the same splits."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import metrics as M
from textlens.operators.category_model import CategoryModel
from textlens.operators.terms import term_totals
from textlens.plans import classifier as C


def fit(train: DataFrame) -> CategoryModel | None:
    """A model whose margins are log probabilities with add-one smoothing; None without rows.

    Its coefficients stay a table, one row for each term of ``train``, however many there are.
    """
    sizes = {r["category"]: r["n"] for r in train.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    categories = sorted(sizes)
    counts = term_totals(train, keys=("category",)).groupBy("term").agg(*[
        F.sum(F.when(F.col("category") == c, F.col("occurrences")).otherwise(0)).alias(f"k{i}") for i, c in enumerate(categories)])
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    n_terms, *totals = counts.agg(F.count(F.lit(1)), *[F.sum(f"k{i}") for i in range(len(categories))]).first()
    weights = F.array(*[F.log((F.col(f"k{i}") + 1) / F.lit(float(total + n_terms))) for i, total in enumerate(totals)])
    n_rows = sum(sizes.values())
    return CategoryModel(counts.select("term", F.lit(1.0).alias("idf"), weights.alias("coefficients")), categories,
                         [math.log(sizes[c] / n_rows) for c in categories], None, n_terms)


def predict(model: CategoryModel, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, predicted_category, score)``. Scores count as equal at six decimals; the first name wins then."""
    best = F.array_max(F.transform("margins", lambda m, i: F.struct(F.round(m, 6), (-i).alias("place"), m.alias("score"))))
    names = F.array(*[F.lit(c) for c in model.categories])
    found = model.margins(rows, keys).withColumn("best", best)
    return found.select(*keys, F.element_at(names, 1 - F.col("best.place")).alias("predicted_category"), "best.score")


def naive_bayes_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category and log score of every validation and test review.

    The model and its weighted F1 on both splits are saved with the
    classifier's other results.
    """
    rows = C.job_rows(spark, tables_dir)
    held_out = rows.where(F.col("split").isin("validation", "test"))
    model = fit(rows.where(F.col("split") == "train"))
    if model is None:
        return held_out.select("review_id", "split", "category", F.lit(None).cast("string").alias("predicted_category"),
                               F.lit(None).cast("double").alias("score"))
    state = C.classifier_state(spark, tables_dir)
    saved = model.save(state.new_path("naive-bayes"))
    model.terms.unpersist()
    found = predict(CategoryModel.load(spark, saved), held_out, ["review_id", "split", "category"]).persist(StorageLevel.MEMORY_AND_DISK)
    f1 = {r["split"]: r["weighted_f1"] for r in M.weighted_f1(found, "category", "predicted_category", ["split"]).collect()}
    state.publish("naive-bayes", model=saved, weighted_f1=f1)
    return found
