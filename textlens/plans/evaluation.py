"""The evaluation measure on a rule-based stand-in predictor.

Support-weighted F1 is the score the classifier jobs report. A stand-in
predictor (each product's most frequent category) gives the measure a
baseline that needs no training: per-class scores, confusion counts and the
weighted F1 itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import metrics as M
from textlens.sources.tables import read_reviews


def _product_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = read_reviews(spark, tables_dir).select("product_id", "category")
    return M.majority_confusion(reviews, "product_id", "category")


def confusion_counts_product_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per true and predicted category of the product-majority predictor."""
    return _product_confusion(spark, tables_dir).select(
        F.col("true_class").alias("true_category"),
        F.col("predicted_class").alias("predicted_category"), "n_rows")


def per_class_scores_product_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category support, TP, FP, FN, precision, recall and F1."""
    scores = M.scores_from_confusion(_product_confusion(spark, tables_dir))
    return scores.select(F.col("class").alias("category"), "support", "tp", "fp", "fn",
                         "precision", "recall", "f1")


def weighted_f1_product_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows evaluated, support-weighted F1 and accuracy of the predictor."""
    scores = M.scores_from_confusion(_product_confusion(spark, tables_dir))
    return M.weighted_from_scores(scores)
