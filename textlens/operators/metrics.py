"""Classification metrics from predictions, as DataFrame aggregations.

Predictions are first reduced to a confusion table (one row per true and
predicted class pair, with partial aggregation before the shuffle); all
per-class and weighted scores are arithmetic on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.stats import safe_ratio


def confusion_counts(predictions: DataFrame, true_col: str, pred_col: str,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Rows per (true class, predicted class), per ``keys`` group."""
    return (predictions.groupBy(*keys, F.col(true_col).alias("true_class"),
                                F.col(pred_col).alias("predicted_class"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def class_scores(predictions: DataFrame, true_col: str, pred_col: str,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Support, TP, FP, FN, precision, recall and F1 per class.

    One row per class that is true or predicted for some row; a ratio whose
    denominator is 0 is 0.
    """
    return scores_from_confusion(confusion_counts(predictions, true_col, pred_col, keys), keys)


def scores_from_confusion(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per-class scores from a confusion table ``(true_class, predicted_class, n_rows)``."""
    hit = F.when(F.col("true_class").eqNullSafe(F.col("predicted_class")), F.col("n_rows")).otherwise(0)
    by_true = counts.groupBy(*keys, F.col("true_class").alias("class")).agg(
        F.sum("n_rows").alias("support"), F.sum(hit).alias("tp")).alias("t")
    by_pred = counts.groupBy(*keys, F.col("predicted_class").alias("class")).agg(
        F.sum("n_rows").alias("predicted")).alias("p")
    on = [F.col(f"t.{k}").eqNullSafe(F.col(f"p.{k}")) for k in (*keys, "class")]
    joined = by_true.join(by_pred, on, "full")
    out = joined.select(
        *[F.coalesce(F.col(f"t.{k}"), F.col(f"p.{k}")).alias(k) for k in keys],
        F.coalesce(F.col("t.class"), F.col("p.class")).alias("class"),
        F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support"),
        F.coalesce(F.col("tp"), F.lit(0)).cast("long").alias("tp"),
        F.coalesce(F.col("predicted"), F.lit(0)).cast("long").alias("predicted"))
    out = (out.withColumn("fp", F.col("predicted") - F.col("tp"))
           .withColumn("fn", F.col("support") - F.col("tp")))
    return out.select(
        *keys, "class", "support", "tp", "fp", "fn",
        safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
        safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def weighted_f1(predictions: DataFrame, true_col: str, pred_col: str,
                keys: Sequence[str] = ()) -> DataFrame:
    """``n``, support-weighted F1 and accuracy per ``keys`` group.

    Weighted F1 is the sum over true classes of (class rows / n) times the
    class F1; it is neither macro nor micro F1.
    """
    return weighted_from_scores(class_scores(predictions, true_col, pred_col, keys), keys)


def weighted_from_scores(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``n``, weighted F1 and accuracy from per-class scores."""
    return scores.groupBy(*keys).agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("long").alias("n"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"))


def majority_confusion(df: DataFrame, group: str, target: str) -> DataFrame:
    """Confusion table of predicting each ``group``'s most frequent ``target``.

    The stand-in predictor gives every row of a group the group's most
    frequent non-null target (ties by the smaller value). Rows are counted
    per (group, target) first, with partial aggregation, so a group holding
    a large share of all rows reaches the window as one row per distinct
    target; the confusion table is then a sum over those counts, with no
    join back to the rows.
    """
    counts = (df.where(F.col(target).isNotNull())
              .groupBy(group, target).agg(F.count(F.lit(1)).alias("n")))
    order = (Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(target).asc())
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    with_majority = counts.withColumn("majority", F.first(target).over(order))
    return (with_majority.groupBy(F.col(target).alias("true_class"),
                                  F.col("majority").alias("predicted_class"))
            .agg(F.sum("n").cast("long").alias("n_rows")))
