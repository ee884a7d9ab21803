"""What reviewers of a category suddenly write about: terms on the rise, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions.dates import utc_month
from textlens.operators.terms import labelled
from textlens.plans.common import review_terms_table

BASE_MONTHS = 12
TOP_TERMS = 75
# stands for "any review" among the terms, which are never empty
ANY = ""


def monthly_reviews(rows: DataFrame) -> DataFrame:
    """``(category, month, term, n)``: distinct reviews that hold each term, and all of them under the empty term."""
    terms = F.explode(F.array_append(F.array_distinct("terms"), F.lit(ANY))).alias("term")
    return (labelled(rows).where(F.col("review_time").isNotNull())
            .select("category", utc_month("review_time").alias("month"), "review_id", terms)
            .groupBy("category", "month", "term").agg(F.count_distinct("review_id").alias("n")))


def emerging_terms(rows: DataFrame, k: int = TOP_TERMS, base_months: int = BASE_MONTHS, min_reviews: int = 2) -> DataFrame:
    """Per category and month, the ``k`` terms whose share of reviews rose most against the months before.

    The rise is the 2x2 chi-square of month against base. Terms in fewer than
    ``min_reviews`` reviews of the month, and months without a base, have no rank.
    """
    month_no = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("category", "term").orderBy(month_no).rangeBetween(-base_months, -1)
    counts = monthly_reviews(rows).withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
    sizes = counts.where(F.col("term") == ANY).select("category", "month", F.col("n").alias("n1"), F.col("base").alias("all_base"))
    # a month can lack a category that its base has, but never a term's category
    found = (counts.where((F.col("term") != ANY) & (F.col("n") >= min_reviews)).join(sizes, ["category", "month"])
             .select("category", "month", "term", "n", *[F.col(c).cast("double").alias(name) for c, name in
                                                         [("n", "a1"), ("base", "a0"), ("n1", "n1"), ("all_base", "n0")]]))
    a1, a0, n1, n0 = (F.col(c) for c in ("a1", "a0", "n1", "n0"))
    total, gap = n1 + n0, a1 * (n0 - a0) - a0 * (n1 - a1)
    rising = found.where((n0 > 0) & (a1 * n0 > a0 * n1)).withColumn(
        "chi2", total * gap * gap / ((a1 + a0) * (total - a1 - a0) * n1 * n0))
    order = Window.partitionBy("category", "month").orderBy(F.round("chi2", 6).desc(), "term")
    return (rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("category", "month", "rank", "term", F.col("n").alias("n_reviews"),
                    (a1 / n1).alias("share"), (a0 / n0).alias("base_share"), "chi2"))


def emerging_category_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 75 terms of each category and month that rose most against the twelve months before."""
    return emerging_terms(review_terms_table(spark, tables_dir, columns=("review_id", "review_text", "category", "review_time")))
