"""Per-category term association: contingency tables, chi-square, top terms.

The plan is scan -> tokenise -> explode -> aggregate per (term, category)
-> window by term for term totals -> join the small category table ->
chi-square -> top-k window per category. The top-k filter on ``row_number``
becomes a ``WindowGroupLimit``, which keeps only k rows per category on each
map task before the shuffle, so a dominant category does not pile all its
pairs onto one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.stats import chi_square_2x2
from textlens.operators.terms import labelled

COUNTINGS = ("document", "occurrence")


def pair_counts(df: DataFrame, counting: str = "document") -> DataFrame:
    """``a`` per observed (term, category) pair over labelled rows.

    ``counting="document"`` counts rows containing the term;
    ``counting="occurrence"`` counts occurrences.
    """
    if counting not in COUNTINGS:
        raise ValueError(f"counting must be one of {COUNTINGS}")
    terms = F.array_distinct("terms") if counting == "document" else F.col("terms")
    exploded = labelled(df).select("category", F.explode(terms).alias("term"))
    return exploded.groupBy("term", "category").agg(F.count(F.lit(1)).alias("a"))


def category_counts(df: DataFrame) -> DataFrame:
    """``C`` per category and ``N``, the number of labelled rows.

    Rows without terms count too. ``N`` is summed over the category table,
    which has one row per class.
    """
    counts = labelled(df).groupBy("category").agg(F.count(F.lit(1)).alias("C"))
    return counts.withColumn("N", F.sum("C").over(Window.partitionBy()))


def contingency(df: DataFrame, counting: str = "document") -> DataFrame:
    """The 2x2 table of every observed (term, category) pair.

    Columns ``term, category, a, T, C, N, n11, n10, n01, n00``. In document
    mode ``n00 = N - T - C + a`` and the cells sum to ``N``. In occurrence
    mode ``a`` and ``T`` count occurrences while ``C`` and ``N`` count rows,
    and ``n00 = N - T - C - a``, which can be negative.
    """
    return contingency_from_counts(pair_counts(df, counting), category_counts(df), counting)


def contingency_from_counts(pairs: DataFrame, categories: DataFrame,
                            counting: str = "document") -> DataFrame:
    """The 2x2 tables from pair counts ``(term, category, a)`` and category
    sizes ``(category, C, N)``; shared by the batch and streaming jobs."""
    # T is summed from the pair counts rather than recounted from the text.
    pairs = pairs.withColumn("T", F.sum("a").over(Window.partitionBy("term")))
    joined = pairs.join(categories, "category")
    sign = 1 if counting == "document" else -1
    return joined.select(
        "term", "category", "a", "T", "C", "N",
        F.col("a").alias("n11"),
        (F.col("T") - F.col("a")).alias("n10"),
        (F.col("C") - F.col("a")).alias("n01"),
        (F.col("N") - F.col("T") - F.col("C") + F.lit(sign) * F.col("a")).alias("n00"),
    )


def chi_square_scores(df: DataFrame, counting: str = "document") -> DataFrame:
    """Chi-square per observed pair, unranked; null on a zero denominator."""
    return with_chi_square(contingency(df, counting))


def with_chi_square(cells: DataFrame) -> DataFrame:
    return cells.withColumn("chi2", chi_square_2x2("n11", "n10", "n01", "n00", total="N"))


def top_terms(scores: DataFrame, k: int = 75, decimals: int = 6) -> DataFrame:
    """The ``k`` highest-scoring terms per category.

    Scores are compared rounded to ``decimals`` places, ties broken by term in
    code-point order, so equal scores rank the same way on every run and every
    partitioning. Null scores are left out.
    """
    order = Window.partitionBy("category").orderBy(
        F.round("chi2", decimals).desc(), F.col("term").asc())
    return (scores.where(F.col("chi2").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("category", "rank", "term", "chi2"))


def merged_dictionary(ranking: DataFrame) -> DataFrame:
    """Distinct union of every category's ranked terms, with how many rank it."""
    return ranking.groupBy("term").agg(F.count_distinct("category").cast("int").alias("n_categories"))


def report_lines(ranking: DataFrame, decimals: int = 6) -> DataFrame:
    """The term report as ``(line_no, line)`` rows.

    One line per category in code-point order: the category, then
    ``term:score`` pairs in rank order. A last line lists the distinct ranked
    terms in code-point order. The report holds at most ``k`` terms per
    category, so gathering each line's terms into one array is bounded by k.
    """
    fmt = f"%s:%.{decimals}f"
    per_category = (ranking.groupBy("category")
                    .agg(F.sort_array(F.collect_list(F.struct("rank", "term", "chi2"))).alias("r"))
                    .select(F.lit(0).alias("section"), F.col("category").alias("key"),
                            F.concat_ws(" ", F.col("category"), F.array_join(F.transform(
                                "r", lambda x: F.format_string(fmt, x["term"], x["chi2"])), " "))
                            .alias("line")))
    dictionary = (ranking.agg(F.array_join(F.sort_array(F.collect_set("term")), " ").alias("line"))
                  .select(F.lit(1).alias("section"), F.lit(None).cast("string").alias("key"), "line"))
    lines = per_category.unionByName(dictionary)
    order = Window.orderBy(F.col("section"), F.col("key").asc_nulls_last())
    return lines.select(F.row_number().over(order).cast("int").alias("line_no"), "line")
