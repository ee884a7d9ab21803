"""Per-review term lists and the counts every statistic builds on.

Each function takes and returns DataFrames. Counting explodes term arrays
and groups with partial (map-side) aggregation, so a very frequent term or a
very large category collapses to one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.functions.text import WORD_DELIMITERS, remove_stop_words, tokenize


def with_tokens(reviews: DataFrame, text: str = "review_text",
                delimiters: Iterable[str] = WORD_DELIMITERS) -> DataFrame:
    """Add ``tokens``: the lower-cased text split into raw tokens."""
    return reviews.withColumn("tokens", tokenize(text, delimiters))


def with_terms(reviews: DataFrame, stop_words: Sequence[str], text: str = "review_text",
               delimiters: Iterable[str] = WORD_DELIMITERS) -> DataFrame:
    """Add ``tokens``, ``terms`` (tokens without stop words) and their sizes."""
    tokens = with_tokens(reviews, text, delimiters)
    return (tokens
            .withColumn("terms", remove_stop_words("tokens", stop_words))
            .withColumn("n_tokens", F.size("tokens"))
            .withColumn("n_terms", F.size("terms")))


def labelled(df: DataFrame, category: str = "category") -> DataFrame:
    """Rows with a category; the supervised statistics use only these."""
    return df.where(F.col(category).isNotNull())


def term_occurrences(df: DataFrame, keys: Sequence[str] = ("review_id", "category")) -> DataFrame:
    """One row per term occurrence with its 0-based position in the row."""
    return df.select(*keys, F.posexplode("terms").alias("position", "term"))


def term_totals(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences and containing rows per term (and per ``keys``).

    ``occurrences`` counts every occurrence; ``documents`` counts rows that
    hold the term at least once. Each input row counts, repeats included.
    Each row's terms are taken twice, once as they are and once without
    repeats, into a single aggregation. So the text is read and split once, there
    is one shuffle, with map-side partial sums, and no per-token struct is built.
    """
    twice = df.select(*keys, "terms", F.explode(F.array(F.lit(1), F.lit(0))).alias("occ"))
    own = F.when(F.col("occ") == 1, F.col("terms")).otherwise(F.array_distinct("terms"))
    return (twice.select(*keys, "occ", F.explode(own).alias("term")).groupBy(*keys, "term")
            .agg(F.sum("occ").cast("long").alias("occurrences"),
                 F.sum(1 - F.col("occ")).cast("long").alias("documents")))


def term_category_counts(df: DataFrame) -> DataFrame:
    """Documents and occurrences per observed (term, category) pair."""
    return term_totals(labelled(df), keys=("category",)).select(
        "term", "category", "documents", "occurrences")


def category_sizes(df: DataFrame) -> DataFrame:
    """Rows per non-null category, with the category's share of labelled rows."""
    counts = labelled(df).groupBy("category").agg(F.count(F.lit(1)).alias("n_documents"))
    # The category table holds one row per class, so a window over all of it
    # runs on a handful of rows.
    total = F.sum("n_documents").over(_whole_table())
    return counts.withColumn("share", F.col("n_documents") / total)


def corpus_size(df: DataFrame) -> DataFrame:
    """Labelled, unlabelled and total rows, in one row."""
    return df.agg(
        F.count(F.col("category")).cast("long").alias("n_documents"),
        F.count(F.when(F.col("category").isNull(), F.lit(1))).cast("long").alias("n_unlabelled"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )


def nonempty(df: DataFrame) -> DataFrame:
    """Rows that keep at least one term."""
    return df.where(F.size("terms") > 0)


def _whole_table():
    from pyspark.sql import Window
    return Window.partitionBy()
