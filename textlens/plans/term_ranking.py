"""Term statistics and per-category term ranking (the term-ranking job).

Which terms are most associated with each category? Reviews are tokenised,
stop words removed, and every observed (term, category) pair is scored by a
2x2 chi-square; the 75 best terms per category form the ranking, and a text
report lists them with their scores plus the merged dictionary of all ranked
terms.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import LINE_BREAK_DELIMITERS, WORD_DELIMITERS
from textlens.operators import association as assoc
from textlens.operators import terms as T
from textlens.plans.common import review_terms_table
from textlens.session import job_folder, spread
from textlens.sources.files import write_ordered_lines
from textlens.sources.tables import as_corpus, read_reviews, read_stop_words, stop_word_set

TOP_TERMS = 75


def corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as the text jobs read it: ``(doc_id, text, category)``."""
    return as_corpus(read_reviews(spark, tables_dir))


def stop_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stop word once."""
    return stop_word_set(read_stop_words(spark, tables_dir))


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens of every review, before stop words are removed."""
    reviews = spread(read_reviews(spark, tables_dir).select("review_id", "review_text"))
    return T.with_tokens(reviews).select("review_id", "tokens")


def review_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term lists of every review with token and term counts."""
    return review_terms_table(spark, tables_dir).select(
        "review_id", "category", "terms", "n_tokens", "n_terms")


def term_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term occurrence with its position in the review."""
    return T.term_occurrences(review_terms_table(spark, tables_dir))


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows (the N of the chi-square tables), unlabelled and all rows."""
    return T.corpus_size(read_reviews(spark, tables_dir).select("category"))


def category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per category and the category's share of labelled rows."""
    return T.category_sizes(read_reviews(spark, tables_dir).select("category"))


def term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and containing reviews per term over all rows."""
    return T.term_totals(review_terms_table(spark, tables_dir))


def term_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containing reviews and occurrences per observed (term, category) pair."""
    return T.term_category_counts(review_terms_table(spark, tables_dir))


def term_category_contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document 2x2 table of every observed (term, category) pair."""
    cells = assoc.contingency(review_terms_table(spark, tables_dir), "document")
    return cells.select("term", "category", "n11", "n10", "n01", "n00")


def term_category_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document-count chi-square of every observed pair, unranked."""
    scores = assoc.chi_square_scores(review_terms_table(spark, tables_dir), "document")
    return scores.select("term", "category", "n11", "chi2")


def ranking(spark: SparkSession, tables_dir: str, counting: str = "document",
            k: int = TOP_TERMS, line_breaks_split: bool = False) -> DataFrame:
    """Top ``k`` terms per category by chi-square."""
    delimiters = LINE_BREAK_DELIMITERS if line_breaks_split else WORD_DELIMITERS
    terms = review_terms_table(spark, tables_dir, delimiters=delimiters)
    return assoc.top_terms(assoc.chi_square_scores(terms, counting), k)


def write_term_report(spark: SparkSession, ranked: DataFrame, tables_dir: str) -> str:
    """Write the ranking's text report as one file; returns its folder."""
    path = job_folder(spark, "term-report", tables_dir) + "/report"
    return write_ordered_lines(assoc.report_lines(ranked), path, "line_no")


def rank_category_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term-ranking job: 75 terms per category by document chi-square.

    The ranking (at most 75 rows per category) is kept in memory while the
    report is written, so the corpus is scanned once for both.
    """
    ranked = ranking(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    write_term_report(spark, ranked, tables_dir)
    return ranked


def rank_category_terms_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking with occurrence counts for terms and pairs and
    ``n00 = N - T - C - a``, reproducing the original job's arithmetic."""
    return ranking(spark, tables_dir, counting="occurrence")


def rank_category_terms_line_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking with line feed and carriage return also splitting words."""
    return ranking(spark, tables_dir, line_breaks_split=True)


def category_term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report lines of the ranking; also written as one text file."""
    ranked = ranking(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    lines = assoc.report_lines(ranked).persist(StorageLevel.MEMORY_AND_DISK)
    path = job_folder(spark, "term-report", tables_dir) + "/report"
    write_ordered_lines(lines, path, "line_no")
    return lines


def merged_term_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms ranked in any category, with how many categories rank each."""
    return assoc.merged_dictionary(ranking(spark, tables_dir))


def approx_distinct_terms_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terms per category (HyperLogLog++, 1% relative
    standard deviation) with the exact number of reviews.

    Used to size vocabularies and hash spaces without a distinct shuffle of
    every term.
    """
    rows = T.labelled(review_terms_table(spark, tables_dir))
    per_row = rows.select("category", F.explode_outer("terms").alias("term"))
    n_docs = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_documents"))
    distinct = per_row.groupBy("category").agg(
        F.approx_count_distinct("term", 0.01).cast("long").alias("distinct_terms"))
    return distinct.join(n_docs, "category").select("category", "distinct_terms", "n_documents")


def review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of review length in terms per
    category (approximate, rank error below 1/1000), with exact maximum."""
    rows = T.labelled(review_terms_table(spark, tables_dir))
    q = F.percentile_approx("n_terms", [0.5, 0.9, 0.99], 1000)
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_documents"), q.alias("q"),
                 F.max("n_terms").cast("long").alias("max_terms"))
            .select("category", "n_documents",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99"),
                    "max_terms"))
