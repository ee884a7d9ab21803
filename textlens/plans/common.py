"""Shared first steps of the jobs: read the tables and build term lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from textlens.functions.text import WORD_DELIMITERS, collect_stop_words
from textlens.operators.terms import with_terms
from textlens.session import spread
from textlens.sources.tables import read_reviews, read_stop_words


def stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    """The stop list of a table folder, as a bounded sorted list."""
    return collect_stop_words(read_stop_words(spark, tables_dir))


def review_terms_table(spark: SparkSession, tables_dir: str,
                       delimiters: Iterable[str] = WORD_DELIMITERS,
                       columns: tuple[str, ...] = ("review_id", "review_text", "category")) -> DataFrame:
    """Reviews with ``tokens``, ``terms``, ``n_tokens`` and ``n_terms``.

    Only ``columns`` are read from storage, so the scan prunes the rest.
    """
    reviews = spread(read_reviews(spark, tables_dir).select(*columns))
    return with_terms(reviews, stop_words(spark, tables_dir), delimiters=delimiters)
