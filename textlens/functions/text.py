"""Tokenising and stop-word removal as Spark column expressions.

Everything here builds Catalyst expressions (``split``, ``lower``,
``filter``), so tokenising runs inside whole-stage code generation on the
executors, with no Python worker in the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words in review text: space, tab, the ASCII
# digits and these punctuation marks, in this order:
#   ! " # $ % & ' ( ) * + , - . / : ; = ? @ [ ] _ { } ~ § €
# Line breaks, backslash, backtick, < > ^ | and other symbols are not in it.
WORD_DELIMITERS: tuple[str, ...] = (
    " ", "\t",
    "0", "1", "2", "3", "4", "5", "6", "7", "8", "9",
    "!", '"', "#", "$", "%", "&", "'", "(", ")", "*", "+", ",", "-", ".", "/",
    ":", ";", "=", "?", "@", "[", "]", "_", "{", "}", "~", "§", "€",
)

# The same set with line feed and carriage return added, so that a line break
# always ends a word.
LINE_BREAK_DELIMITERS: tuple[str, ...] = WORD_DELIMITERS + ("\n", "\r")


def delimiter_pattern(delimiters: Iterable[str] = WORD_DELIMITERS) -> str:
    """A regular expression matching one run of the given delimiter characters.

    Each character is written as ``\\x{hex}``, which Java regular expressions
    (Spark) and RE2 (DuckDB) both read the same way, so no character needs
    escaping rules of its own.
    """
    chars = list(dict.fromkeys(delimiters))
    if not chars:
        raise ValueError("at least one delimiter is needed")
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]+"


def tokenize(text: Column | str, delimiters: Iterable[str] = WORD_DELIMITERS) -> Column:
    """Lower-case ``text`` and split it at runs of delimiters.

    Empty pieces are dropped; order and repeats are kept. Null text gives an
    empty array, so every row keeps a token list.
    """
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), delimiter_pattern(delimiters))
    return F.filter(pieces, lambda t: t != F.lit(""))


def remove_stop_words(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats.

    Matching is exact. The list is a Catalyst literal; the optimizer turns a
    long ``IN`` list into a hash-set lookup.
    """
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    words = sorted(set(stop_words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def terms(text: Column | str, stop_words: Sequence[str],
          delimiters: Iterable[str] = WORD_DELIMITERS) -> Column:
    """Tokens of ``text`` with the stop words removed."""
    return remove_stop_words(tokenize(text, delimiters), stop_words)


# A stop list is a parameter, not data: it must stay small enough to ship
# inside the plan. A list larger than this is rejected rather than collected.
MAX_STOP_WORDS = 100_000


def collect_stop_words(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The distinct, non-null words of a stop-word table, sorted.

    The table is bounded by ``MAX_STOP_WORDS``; it does not grow with the
    corpus, so bringing it to the driver once is safe.
    """
    rows = (stop_words.select(F.col(column).alias("word"))
            .where(F.col("word").isNotNull())
            .distinct()
            .limit(MAX_STOP_WORDS + 1)
            .collect())
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list has more than {MAX_STOP_WORDS} words")
    return sorted(r["word"] for r in rows)


def with_term_counts(df: DataFrame, terms: str = "terms") -> DataFrame:
    """Add ``term_counts``: each distinct term of the row with its number of occurrences.

    Counted within the row, from the places where the sorted list changes, so
    no token has to move between machines.
    """
    ordered = df.withColumn("_sorted", F.sort_array(terms))
    word = F.col("_sorted")
    places = F.when(F.size(word) > 0, F.sequence(F.lit(1), F.size(word))).otherwise(F.array().cast("array<int>"))
    starts = ordered.withColumn("_starts", F.filter(places, lambda i: (i == 1) | (F.get(word, i - 1) != F.get(word, i - 2))))
    ends = F.coalesce(F.size(word) + 1, F.lit(1))
    counts = F.transform("_starts", lambda at, j: F.struct(
        F.get(word, at - 1).alias("term"), (F.coalesce(F.get(F.col("_starts"), j + 1), ends) - at).alias("n")))
    return starts.withColumn("term_counts", counts).drop("_sorted", "_starts")
