"""Vocabulary, term-frequency and TF-IDF features, as tables and as vectors.

The vocabulary is computed with one aggregation over the corpus and ordered
by occurrences with ties broken by term, so term indices never depend on
partitioning. Its size is capped by a parameter, which bounds the model
state (the list of terms and their IDF weights) that every vectoriser keeps.
Per-row counting runs inside MLlib's vectorisers on the executors; the long
forms are exploded sparse vectors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import SparkContext
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.operators.terms import labelled, term_totals
from textlens.session import broadcast_if_small

DEFAULT_VOCABULARY_SIZE = 262_144
DEFAULT_HASH_BUCKETS = 262_144


def idf_weight(n_documents: Column | str, doc_freq: Column | str) -> Column:
    """Smoothed inverse document frequency ``ln((N + 1) / (df + 1))``."""
    n = F.col(n_documents) if isinstance(n_documents, str) else n_documents
    df = F.col(doc_freq) if isinstance(doc_freq, str) else doc_freq
    return F.log((n.cast("double") + 1.0) / (df.cast("double") + 1.0))


def vocabulary(df: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE, totals: DataFrame | None = None) -> DataFrame:
    """The ``size`` most frequent terms of the labelled rows, with IDF weights.

    Columns ``term_index, term, occurrences, doc_freq, idf``. Terms are ordered
    by total occurrences descending, ties by term; ``term_index`` is the
    0-based position. ``N`` for the IDF counts every labelled row, including
    rows without terms.

    The cut is found without sorting every distinct term: a histogram of
    occurrence counts (one row per distinct count) gives the smallest count
    that still reaches ``size`` terms, and only terms at or above it are
    ordered. The ordered limit and the numbering window then run on about
    ``size`` rows, however many distinct terms the corpus holds. Both steps read
    the term totals; Spark counts them once for both unless ``df`` is cached. Then
    pass the labelled rows' ``term_totals``, cached too, as ``totals``.
    """
    rows = labelled(df)
    totals = (term_totals(rows) if totals is None else totals).withColumnRenamed("documents", "doc_freq")
    top = most_frequent(totals, size)
    # N is a scalar subquery: computed once and inlined, no join needed.
    n_rows = rows.agg(F.count(F.lit(1))).scalar()
    numbered = top.withColumn(
        "term_index",
        (F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("term").asc())) - 1)
        .cast("int"))
    return numbered.select("term_index", "term", "occurrences", "doc_freq",
                           idf_weight(n_rows, "doc_freq").alias("idf"))


def most_frequent(totals: DataFrame, size: int, count: str = "occurrences") -> DataFrame:
    """The ``size`` rows with the largest ``count``, ties by ``term``.

    A histogram of the counts (one row per distinct count) yields the
    smallest count that still reaches ``size`` rows; only rows at or above
    it reach the ordered limit, so the final single-task merge handles about
    ``size`` rows rather than every distinct term.
    """
    # never null; with it the histogram reads the same totals as the choice below, which Spark then works out once
    histogram = totals.groupBy(count).agg(F.count(totals.columns[-1]).alias("n_terms"))
    reaching = histogram.withColumn(
        "at_or_above", F.sum("n_terms").over(
            Window.orderBy(F.col(count).desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cutoff = reaching.where(F.col("at_or_above") >= size).agg(F.max(count)).scalar()
    candidates = totals.where(F.col(count) >= F.coalesce(cutoff, F.lit(0)))
    return candidates.orderBy(F.col(count).desc(), F.col("term").asc()).limit(size)


def counting_model(terms: list[str], input_col: str, output_col: str) -> CountVectorizerModel:
    """A ``CountVectorizerModel`` over ``terms``.

    ``from_vocabulary`` hands terms to the JVM one at a time, which takes about
    a minute for a full vocabulary. Joined by tabs, which every delimiter set of
    this package removes from terms, they cross in one call.
    """
    if not terms or any("\t" in t for t in terms):
        return CountVectorizerModel.from_vocabulary(terms or [""], inputCol=input_col, outputCol=output_col)
    strings = SparkContext._active_spark_context._jvm.org.apache.commons.lang3.StringUtils
    array = strings.splitPreserveAllTokens("\t".join(terms), "\t")
    model = CountVectorizerModel._create_from_java_class("org.apache.spark.ml.feature.CountVectorizerModel", array)
    return model.setInputCol(input_col).setOutputCol(output_col)


@dataclass
class Featurizer:
    """A fitted text-to-TF-IDF transform over a fixed vocabulary.

    ``terms`` and ``idf`` are the model state, bounded by the vocabulary size.
    """

    terms: list[str]
    idf: list[float]
    input_col: str = "terms"
    _models: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def from_vocabulary(cls, vocab: DataFrame, input_col: str = "terms") -> "Featurizer":
        rows = vocab.select("term_index", "term", "idf").orderBy("term_index").collect()
        return cls([r["term"] for r in rows], [float(r["idf"]) for r in rows], input_col)

    def restricted(self, indices: list[int]) -> "Featurizer":
        """The same transform over the terms at ``indices`` only, in that order."""
        return Featurizer([self.terms[i] for i in indices], [self.idf[i] for i in indices], self.input_col)

    @property
    def size(self) -> int:
        return len(self.terms)

    def counts_model(self, output_col: str = "tf") -> CountVectorizerModel:
        if output_col not in self._models:
            self._models[output_col] = counting_model(self.terms, self.input_col, output_col)
        return self._models[output_col]

    def idf_model(self, input_col: str = "tf", output_col: str = "tfidf") -> ElementwiseProduct:
        return ElementwiseProduct(scalingVec=DenseVector(self.idf or [0.0]),
                                  inputCol=input_col, outputCol=output_col)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``tf`` (raw counts) and ``tfidf`` vectors."""
        return self.idf_model().transform(self.counts_model().transform(df))


def _index_terms(vocab: DataFrame) -> DataFrame:
    """``(index, term)`` of the vocabulary, broadcast when measured small."""
    return broadcast_if_small(vocab.select(F.col("term_index").alias("index"), "term"))


def vector_entries(vector: Column | str, *aligned: Column | str) -> Column:
    """Array of ``(index, value, value_1, ...)`` structs of a sparse vector.

    Further vectors with the same sparsity pattern (for example a normalised
    copy) contribute their values as ``value_1``, ``value_2`` and so on.
    Dense vectors are not supported here; every vectoriser in this package
    produces sparse output.
    """
    main = F.unwrap_udt(F.col(vector) if isinstance(vector, str) else vector)
    others = [F.unwrap_udt(F.col(v) if isinstance(v, str) else v) for v in aligned]
    fields = [main["indices"].alias("index"), main["values"].alias("value")]
    fields += [o["values"].alias(f"value_{i + 1}") for i, o in enumerate(others)]
    return F.arrays_zip(*fields)


def explode_vector(df: DataFrame, vector: str, keys, *aligned: str) -> DataFrame:
    """One row per stored entry of a sparse vector column."""
    out = df.select(*keys, F.explode(vector_entries(vector, *aligned)).alias("e"))
    cols = [F.col("e.index").cast("int").alias("index"), F.col("e.value").alias("value")]
    cols += [F.col(f"e.value_{i + 1}").alias(f"value_{i + 1}") for i in range(len(aligned))]
    return out.select(*keys, *cols)


def document_term_frequencies(df: DataFrame, vocab: DataFrame, featurizer: Featurizer,
                              keys: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Long-form term counts of every labelled row over the vocabulary."""
    tf = featurizer.counts_model().transform(labelled(df))
    long = explode_vector(tf, "tf", keys).where(F.col("value") > 0)
    return (long.join(_index_terms(vocab), "index")
            .select(*keys, F.col("index").alias("term_index"), "term",
                    F.col("value").cast("long").alias("count")))


def document_tfidf(df: DataFrame, vocab: DataFrame, featurizer: Featurizer,
                   keys: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Long-form TF-IDF weights of every labelled row over the vocabulary."""
    vectors = featurizer.transform(labelled(df))
    long = explode_vector(vectors, "tf", keys, "tfidf").where(F.col("value") > 0)
    return (long.join(_index_terms(vocab), "index")
            .select(*keys, F.col("index").alias("term_index"), "term",
                    F.col("value_1").alias("weight")))


def normalized_tfidf(df: DataFrame, vocab: DataFrame, featurizer: Featurizer,
                     keys: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """TF-IDF scaled per row to unit L1 and unit L2 norm, in long form."""
    vectors = featurizer.transform(labelled(df))
    vectors = Normalizer(p=1.0, inputCol="tfidf", outputCol="l1").transform(vectors)
    vectors = Normalizer(p=2.0, inputCol="tfidf", outputCol="l2").transform(vectors)
    long = explode_vector(vectors, "tf", keys, "l1", "l2").where(F.col("value") > 0)
    return (long.join(_index_terms(vocab), "index")
            .select(*keys, F.col("index").alias("term_index"), "term",
                    F.col("value_1").alias("weight_l1"), F.col("value_2").alias("weight_l2")))


def label_index(df: DataFrame) -> DataFrame:
    """Numeric label per category: most frequent first, ties by category.

    The category table has one row per class, so numbering it with a global
    window is cheap.
    """
    counts = labelled(df).groupBy("category").agg(F.count(F.lit(1)).alias("n_documents"))
    order = Window.orderBy(F.col("n_documents").desc(), F.col("category").asc())
    return counts.select("category", (F.row_number().over(order) - 1).cast("double").alias("label"),
                         "n_documents")


def hashing_model(buckets: int = DEFAULT_HASH_BUCKETS, input_col: str = "terms",
                  output_col: str = "tf") -> HashingTF:
    """Term counts per hash bucket: 32-bit MurmurHash3 (seed 42) of the UTF-8
    bytes, modulo ``buckets`` and made non-negative."""
    return HashingTF(numFeatures=buckets, inputCol=input_col, outputCol=output_col)


def term_buckets(df: DataFrame, buckets: int = DEFAULT_HASH_BUCKETS) -> DataFrame:
    """Each distinct term with its hash bucket and how many terms share it.

    The bucket comes from the same hashing transform the features use, applied
    to a one-term list, so the mapping is identical by construction.
    """
    distinct_terms = df.select(F.explode("terms").alias("term")).distinct()
    hashed = hashing_model(buckets, "one", "h").transform(
        distinct_terms.withColumn("one", F.array("term")))
    with_bucket = hashed.select("term", F.unwrap_udt("h")["indices"][0].alias("bucket"))
    return with_bucket.withColumn(
        "n_terms_in_bucket", F.count(F.lit(1)).over(Window.partitionBy("bucket")).cast("int"))


def hashed_term_frequencies(df: DataFrame, buckets: int = DEFAULT_HASH_BUCKETS,
                            keys: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Long-form term counts per hash bucket for every labelled row."""
    tf = hashing_model(buckets).transform(labelled(df))
    return (explode_vector(tf, "tf", keys).where(F.col("value") > 0)
            .select(*keys, F.col("index").alias("bucket"), F.col("value").cast("long").alias("count")))


def bucket_idf(df: DataFrame, buckets: int = DEFAULT_HASH_BUCKETS) -> DataFrame:
    """IDF weight per hash bucket that occurs in the labelled rows."""
    rows = labelled(df)
    tf = hashing_model(buckets).transform(rows)
    present = explode_vector(tf, "tf", []).where(F.col("value") > 0)
    doc_freq = present.groupBy(F.col("index").alias("bucket")).agg(F.count(F.lit(1)).alias("doc_freq"))
    n_rows = rows.agg(F.count(F.lit(1))).scalar()
    return doc_freq.select("bucket", "doc_freq", idf_weight(n_rows, "doc_freq").alias("idf"))


def hashed_tfidf(df: DataFrame, buckets: int = DEFAULT_HASH_BUCKETS,
                 keys: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Long-form TF-IDF weights over hash buckets for every labelled row.

    There are at most ``buckets`` weights. They go to the rows as one vector, so
    that no entry has to be shuffled to the bucket of a common term.
    """
    idf = np.zeros(buckets)
    for row in bucket_idf(df, buckets).select("bucket", "idf").collect():
        idf[row["bucket"]] = row["idf"]
    tf = hashing_model(buckets).transform(labelled(df))
    weighted = ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="tf", outputCol="tfidf").transform(tf)
    return (explode_vector(weighted, "tf", keys, "tfidf").where(F.col("value") > 0)
            .select(*keys, F.col("index").alias("bucket"), F.col("value_1").alias("weight")))
