"""TF-IDF features and chi-square feature selection (the selection jobs).

Which features separate the categories best overall? Labelled reviews are
turned into TF-IDF vectors over a vocabulary of the most frequent terms (or
over hash buckets), every feature is tested for independence from the
category, and the k features with the smallest p-values are kept. The
per-review tables (frequencies, weights, norms, top features, profiles) are
the long forms of the same vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (IDF, Normalizer, SQLTransformer, StopWordsRemover,
                                StringIndexerModel, VectorSlicer)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import WORD_DELIMITERS, delimiter_pattern
from textlens.operators import features as FE
from textlens.operators import selection as SE
from textlens.operators.terms import labelled, term_totals, with_terms
from textlens.plans.common import review_terms_table, stop_words
from textlens.session import broadcast_if_small, job_folder, spread
from textlens.sources.files import write_ordered_lines
from textlens.sources.tables import read_table

SELECTED_FEATURES = 2000
OVERLAP_KS = (10, 2000)
PERSIST = StorageLevel.MEMORY_AND_DISK


def tokenizer_sql(text: str = "review_text", output: str = "tokens",
                  delimiters=WORD_DELIMITERS) -> str:
    """A SQL statement adding the token list, for use as a pipeline stage.

    Same expression as ``functions.text.tokenize``: lower-case, split at
    delimiter runs, drop empty pieces; null text gives an empty list.
    """
    pattern = delimiter_pattern(delimiters).replace("\\", "\\\\")
    return (f"SELECT *, filter(split(lower(coalesce({text}, '')), '{pattern}'), t -> t != '') "
            f"AS {output} FROM __THIS__")


def text_stages(words: list[str], text: str = "review_text") -> list:
    """Pipeline stages from raw text to the ``terms`` column."""
    return [SQLTransformer(statement=tokenizer_sql(text)),
            StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=words,
                             caseSensitive=True)]


@dataclass
class FeatureSpace:
    """Labelled term lists with their fitted vocabulary, IDF and labels."""

    rows: DataFrame
    vocab: DataFrame
    featurizer: FE.Featurizer
    labels: DataFrame

    def vectors(self) -> DataFrame:
        """Labelled rows with ``label``, ``tf`` and ``tfidf`` vectors.

        The label table has one row per category, so the join is planned as
        a broadcast once its size is known.
        """
        with_label = self.rows.join(broadcast_if_small(self.labels.select("category", "label")),
                                    "category")
        return self.featurizer.transform(with_label)

    def label_sizes(self) -> DataFrame:
        """``L``, the number of labelled rows, of each label."""
        return self.labels.select("label", F.col("n_documents").alias("L"))


TERM_COLUMNS = ("review_id", "category", "terms", "n_tokens", "n_terms")


def cached_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows' term lists, cached without the raw text or tokens."""
    rows = labelled(review_terms_table(spark, tables_dir)).select(*TERM_COLUMNS)
    return rows.persist(PERSIST)


def feature_space(spark: SparkSession, tables_dir: str) -> FeatureSpace:
    rows = cached_terms(spark, tables_dir)
    totals = term_totals(rows).persist(PERSIST)
    vocab = FE.vocabulary(rows, totals=totals).persist(PERSIST)
    featurizer = FE.Featurizer.from_vocabulary(vocab)
    totals.unpersist()
    labels = FE.label_index(rows).persist(PERSIST)
    return FeatureSpace(rows, vocab, featurizer, labels)


def _label_parts(space: FeatureSpace, vectors: DataFrame) -> DataFrame:
    """The sums that statistics and contributions are made from, kept for both.

    There is at most one row for each vocabulary term and label.
    """
    return SE.label_parts(vectors, "tfidf", "label", space.label_sizes()).persist(PERSIST)


def _scores(space: FeatureSpace, vectors: DataFrame | None = None, parts: DataFrame | None = None) -> DataFrame:
    """p-value, statistic and dof of every vocabulary term."""
    vectors = space.vectors() if vectors is None else vectors
    tested = SE.chi_square_scores(vectors, "tfidf", "label", space.label_sizes(), parts)
    candidates = space.vocab.select(F.col("term_index").alias("index"))
    return SE.complete_scores(tested, candidates)


def _statistics(space: FeatureSpace, vectors: DataFrame | None = None, parts: DataFrame | None = None) -> DataFrame:
    """Statistic and dof of every vocabulary term, by DataFrame aggregation."""
    vectors = space.vectors() if vectors is None else vectors
    stats = SE.chi_square_statistics(vectors, "tfidf", "label", space.label_sizes(), parts).drop("levels")
    candidates = space.vocab.select(F.col("term_index").alias("index"))
    return SE.complete_scores(stats, candidates)


def _with_terms(selection: DataFrame, space: FeatureSpace) -> DataFrame:
    return selection.join(space.vocab.select(F.col("term_index").alias("index"), "term"), "index")


# ---------------------------------------------------------------- featurizer

def fit_review_featurizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the text-to-TF-IDF featurizer on labelled reviews and save it.

    Saves a pipeline (tokenizer, stop words, vocabulary counts, IDF weights)
    and the category label indexer under the job folder; returns the
    vocabulary with occurrences, document frequencies and IDF weights.
    """
    space = feature_space(spark, tables_dir)
    folder = job_folder(spark, "featurizer", tables_dir)
    model = PipelineModel(text_stages(stop_words(spark, tables_dir)) + [
        space.featurizer.counts_model(), space.featurizer.idf_model()])
    model.write().overwrite().save(folder + "/featurizer")
    ordered = [r["category"] for r in space.labels.orderBy("label").select("category").collect()]
    StringIndexerModel.from_labels(ordered, inputCol="category", outputCol="label") \
        .write().overwrite().save(folder + "/labels")
    return space.vocab


def category_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric label of each category, most frequent first."""
    return FE.label_index(labelled(review_terms_table(spark, tables_dir).select("category")))


def document_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    space = feature_space(spark, tables_dir)
    return FE.document_term_frequencies(space.rows, space.vocab, space.featurizer)


def document_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    space = feature_space(spark, tables_dir)
    return FE.document_tfidf(space.rows, space.vocab, space.featurizer)


def normalized_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    space = feature_space(spark, tables_dir)
    return FE.normalized_tfidf(space.rows, space.vocab, space.featurizer)


def vocabulary_coverage(spark: SparkSession, tables_dir: str, size: int = FE.DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """Share of each review's terms that a vocabulary of ``size`` terms covers, market reviews included.

    The vocabulary is fitted on the labelled rows of both tables. Terms are
    looked up within each row, so no token moves.
    """
    columns = ["review_id", "review_text", "category"]
    both = read_table(spark, tables_dir, "reviews").select(columns).unionByName(read_table(spark, tables_dir, "market_reviews").select(columns))
    rows = with_terms(spread(both), stop_words(spark, tables_dir)).select("review_id", "category", "terms", "n_terms")
    totals = term_totals(labelled(rows))
    known = [r["term"] for r in FE.most_frequent(totals, size).select("term").collect()]
    counted = FE.counting_model(known, "terms", "tf").transform(rows)
    covered = F.aggregate(F.unwrap_udt("tf")["values"], F.lit(0.0), lambda n, x: n + x).cast("long")
    return (counted.select("review_id", F.col("n_terms").cast("long").alias("n_terms"), covered.alias("n_covered"))
            .withColumn("coverage", F.try_divide(F.col("n_covered").cast("double"), F.col("n_terms"))))


# ---------------------------------------------------------------- selection

def feature_chi_square_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square independence test of each vocabulary term against category."""
    space = feature_space(spark, tables_dir)
    scores = _with_terms(_scores(space), space)
    return scores.select(F.col("index").alias("term_index"), "term", "statistic", "dof", "p_value")


def selected_terms(space: FeatureSpace, k: int = SELECTED_FEATURES,
                   rank_by: str = "p_value") -> DataFrame:
    """The k selected vocabulary terms with their scores and rank."""
    scores = _scores(space) if rank_by == "p_value" else _statistics(space)
    return _with_terms(SE.top_features(scores, k, rank_by), space)


def select_vocabulary_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selection job: the 2000 terms with the smallest p-values.

    Also writes the kept terms, sorted, one per line, to one text file.
    """
    space = feature_space(spark, tables_dir)
    kept = selected_terms(space).select("term").persist(PERSIST)
    write_ordered_lines(kept.withColumnRenamed("term", "line").withColumn("k", F.col("line")),
                        job_folder(spark, "selection", tables_dir) + "/selected_terms", "k")
    return kept


def per_category_selected_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 selected terms, each with the category that adds most to its statistic.

    A category can also do so by using a term unusually rarely. Contributions
    count as equal at six decimals; the first name wins then. Terms that tell
    nothing apart have no category.
    """
    space = feature_space(spark, tables_dir)
    vectors = space.vectors()
    sums = _label_parts(space, vectors)
    labels = {r["label"]: r for r in space.labels.collect()}
    parts = SE.category_contributions(vectors, {label: r["n_documents"] for label, r in labels.items()}, parts=sums)
    parts = parts.join(broadcast_if_small(space.labels.select("label", "category")), "label")
    first = F.min(F.struct((-F.round("contribution", 6)).alias("order"), "category", "contribution"))
    found = parts.groupBy("index").agg(first.alias("first"), F.sum("contribution").alias("total"))
    kept = _with_terms(SE.top_features(_scores(space, vectors, sums), SELECTED_FEATURES), space).join(found, "index", "left")
    return kept.select(F.when(F.col("first.order") < 0, F.col("first.category")).alias("category"), "term",
                       F.coalesce("first.contribution", F.lit(0.0)).alias("contribution"), F.coalesce("total", F.lit(0.0)).alias("statistic"))


def select_vocabulary_terms_by_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 terms with the largest chi-square statistic."""
    space = feature_space(spark, tables_dir)
    return selected_terms(space, rank_by="statistic").select("term", "statistic", "dof")


def selection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size, number of selected features and distinct selected terms."""
    space = feature_space(spark, tables_dir)
    kept = selected_terms(space)
    vocabulary_size = space.vocab.agg(F.count(F.lit(1))).scalar()
    return kept.agg(F.count(F.lit(1)).alias("selected"),
                    F.count_distinct("term").alias("distinct_selected_terms")).select(
        vocabulary_size.cast("long").alias("vocabulary_size"),
        F.col("selected").cast("long"), F.col("distinct_selected_terms").cast("long"))


def selection_method_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of p-value and statistic rankings for light and heavy selection."""
    space = feature_space(spark, tables_dir)
    vectors = space.vectors()
    sums = _label_parts(space, vectors)
    by_p = _scores(space, vectors, sums).persist(PERSIST)
    by_stat = _statistics(space, vectors, sums).persist(PERSIST)
    parts = []
    for k in OVERLAP_KS:
        p_set = SE.top_features(by_p, k, "p_value").select("index")
        s_set = SE.top_features(by_stat, k, "statistic").select("index").withColumn("in_s", F.lit(1))
        parts.append(p_set.join(s_set, "index", "left").agg(
            F.lit(k).alias("k"), F.count(F.lit(1)).cast("long").alias("n_selected"),
            F.count("in_s").cast("long").alias("n_common")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _selection_slicer(space: FeatureSpace, k: int = SELECTED_FEATURES):
    """Selected term indices (ascending; at most k) and slicers over them."""
    indices = SE.selected_indices(selected_terms(space, k))
    return indices, VectorSlicer(indices=indices or [0])


def document_top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled review's selected TF-IDF features, highest weight first.

    Only the selected terms are counted in each row, then sorted within the
    row and numbered, so no shuffle or row key is needed per review.
    """
    space = feature_space(spark, tables_dir)
    indices, _ = _selection_slicer(space)
    vectors = space.featurizer.restricted(indices).transform(space.rows)
    entries = FE.vector_entries("tfidf")
    ordered = F.array_sort(entries, lambda a, b: F.when(a["value"] > b["value"], -1)
                           .when(a["value"] < b["value"], 1)
                           .when(a["index"] < b["index"], -1)
                           .when(a["index"] > b["index"], 1).otherwise(0))
    positions = F.array(*[F.lit(i) for i in indices]) if indices else F.array().cast("array<int>")
    long = vectors.select("review_id", F.posexplode(ordered).alias("pos", "e"))
    long = long.select("review_id", (F.col("pos") + 1).cast("int").alias("rank"),
                       F.element_at(positions, F.col("e.index") + 1).alias("term_index"),
                       F.col("e.value").alias("weight"))
    vocab = broadcast_if_small(space.vocab.select("term_index", "term"))
    return long.join(vocab, "term_index").select("review_id", "rank", "term_index", "term", "weight")


def document_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-review sizes: raw tokens, terms, vocabulary features, selected features."""
    space = feature_space(spark, tables_dir)
    _, slicer = _selection_slicer(space)
    tf = space.featurizer.counts_model().transform(space.rows)
    sliced = slicer.setInputCol("tf").setOutputCol("sel").transform(tf)
    return sliced.select(
        "review_id", "category", "n_tokens", "n_terms",
        F.size(F.unwrap_udt("tf")["indices"]).alias("n_features"),
        F.size(F.unwrap_udt("sel")["indices"]).alias("n_selected"))


def selected_normalized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier input: TF-IDF on the selected terms, scaled to unit L2 norm."""
    space = feature_space(spark, tables_dir)
    indices, slicer = _selection_slicer(space)
    vectors = space.featurizer.transform(space.rows)
    sliced = slicer.setInputCol("tfidf").setOutputCol("sel").transform(vectors)
    sliced = slicer.copy().setInputCol("tf").setOutputCol("sel_tf").transform(sliced)
    normed = Normalizer(p=2.0, inputCol="sel", outputCol="l2").transform(sliced)
    long = FE.explode_vector(normed, "sel_tf", ["review_id"], "l2").where(F.col("value") > 0)
    positions = F.array(*[F.lit(i) for i in indices]) if indices else F.array().cast("array<int>")
    long = long.select("review_id", F.element_at(positions, F.col("index") + 1).alias("term_index"),
                       F.col("value_1").alias("weight_l2"))
    return long.join(broadcast_if_small(space.vocab.select("term_index", "term")), "term_index") \
        .select("review_id", "term", "weight_l2")


# ---------------------------------------------------------------- hashed features

def _hashed_vectors(spark: SparkSession, tables_dir: str):
    rows = cached_terms(spark, tables_dir)
    labels = FE.label_index(rows)
    tf = FE.hashing_model().transform(rows.join(F.broadcast(labels.select("category", "label")), "category"))
    idf = IDF(minDocFreq=0, inputCol="tf", outputCol="tfidf").fit(tf)
    return rows, idf.transform(tf)


def hashed_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.hashed_term_frequencies(review_terms_table(spark, tables_dir))


def hashed_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.hashed_tfidf(cached_terms(spark, tables_dir))


def hashed_term_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct term with its hash bucket, to read hashed features as terms."""
    return FE.term_buckets(review_terms_table(spark, tables_dir))


def _selected_buckets(spark: SparkSession, vectors: DataFrame, k: int = SELECTED_FEATURES) -> DataFrame:
    tested = SE.chi_square_scores(vectors, "tf", "label")
    every_bucket = spark.range(FE.DEFAULT_HASH_BUCKETS).select(F.col("id").cast("int").alias("index"))
    return SE.top_features(SE.complete_scores(tested, every_bucket), k, "p_value")


def select_hashed_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashed selection job: the 2000 buckets with the smallest p-values."""
    _, vectors = _hashed_vectors(spark, tables_dir)
    return _selected_buckets(spark, vectors).select(F.col("index").alias("bucket"))


def hashed_document_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-review sizes along the hashed path, with the heaviest selected bucket."""
    _, vectors = _hashed_vectors(spark, tables_dir)
    vectors = vectors.persist(PERSIST)
    buckets = SE.selected_indices(_selected_buckets(spark, vectors))
    slicer = VectorSlicer(indices=buckets or [0], inputCol="tfidf", outputCol="sel")
    sliced = slicer.transform(vectors)
    sliced = slicer.copy().setInputCol("tf").setOutputCol("sel_tf").transform(sliced)
    entries = F.filter(FE.vector_entries("sel", "sel_tf"), lambda e: e["value_1"] > 0)
    best = F.array_max(F.transform(entries, lambda e: F.struct(e["value"].alias("w"),
                                                                (-e["index"]).alias("neg"))))
    positions = F.array(*[F.lit(i) for i in buckets]) if buckets else F.array().cast("array<int>")
    return sliced.select(
        "review_id", "n_tokens", "n_terms",
        F.size(F.unwrap_udt("tf")["indices"]).alias("n_buckets"),
        F.size(entries).alias("n_selected"),
        F.when(best.isNotNull(), F.element_at(positions, -best["neg"] + 1)).cast("int").alias("top_bucket"))
