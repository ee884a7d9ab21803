"""Category classification of review text with linear SVMs.

Reviews that keep at least one term are split 60/20/20 into train,
validation and test by a hash of the review key, so the split never depends
on partitioning and copies of one review stay together. Everything learned
from data (vocabulary, IDF weights, category labels, the chi-square feature
selection) is fitted on training rows only. The classifier is one binary
hinge-loss linear SVM per category (one-vs-rest); the largest margin wins.

What is saved (featurised splits as Parquet partitioned by split, the fitted
featurizer, the trial log of the grid search, the best model) lies under
``spark.checkpoint.dir`` and belongs to the input it came from.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import Normalizer, VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.stats import hash_fraction, split_name
from textlens.operators import features as FE
from textlens.operators import linear_svm as SVM
from textlens.operators import selection as SE
from textlens.operators.category_model import CategoryModel
from textlens.operators.terms import labelled, nonempty
from textlens.plans.common import review_terms_table, stop_words
from textlens.plans.feature_selection import text_stages
from textlens.sources.state import JobState
from textlens.sources.tables import read_reviews, read_stop_words

SPLIT_SEED = 1
SPLITS = ("train", "validation", "test")
PERSIST = StorageLevel.MEMORY_AND_DISK
# Rows per partition of a training set. Each pass of a solver is a job, so small
# sets train in few tasks; large ones in tasks that are worth their start.
FEW_ROWS, MANY_ROWS = 4096, 100_000
# Vectors of up to so many selected features are trained once for all rows that share them.
FEW_FEATURES = 16

# The tuning grid, in Cartesian order with the last axis varying fastest.
GRID_TOP_FEATURES = (10, 2000)
GRID_REG_PARAM = (0.01, 0.1, 1.0)
GRID_MAX_ITER = (10, 100)
GRID_NORM = (1, 2)
GRID_STANDARDIZATION = (True, False)

DEFAULT_K = 2000
DEFAULT_REG = 0.1
DEFAULT_ITER = 10


# ---------------------------------------------------------------- rows and splits

def with_split(df: DataFrame, seed: int = SPLIT_SEED, key: str = "review_id") -> DataFrame:
    return df.withColumn("split", split_name(hash_fraction(seed, key)))


def job_rows(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled reviews with at least one term, with their split."""
    rows = nonempty(labelled(review_terms_table(spark, tables_dir)))
    return with_split(rows, seed)


def nonempty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews that keep at least one term; the classifier's rows."""
    rows = nonempty(labelled(review_terms_table(spark, tables_dir)))
    return rows.select("review_id", "category", "n_terms")


def split_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation or test for every labelled review (seed 1)."""
    rows = labelled(read_reviews(spark, tables_dir).select("review_id", "category"))
    return with_split(rows).select("review_id", "category", "split")


def _split_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SPLITS], "split string")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split of the classifier's rows; every split is listed."""
    counts = job_rows(spark, tables_dir).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return (_split_names(spark).join(counts, "split", "left")
            .select("split", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def split_category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and category, with the category's share of the split."""
    counts = job_rows(spark, tables_dir).groupBy("split", "category").agg(
        F.count(F.lit(1)).alias("n_rows"))
    from pyspark.sql import Window
    return counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split")))


# ---------------------------------------------------------------- featurizer on train

@dataclass
class TrainedFeatures:
    """Featurizer, labels and scored features learned from training rows."""

    featurizer: FE.Featurizer
    vocab: DataFrame
    labels: list[str]
    words: list[str]
    scores: DataFrame | None = None
    ranked: list[int] = field(default_factory=list)

    def label_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(c, float(i)) for i, c in enumerate(self.labels)],
                                     "category string, label double")

    def text_model(self) -> list:
        """Stages from raw review text to the ``tfidf`` vector."""
        return text_stages(self.words) + [self.featurizer.counts_model(),
                                          self.featurizer.idf_model()]

    def selected(self, k: int | None) -> list[int]:
        """The k best features by chi-square p-value on train, ascending."""
        if k is None:
            return list(range(self.featurizer.size))
        return sorted(self.ranked[:k])


def fit_features(spark: SparkSession, train: DataFrame, words: list[str]) -> TrainedFeatures:
    vocab = FE.vocabulary(train).persist(PERSIST)
    featurizer = FE.Featurizer.from_vocabulary(vocab)
    labels = [r["category"] for r in FE.label_index(train).orderBy("label").collect()]
    return TrainedFeatures(featurizer, vocab, labels, words)


def featurize(spark: SparkSession, rows: DataFrame, feats: TrainedFeatures) -> DataFrame:
    """Rows with ``label`` (null for categories unseen in train) and ``tfidf``."""
    labels = feats.label_table(spark)
    with_label = rows.join(F.broadcast(labels), "category", "left")
    return feats.featurizer.transform(with_label)


def score_features(feats: TrainedFeatures, train_vectors: DataFrame,
                   max_k: int = max(GRID_TOP_FEATURES)) -> None:
    """Rank vocabulary terms by chi-square p-value on train, once.

    Each k of the grid takes a prefix of this ranking, so the test runs a
    single time however many selection sizes are tried. Only the best
    ``max_k`` indices come back to the driver.
    """
    tested = SE.chi_square_scores(train_vectors.where(F.col("label").isNotNull()),
                                       "tfidf", "label")
    candidates = feats.vocab.select(F.col("term_index").alias("index"))
    scores = SE.complete_scores(tested, candidates)
    feats.scores = scores
    ranked = scores.orderBy(*SE.ranking_order("p_value")).select("index").limit(max_k)
    feats.ranked = [int(r["index"]) for r in ranked.collect()]


def training_partitions(n_rows: int, cores: int) -> int:
    """Partitions of a bounded number of rows each, however many rows there are."""
    return max(1, min(cores, math.ceil(n_rows / FEW_ROWS)), math.ceil(n_rows / MANY_ROWS))


# ---------------------------------------------------------------- featurised splits

def classifier_state(spark: SparkSession, tables_dir: str, as_coded: bool = False) -> JobState:
    """Where the classifier jobs keep splits, models and logs of the present reviews and stop list."""
    return JobState(spark, "classifier", {"reviews": read_reviews(spark, tables_dir), "stop_words": read_stop_words(spark, tables_dir)},
                    seed=SPLIT_SEED, fitted_on="all labelled rows" if as_coded else "train")


def write_splits(spark: SparkSession, tables_dir: str, as_coded: bool = False) -> tuple[TrainedFeatures, JobState, str]:
    """Featurise the classifier rows and store them partitioned by split.

    The featurizer is fitted on training rows (or, with ``as_coded``, on all
    labelled rows before empty rows are dropped, as the original job did).
    Returns the trained features, the job's state and the stored splits'
    location. Splits stored for the same input are used again.
    """
    state = classifier_state(spark, tables_dir, as_coded)
    words = stop_words(spark, tables_dir)
    stored = state.find("splits")
    if stored:
        vocab = spark.read.parquet(stored["vocabulary"]).persist(PERSIST)
        feats = TrainedFeatures(FE.Featurizer.from_vocabulary(vocab), vocab, stored["labels"], words, ranked=stored["ranked"])
        return feats, state, stored["path"]
    terms = (labelled(review_terms_table(spark, tables_dir))
             .select("review_id", "category", "terms").persist(PERSIST))
    rows = with_split(nonempty(terms))
    fit_rows = terms if as_coded else rows.where(F.col("split") == "train")
    feats = fit_features(spark, fit_rows, words)
    vectors = featurize(spark, rows, feats)
    path, vocabulary = state.new_path("splits"), state.new_path("vocabulary")
    feats.vocab.write.parquet(vocabulary)
    (vectors.select("review_id", "category", "label",
                    F.col("tfidf").alias("features"),
                    F.size(F.unwrap_udt("tf")["indices"]).alias("n_features"), "split")
     .write.partitionBy("split").parquet(path))
    featurizer = state.new_path("featurizer")
    PipelineModel(feats.text_model()).write().save(featurizer)
    terms.unpersist()
    if not as_coded:
        train = read_splits(spark, path).where(F.col("split") == "train").withColumnRenamed("features", "tfidf")
        score_features(feats, train)
    state.publish("splits", path=path, vocabulary=vocabulary, featurizer=featurizer, labels=feats.labels, ranked=feats.ranked)
    return feats, state, path


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Stored splits read back through a new session (shared SparkContext)."""
    return spark.newSession().read.parquet(path)


def write_featurized_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featurise, store as Parquet partitioned by split, read back."""
    _, _, path = write_splits(spark, tables_dir)
    return read_splits(spark, path).select("review_id", "split", "category", "label", "n_features")


# ---------------------------------------------------------------- models

def model_stages(feats: TrainedFeatures, k: int | None, p: int | None) -> tuple[list, str]:
    """Selection and normalisation stages from ``features`` on, and the name of their output."""
    stages = []
    col = "features"
    if k is not None:
        stages.append(VectorSlicer(indices=feats.selected(k) or [0], inputCol=col, outputCol="selected"))
        col = "selected"
    if p is not None:
        stages.append(Normalizer(p=float(p), inputCol=col, outputCol="normalized"))
        col = "normalized"
    return stages, col


def svm(reg_param: float, max_iter: int, standardization: bool = True) -> LinearSVC:
    return LinearSVC(regParam=reg_param, maxIter=max_iter, standardization=standardization,
                     fitIntercept=True)


@dataclass
class PreparedRows:
    """Selected, normalised vectors of the splits, ready for many models."""

    feats: TrainedFeatures
    k: int | None
    p: int | None
    chunks: dict[str, RDD]

    def fit(self, settings: list[tuple[float, bool]], limits: list[int]) -> tuple[dict, dict]:
        """One SVM per category for each setting and iteration limit; see :func:`linear_svm.fit`."""
        return SVM.fit(self.chunks["train"], len(self.feats.selected(self.k)) or 1, len(self.feats.labels), settings, limits)

    def model(self, spark: SparkSession, linear: SVM.LinearModel) -> CategoryModel:
        own = self.feats.featurizer
        chosen = self.feats.selected(self.k) or [0]
        return CategoryModel.of(spark, [(own.terms or [""])[i] for i in chosen], [(own.idf or [0.0])[i] for i in chosen],
                                self.feats.labels, self.p, linear)

    def release(self) -> None:
        for part in self.chunks.values():
            part.unpersist()


def prepared_rows(splits: DataFrame, feats: TrainedFeatures, k: int | None, p: int | None,
                  names: tuple[str, ...] = ("train",)) -> PreparedRows:
    """The named splits as cached chunks of vectors with ``k`` features and unit ``p`` norm."""
    stages, col = model_stages(feats, k, p)
    vectors = PipelineModel(stages).transform(splits) if stages else splits
    chunks = {}
    for name in names:
        rows = vectors.where(F.col("split") == name)
        rows = rows.where(F.col("label").isNotNull()) if name == "train" else rows
        tasks = training_partitions(splits.where(F.col("split") == name).count(), splits.sparkSession.sparkContext.defaultParallelism)
        chunks[name] = SVM.chunks(rows, col, "label", tasks, grouped=k is not None and k <= FEW_FEATURES)
    return PreparedRows(feats, k, p, chunks)


@dataclass
class Classifier:
    feats: TrainedFeatures
    model: CategoryModel
    state: JobState


def train_classifier(spark: SparkSession, tables_dir: str, k: int | None = DEFAULT_K,
                     p: int | None = 2, reg_param: float = DEFAULT_REG,
                     max_iter: int = DEFAULT_ITER) -> Classifier:
    """Featurise on train, select k terms by p-value, normalise, fit one SVM per category."""
    feats, state, path = write_splits(spark, tables_dir)
    prepared = prepared_rows(read_splits(spark, path), feats, k, p)
    models, _ = prepared.fit([(reg_param, True)], [max_iter])
    prepared.release()
    return Classifier(feats, prepared.model(spark, models[reg_param, True, max_iter]), state)


def multiclass_category_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category of every validation and test review."""
    clf = train_classifier(spark, tables_dir)
    held_out = job_rows(spark, tables_dir).where(F.col("split").isin("validation", "test"))
    found = clf.model.predict(held_out, ["review_id", "split", "category"])
    return found.join(F.broadcast(clf.feats.label_table(spark)), "category", "left").select(
        "review_id", "split", "category", "label", "prediction", "predicted_category")


def binary_category_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One SVM separating the most frequent category from all others."""
    feats, _, path = write_splits(spark, tables_dir)
    splits = read_splits(spark, path)
    stages, col = model_stages(feats, DEFAULT_K, 2)
    data = PipelineModel(stages).transform(splits).withColumn(
        "target", F.when(F.col("label") == 0.0, 1.0).otherwise(0.0))
    n_train = splits.where(F.col("split") == "train").count()
    train = (data.where(F.col("split") == "train").select("target", col)
             .repartition(training_partitions(n_train, spark.sparkContext.defaultParallelism)).persist(PERSIST))
    model = svm(DEFAULT_REG, DEFAULT_ITER).setFeaturesCol(col).setLabelCol("target").fit(train)
    train.unpersist()
    scored = model.transform(data.where(F.col("split").isin("validation", "test")))
    return scored.select("review_id", "split", "target",
                         F.unwrap_udt("rawPrediction")["values"][1].alias("margin"),
                         "prediction")


def category_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's SVM weight on every selected term, and its intercept."""
    model = train_classifier(spark, tables_dir).model
    categories = spark.createDataFrame(list(enumerate(zip(model.categories, model.intercepts))),
                                       "label int, c struct<category:string,intercept:double>").select("label", "c.*")
    weights = model.terms.select("term", F.posexplode("coefficients").alias("label", "weight"))
    return weights.join(F.broadcast(categories), "label").select("category", "term", "weight", "intercept")


def reloaded_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions on test rows from the fitted model and from a saved copy
    loaded back in a new session; the two must agree on every row."""
    clf = train_classifier(spark, tables_dir)
    reloaded = CategoryModel.load(spark.newSession(), clf.model.save(clf.state.new_path("round-trip-model")))
    test = job_rows(spark, tables_dir).where(F.col("split") == "test")
    before = clf.model.predict(test, ["review_id", "terms"]).withColumnRenamed("prediction", "prediction_before")
    after = reloaded.predict(before, ["review_id", "prediction_before"])
    return after.select("review_id", "prediction_before", F.col("prediction").alias("prediction_after"))


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of classifier rows with the same term list spread over splits.

    Reviews whose terms are identical are the same input to the classifier;
    when such copies sit in train and in validation or test, held-out F1 is
    optimistic. Rows are grouped by a SHA-256 of their term list in one
    aggregation with per-split counts (partial sums before the shuffle, so a
    very large copy group does not burden one task); groups seen in more than
    one split are returned with the smallest review key as an example.
    """
    rows = job_rows(spark, tables_dir)
    key = F.sha2(F.concat_ws("\u0001", "terms"), 256)
    counts = rows.groupBy(key.alias("terms_sha256")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col("split") == s, F.lit(1))).alias(f"n_{s}") for s in SPLITS],
        F.count_distinct("category").alias("n_categories"),
        F.min("review_id").alias("example_review_id"))
    in_splits = sum((F.col(f"n_{s}") > 0).cast("int") for s in SPLITS)
    return counts.where(in_splits > 1).select(
        "terms_sha256", "n_rows", *[f"n_{s}" for s in SPLITS], "n_categories", "example_review_id")


def duplicate_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of classifier rows that fall into more than one split, apart from case and white space.

    Rows are counted per text and review before the shuffle, so a text that
    very many reviews share doesn't burden one task with its rows.
    """
    text = F.trim(F.regexp_replace(F.lower("review_text"), "[ \\t\\n\\x0B\\f\\r]+", " "))
    counts = job_rows(spark, tables_dir).groupBy(text.alias("text")).agg(
        F.count_distinct("review_id").alias("n_reviews"),
        *[F.count(F.when(F.col("split") == s, F.lit(1))).alias(f"n_{s}") for s in SPLITS])
    return counts.where(sum((F.col(f"n_{s}") > 0).cast("int") for s in SPLITS) > 1)
