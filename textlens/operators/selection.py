"""Chi-square feature scoring and selection over vectorised documents.

Each distinct feature value, zero included, is a level, and the levels of a
feature are tested for independence from the labels (Pearson chi-square).

* ``chi_square_statistics`` computes the statistic and degrees of freedom
  with a DataFrame aggregation over the stored (non-zero) entries only: the
  zero level of each feature is derived from label totals instead of being
  counted, so the work grows with the stored entries, plain SQL can check
  it, and there is no limit on the number of distinct values.
* ``chi_square_scores`` adds the p-value: the upper tail of the chi-square
  distribution computed as one minus the CDF in double precision, exactly
  as MLlib's ``ChiSquareTest`` reports it (it underflows to 0 for strong
  features).
* ``chi_square_test_scores`` runs MLlib's ``ChiSquareTest`` itself; the
  tests use it to check the other two.

Selection keeps the k best features and breaks ties by feature index. The
selected index list is bounded by k.
"""

from __future__ import annotations

from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.stats import chi_square_p_value
from textlens.operators.features import explode_vector

RANKINGS = ("p_value", "statistic")


def chi_square_test_scores(vectors: DataFrame, features: str = "tfidf",
                           label: str = "label") -> DataFrame:
    """``(index, statistic, dof, p_value)`` per feature with a stored non-zero value.

    Features that are zero in every row do not appear; callers that need
    every feature fill them in as constant (statistic 0, dof 0, p-value 1).
    """
    result = ChiSquareTest.test(vectors.select(features, label), features, label, flatten=True)
    return result.select(F.col("featureIndex").cast("int").alias("index"),
                         F.col("statistic").cast("double").alias("statistic"),
                         F.col("degreesOfFreedom").cast("int").alias("dof"),
                         F.col("pValue").cast("double").alias("p_value"))


def label_parts(vectors: DataFrame, features: str = "tf", label: str = "label",
                sizes: DataFrame | None = None) -> DataFrame:
    """``(index, label, part, levels, S, L)`` per label and feature stored in its rows.

    For each feature, O counts rows per (value, label) over non-zero values.
    ``part`` sums ``O^2 / (level total * L)`` over the label's cells, ``S`` is
    their O and ``L`` the label's rows. ``levels`` adds up to the feature's
    non-zero levels over all labels. ``sizes`` has ``L`` of each label; without
    it the rows are counted.
    """
    entries = explode_vector(vectors.select(features, label), features, [label]) \
        .where(F.col("value") != 0)
    # one row per class
    labels = F.broadcast(label_sizes(vectors, label) if sizes is None else sizes)
    cells = (entries.groupBy("index", "value", label).agg(F.count(F.lit(1)).alias("O"))
             .join(labels, label))
    level = Window.partitionBy("index", "value")
    # a level is counted in the cell of its smallest label, so the entries are read once
    per_level_label = cells.select(
        "index", label,
        (F.col("O").cast("double") * F.col("O") / (F.sum("O").over(level) * F.col("L"))).alias("part"),
        (F.col(label) == F.min(label).over(level)).cast("int").alias("new_level"), "O", "L")
    return per_level_label.groupBy("index", label).agg(
        F.sum("part").alias("part"), F.sum("new_level").alias("levels"), F.sum("O").alias("S"), F.first("L").alias("L"))


def label_sizes(vectors: DataFrame, label: str = "label") -> DataFrame:
    """``L``, the number of rows, of each label."""
    return vectors.groupBy(label).agg(F.count(F.lit(1)).alias("L"))


def chi_square_statistics(vectors: DataFrame, features: str = "tf", label: str = "label",
                          sizes: DataFrame | None = None, parts: DataFrame | None = None) -> DataFrame:
    """``(index, statistic, dof, levels)`` per feature stored in some row.

    With label totals L, N rows and S_c rows of label c where the feature is
    non-zero, the zero level contributes ``(N - 2 df + sum_c S_c^2 / L_c) / Z``
    with ``df = sum_c S_c`` and ``Z = N - df``, so only stored entries are
    aggregated. ``statistic = N (sum O^2 / (level total * L) + zero part - 1)``.
    ``sizes`` and ``parts`` are those of ``label_parts``, for callers that have them.
    """
    labels = label_sizes(vectors, label) if sizes is None else sizes
    n_rows = labels.agg(F.sum("L")).scalar()
    n_labels = labels.agg(F.count(F.lit(1))).scalar()
    per_label = label_parts(vectors, features, label, sizes) if parts is None else parts
    per_feature = per_label.groupBy("index").agg(
        F.sum("part").alias("A"), F.sum("levels").alias("nonzero_levels"),
        F.sum(F.col("S").cast("double") * F.col("S") / F.col("L")).alias("B"),
        F.sum("S").alias("doc_freq"))
    n = n_rows.cast("double")
    z = n - F.col("doc_freq")
    zero_part = F.when(z > 0, (n - 2.0 * F.col("doc_freq") + F.col("B")) / z).otherwise(F.lit(0.0))
    all_levels = F.col("nonzero_levels") + F.when(z > 0, F.lit(1)).otherwise(F.lit(0))
    return (per_feature
            .select("index",
                    F.when(all_levels > 1, n * (F.col("A") + zero_part - 1.0))
                    .otherwise(F.lit(0.0)).alias("statistic"),
                    F.when(all_levels > 1, (all_levels - 1) * (n_labels - 1))
                    .otherwise(F.lit(0)).cast("int").alias("dof"),
                    all_levels.cast("int").alias("levels")))


def chi_square_scores(vectors: DataFrame, features: str = "tfidf", label: str = "label",
                      sizes: DataFrame | None = None, parts: DataFrame | None = None) -> DataFrame:
    """``(index, statistic, dof, p_value)`` per stored feature.

    The statistic and degrees of freedom come from the sparse aggregation of
    ``chi_square_statistics``; the p-value is the same one-minus-CDF that
    MLlib's test reports, so selections agree with MLlib's selectors.
    """
    stats = chi_square_statistics(vectors, features, label, sizes, parts)
    return stats.select("index", "statistic", "dof",
                        chi_square_p_value("statistic", "dof").alias("p_value"))


def complete_scores(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Give every candidate index a score; absent ones are constant features.

    ``candidates`` has an ``index`` column (the vocabulary, or every bucket).
    """
    joined = candidates.select("index").join(scores, "index", "left")
    fills = {"statistic": 0.0, "dof": 0}
    if "p_value" in scores.columns:
        fills["p_value"] = 1.0
    return joined.fillna(fills)


def ranking_order(rank_by: str = "p_value") -> list:
    """Sort keys of a feature ranking: best score first, then smaller index.

    Scores are compared at twelve significant digits. Features with identical
    contingency tables have mathematically equal scores, but sums taken in a
    different order (which depends on partitioning) can differ in the last
    bits of a double; rounding makes those ties real, so they go to the
    smaller index on every run, while different scores stay apart.
    """
    if rank_by not in RANKINGS:
        raise ValueError(f"rank_by must be one of {RANKINGS}")
    score = F.format_string("%.11e", F.col(rank_by)).cast("double")
    return [score.asc() if rank_by == "p_value" else score.desc(), F.col("index").asc()]


def top_features(scores: DataFrame, k: int, rank_by: str = "p_value") -> DataFrame:
    """The ``k`` best features: smallest p-value or largest statistic.

    Ties go to the smaller index. ``rank`` numbers the kept features from 1.
    """
    order = ranking_order(rank_by)
    kept = scores.orderBy(*order).limit(k)
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def selected_indices(selection: DataFrame) -> list[int]:
    """The kept indices in ascending order; at most k values."""
    return sorted(int(r["index"]) for r in selection.select("index").collect())


def category_contributions(vectors: DataFrame, sizes: dict[float, int], features: str = "tfidf", label: str = "label",
                           parts: DataFrame | None = None) -> DataFrame:
    """``(index, label, contribution)``: what each label adds to the chi-square statistic of each stored feature.

    ``sizes`` has the number of rows of each label. Only stored cells are
    aggregated; what absent ones add follows from the totals. With E the
    expected rows of a cell and O its rows, that is E for O = 0, and the zero
    level's O and E are the label's and the feature's remaining rows. ``parts``
    are those of ``label_parts``, for callers that have them.
    """
    total = float(sum(sizes.values()))
    size = F.create_map(*[F.lit(x) for known, n in sizes.items() for x in (float(known), float(n))]) if sizes else F.lit(None)
    # (O - E)^2 / E - E is O^2 / E - 2 O, and E is the level's total * L / all rows
    excess = total * F.col("part") - 2.0 * F.col("S")
    by_label = (label_parts(vectors, features, label) if parts is None else parts).select(
        "index", label, excess.alias("excess"), F.col("S").cast("double").alias("stored"))
    # at most one entry for each label
    by_feature = by_label.groupBy("index").agg(F.sum("stored").alias("rows"), F.map_from_entries(
        F.collect_list(F.struct(label, F.struct("excess", "stored")))).alias("found"))
    each = by_feature.select("index", "rows", "found", F.explode(size).alias(label, "size"))
    own = F.col("found")[F.col(label)]
    expected_zero = (F.lit(total) - F.col("rows")) * F.col("size") / total
    zero = F.col("size") - F.coalesce(own["stored"], F.lit(0.0)) - expected_zero
    return each.select("index", label, (F.coalesce(own["excess"], F.lit(0.0)) + F.col("rows") * F.col("size") / total
                                        + F.when(expected_zero > 0, zero * zero / expected_zero).otherwise(0.0)).alias("contribution"))
