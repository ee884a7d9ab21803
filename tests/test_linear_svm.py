import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from textlens.operators import linear_svm as svm


@pytest.fixture(scope="module")
def data(spark):
    draw = np.random.default_rng(5)
    centres = draw.random((3, 12)) * (draw.random((3, 12)) < 0.5)
    labels = draw.integers(0, 3, 300)
    x = np.maximum(centres[labels] + draw.normal(0, 0.4, (300, 12)), 0) * np.linspace(0.2, 5, 12)
    x[:, 4] = 0  # a feature that no row has
    rows = [(float(c), Vectors.sparse(12, [(j, float(v)) for j, v in enumerate(r) if v])) for c, r in zip(labels, x)]
    return x, labels, spark.createDataFrame(rows, ["label", "x"]).repartition(1).persist()


def objective(x, labels, category, w, b, reg, standardization):
    side = np.where(labels == category, 1, -1)
    spread = x.std(axis=0, ddof=1) if standardization else 1
    return np.maximum(0, 1 - side * (x @ w + b)).mean() + reg / 2 * ((w * spread) ** 2).sum()


def test_models_trained_together_are_as_good_as_mllib_alone(data):
    x, labels, rows = data
    parts = svm.chunks(rows, "x", "label", 3)
    models, seconds = svm.fit(parts, 12, 3, [(0.01, True), (0.5, True), (0.1, False)], [10, 100])
    assert len(models) == 6 and 0 < seconds[10] <= seconds[100]
    for (reg, standard, limit), model in models.items():
        if limit == 100:
            for c in (0, 2):
                alone = LinearSVC(regParam=reg, maxIter=100, standardization=standard, featuresCol="x", labelCol="own").fit(
                    rows.withColumn("own", (F.col("label") == c).cast("double")))
                ours = objective(x, labels, c, model.coefficients[c], model.intercepts[c], reg, standard)
                assert ours <= 1.01 * objective(x, labels, c, alone.coefficients.toArray(), alone.intercept, reg, standard)
    few = [objective(x, labels, 0, models[0.01, True, n].coefficients[0], models[0.01, True, n].intercepts[0], 0.01, True) for n in (10, 100)]
    assert few[0] >= few[1]


def test_batches_of_models_change_nothing(data, monkeypatch):
    parts = svm.chunks(data[2], "x", "label", 2)
    whole, _ = svm.fit(parts, 12, 3, [(0.1, True), (1.0, True)], [5])
    monkeypatch.setattr(svm, "COEFFICIENTS_AT_ONCE", 30)
    batched, _ = svm.fit(parts, 12, 3, [(0.1, True), (1.0, True)], [5])
    for key in whole:
        np.testing.assert_allclose(whole[key].coefficients, batched[key].coefficients)


def test_tasks_add_up_their_sums_before_the_driver_gets_them(data, monkeypatch):
    parts = svm.chunks(data[2], "x", "label", 6)
    whole = svm.moments(parts, 12)
    monkeypatch.setattr(svm, "FEW", 0)
    monkeypatch.setattr(svm, "SLICE", 5)
    received = []
    collect = type(parts).collect
    monkeypatch.setattr("pyspark.RDD.collect", lambda rdd: received.append(collect(rdd)) or received[-1])
    sliced = svm.moments(parts, 12)
    assert sliced[0] == whole[0] == 300
    np.testing.assert_allclose(sliced[1], data[0].mean(axis=0))
    np.testing.assert_allclose(sliced[2], data[0].std(axis=0, ddof=1), atol=1e-9)
    assert sum(values.size for _, (_, values) in received[-1]) == 1 + 12 + 12


def test_rows_with_the_same_vector_are_trained_as_one(spark):
    cases = [(0.0, {0: 1.0}), (1.0, {1: 1.0}), (1.0, {0: 1.0}), (0.0, {}), (1.0, {0: 0.6, 1: 0.8})]
    rows = spark.createDataFrame([(c, Vectors.sparse(2, x)) for n, (c, x) in enumerate(cases) for _ in range(40 * n + 60)], ["label", "x"])
    alone, together = svm.chunks(rows, "x", "label", 3), svm.chunks(rows, "x", "label", 3, grouped=True)
    assert together.map(lambda chunk: len(chunk.labels)).sum() == len(cases)
    for a, b in zip(svm.moments(alone, 2), svm.moments(together, 2)):
        np.testing.assert_allclose(a, b)
    (expected, _), (found, _) = (svm.fit(x, 2, 2, [(0.1, True)], [5]) for x in (alone, together))
    np.testing.assert_allclose(found[0.1, True, 5].coefficients, expected[0.1, True, 5].coefficients, atol=1e-9)
    model = expected[0.1, True, 5]
    assert svm.confusion(together, model).tolist() == svm.confusion(alone, model).tolist()


def test_confusion_and_weighted_f1(spark):
    cases = [(0.0, 0), (0.0, 0), (0.0, 1), (1.0, 1), (None, 0), (1.0, None)]
    rows = spark.createDataFrame([(c, Vectors.sparse(2, {} if i is None else {i: 1.0})) for c, i in cases], ["label", "x"])
    model = svm.LinearModel(np.eye(2), np.array([0.0, 0.5]))
    counts = svm.confusion(svm.chunks(rows, "x", "label", 2), model)
    assert counts.tolist() == [[2, 1], [0, 2], [1, 0]]
    assert svm.weighted_f1(counts) == pytest.approx((3 * 4 / 6 + 2 * 4 / 5) / 6)
    assert svm.weighted_f1(np.zeros((3, 2))) is None


def test_products_take_memory_for_entries_not_for_rows_times_features():
    draw = np.random.default_rng(3)
    row, feature, value = np.repeat(np.arange(2000), 2), draw.permutation(4000), draw.random(4000)
    row[:40], feature[40:60] = 7, feature[40]  # a long row and a frequent feature
    table, expected, found = draw.random((4000, 3)), np.zeros((2000, 3)), np.zeros((2000, 3))
    np.add.at(expected, row, value[:, None] * table[feature])
    entries = svm.Sums.of(row, feature, value)
    tracemalloc.start()
    entries.add(table, found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(found, expected)
    assert peak < 1 << 20  # a matrix of these rows and features takes 64 MB


def test_models_trained_at_a_time_fit_a_small_driver():
    width = 36_000
    count = svm.COEFFICIENTS_AT_ONCE // width
    curve, target = np.linspace(1, 50, width), np.random.default_rng(1).random(width)
    tracemalloc.start()
    descent = svm.Descent(count, width, [10, 100])
    for _ in range(15):
        away = descent.trial - target
        descent.advance(0.5 * (curve * away ** 2).sum(axis=1), curve * away)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count > 1 and descent.steps.min() >= 10 and peak < 256 << 20
