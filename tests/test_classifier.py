import numpy as np
import pytest
from pyspark.sql import functions as F
from textlens.operators import category_model
from textlens.operators.category_model import CategoryModel
from textlens.operators.linear_svm import LinearModel
from textlens.plans import classifier as C


def test_split_fraction_example(spark):
    df = spark.createDataFrame([(500000000003,)], "review_id long")
    from textlens.functions.stats import hash_fraction
    u = df.select(hash_fraction(1, "review_id").alias("u")).collect()[0]["u"]
    assert u == pytest.approx(0.6027501581702381)


def test_split_does_not_depend_on_partitioning(spark, sf0001):
    a = C.split_assignment(spark, sf0001)
    b = C.with_split(a.drop("split").repartition(7))
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())
    # Copies of one review land in one split.
    per_key = a.groupBy("review_id").agg(F.count_distinct("split").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_model_knows_k_terms_and_a_saved_copy_agrees(spark, sf0001):
    clf = C.train_classifier(spark, sf0001, k=10, p=2, reg_param=0.1, max_iter=5)
    assert clf.model.terms.count() == 10
    rows = C.reloaded_model_predictions(spark, sf0001).collect()
    assert len(rows) == C.job_rows(spark, sf0001).where("split = 'test'").count()
    assert all(r.prediction_before == r.prediction_after for r in rows)


def test_margins_are_those_of_the_vectors(spark):
    linear = LinearModel(np.array([[1.0, -2.0, 0.5], [0.0, 1.0, 1.0]]), np.array([0.1, -0.1]))
    idf = np.array([0.5, 2.0, 1.5])
    texts = [["a", "b", "a"], ["c", "unknown", "c", "c", "b"], [], ["unknown"], ["a"] * 3 + ["c"]]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "id int, terms array<string>, category string")
    for norm in (None, 1, 2):
        model = CategoryModel.of(spark, "abc", idf, ["x", "y"], norm, linear)
        got = [(r.id, r.margins) for r in model.margins(rows, ["id"]).collect()]
        assert len(got) == 2 * len(texts)
        for i, margins in got:
            v = np.array([texts[i].count(t) for t in "abc"]) * idf
            length = 1.0 if norm is None else np.linalg.norm(v, norm)
            assert margins == pytest.approx(linear.coefficients @ (v / length if length else v) + linear.intercepts)
        wrong = {r.id for r in model.predict(rows, ["id", "category"]).where("predicted_category <> category").select("id").collect()}
        explained = model.explain_errors(rows, ["id", "category"]).groupBy("id").agg(
            F.sum("pull").alias("pull"), F.first("margin_gap").alias("gap"), F.count("*").alias("n")).collect()
        assert {r.id for r in explained} == {i for i in wrong if set(texts[i]) & set("abc")}
        for r in explained:  # every row is there twice; intercepts differ by 0.2 in favour of x
            assert r.gap > 0 and r.gap - r.pull / 2 == pytest.approx(-0.2)


def test_small_models_score_without_a_shuffle_and_large_ones_agree(spark, monkeypatch):
    linear = LinearModel(np.array([[1.0, -2.0, 0.5], [0.0, 1.0, 1.0]]), np.array([0.1, -0.1]))
    rows = spark.createDataFrame([(0, ["a", "b", "a"]), (1, []), (2, None), (3, ["unknown"]), (4, ["c"])], "id int, terms array<string>")
    for norm in (None, 1, 2):
        model = CategoryModel.of(spark, "abc", [0.5, 2.0, 1.5], ["x", "y"], norm, linear)
        own = model.margins(rows, ["id"])
        assert "Exchange" not in own._jdf.queryExecution().executedPlan().toString()
        got = {r.id: r.margins for r in own.collect()}
        with monkeypatch.context() as patch:
            patch.setattr(category_model, "BROADCAST_BYTES", 0)
            joined = {r.id: r.margins for r in model.margins(rows, ["id"]).collect()}
        assert got.keys() == joined.keys() == set(range(5))
        for i, margins in got.items():
            assert margins == pytest.approx(joined[i])


def test_featurizer_fits_on_train_only(spark, sf0001):
    feats, _, path = C.write_splits(spark, sf0001)
    splits = C.read_splits(spark, path)
    train_terms = set(feats.featurizer.terms)
    held_out = C.job_rows(spark, sf0001).where(F.col("split") != "train")
    only_held_out = (held_out.select(F.explode("terms").alias("t")).distinct()
                     .join(C.job_rows(spark, sf0001).where(F.col("split") == "train")
                           .select(F.explode("terms").alias("t")).distinct(), "t", "left_anti"))
    assert not (set(r["t"] for r in only_held_out.collect()) & train_terms)
    assert splits.where(F.col("split") == "train").where(F.col("label").isNull()).count() == 0
