import datetime as dt

import pytest

from textlens.operators import metrics as M
from textlens.operators import trials as TR
from textlens.sources.tables import TRIAL_LOG_SCHEMA


def test_weighted_f1_and_class_scores(spark):
    preds = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)],
                                  "label double, prediction double")
    scores = {r["class"]: r for r in M.class_scores(preds, "label", "prediction").collect()}
    assert scores[0.0]["f1"] == pytest.approx(2 / 3)
    assert scores[1.0]["f1"] == pytest.approx(2 / 5)
    assert scores[2.0]["f1"] == 0.0
    row = M.weighted_f1(preds, "label", "prediction").collect()[0]
    assert row["weighted_f1"] == pytest.approx(7 / 15)
    assert row["n"] == 6 and row["accuracy"] == pytest.approx(3 / 6)


def test_weighted_f1_agrees_with_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    rows = [(float(i % 4), float((i * 7) % 5 % 4)) for i in range(60)]
    preds = spark.createDataFrame(rows, "label double, prediction double")
    ours = M.weighted_f1(preds, "label", "prediction").collect()[0]["weighted_f1"]
    theirs = MulticlassClassificationEvaluator(metricName="f1").evaluate(preds)
    assert ours == pytest.approx(theirs)


def test_majority_confusion_breaks_ties_by_category(spark):
    rows = [("p1", "b"), ("p1", "a"), ("p2", "c"), ("p2", "c"), ("p2", None), ("p3", None)]
    df = spark.createDataFrame(rows, "product_id string, category string")
    got = {(r["true_class"], r["predicted_class"]): r["n_rows"]
           for r in M.majority_confusion(df, "product_id", "category").collect()}
    assert got == {("a", "a"): 1, ("b", "a"): 1, ("c", "c"): 2}


def _log(spark, rows):
    """A trial log built from made-up trials for the test."""
    t0 = dt.datetime(2020, 1, 1)
    full = []
    for run, trial, minute, k, reg, it, p, f1 in rows:
        full.append((run, trial, t0 + dt.timedelta(minutes=minute, microseconds=123456), k, reg, it, p,
                     None if f1 is None else 0.9, f1, 4, 1, 1, 1))
    return spark.createDataFrame(full, TRIAL_LOG_SCHEMA)


def test_best_trial_prefers_earliest_on_ties(spark):
    log = _log(spark, [(1, 0, 0, 10, 0.01, 10, 2, 0.70), (1, 1, 1, 10, 0.01, 100, 2, 0.75),
                       (1, 2, 2, 10, 0.1, 10, 2, 0.75), (1, 3, 3, 10, 0.1, 100, 2, 0.60),
                       (2, 0, 0, 10, 0.01, 10, 1, None)])
    best = TR.best_trial_per_run(log).collect()
    assert [(r["run_id"], r["trial_no"]) for r in best] == [(1, 1)]


def test_trials_to_resume_lists_missing_settings(spark):
    log = _log(spark, [(7, 0, 0, 10, 0.01, 10, 1, 0.5), (7, 1, 1, 10, 0.01, 10, 2, None)])
    todo = TR.trials_to_resume(log).collect()
    assert len(todo) == 23 and 0 not in {r["trial_no"] for r in todo}


def test_trial_curves_keep_latest_row(spark):
    log = _log(spark, [(1, 0, 0, 10, 0.01, 10, 1, 0.5), (1, 0, 5, 10, 0.01, 10, 1, 0.6),
                       (1, 2, 1, 10, 0.1, 10, 1, 0.7)])
    rows = sorted((r["reg_param"], r["f1_val"], r["point"]) for r in TR.trial_curves(log).collect())
    assert rows == [(0.01, 0.6, 1), (0.1, 0.7, 2)]


def test_trial_summary_counts_repeats_once(spark):
    rows = [(1, 0, 0, 10, 0.01, 10, 2, 0.7)] * 2 + [(1, 1, 1, 10, 0.01, 100, 2, 0.8)]
    summary = {(r["setting"], r["value"]): r for r in TR.trial_summary(_log(spark, rows)).collect()}
    assert summary[("max_iter", 10.0)]["n_trials"] == 1
    assert summary[("num_top_features", 10.0)]["mean_f1_val"] == pytest.approx(0.75)


def test_weighted_f1_of_no_rows(spark):
    from textlens.operators.metrics import weighted_f1

    nothing = spark.createDataFrame([], "truth string, guess string")
    assert weighted_f1(nothing, "truth", "guess").first().n == 0
