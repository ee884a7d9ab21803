"""Analyses of the tuning trial log.

The log is appended while trials run, so it can hold identical repeated
rows and, for resumed runs, settings logged twice with different values.
Each analysis says how it treats them. All reductions are aggregations or
windows keyed by run and setting, groups of a few dozen rows at most.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SETTINGS = ("num_top_features", "reg_param", "max_iter", "p")

# The standard grid: k, regParam, maxIter and norm p, last axis fastest.
STANDARD_GRID = tuple(itertools.product((10, 2000), (0.01, 0.1, 1.0), (10, 100), (1, 2)))


def best_trial_per_run(log: DataFrame) -> DataFrame:
    """Per run, the trial with the highest validation F1.

    Ties go to the earlier ``logged_at``, then the smaller ``trial_no``.
    ``max_by`` is a partial aggregation, so a run with many rows reduces on
    the map side.
    """
    cols = ["trial_no", "logged_at", *SETTINGS, "f1_train", "f1_val"]
    order = F.struct(F.col("f1_val"), (-F.unix_micros("logged_at")).alias("t"),
                     (-F.col("trial_no")).alias("n"))
    best = (log.where(F.col("f1_val").isNotNull())
            .groupBy("run_id").agg(F.max_by(F.struct(*cols), order).alias("b")))
    return best.select("run_id", *[F.col(f"b.{c}").alias(c) for c in cols])


def trial_curves(log: DataFrame, along: str = "reg_param") -> DataFrame:
    """Validation F1 along one setting for each combination of the others.

    Where a run logged one setting more than once, the latest row wins.
    ``point`` numbers the values of ``along`` ascending within each curve.
    """
    others = [s for s in SETTINGS if s != along]
    key = ["run_id", *others, along]
    latest = (log.where(F.col("f1_val").isNotNull())
              .groupBy(*key).agg(F.max_by("f1_val", F.struct("logged_at", "f1_val")).alias("f1_val")))
    curve = Window.partitionBy("run_id", *others).orderBy(F.col(along).asc())
    return latest.withColumn("point", F.row_number().over(curve).cast("int")).select(
        "run_id", *[c for c in SETTINGS if c != along], along, "f1_val", "point")


def trial_summary(log: DataFrame) -> DataFrame:
    """Mean fit time and mean validation F1 per value of each setting.

    Identical repeated rows count once. Each row is unpivoted into one entry
    per setting, so one aggregation covers all settings.
    """
    rows = log.where(F.col("runtime_training").isNotNull()).dropDuplicates()
    entries = F.array(*[F.struct(F.lit(s).alias("setting"), F.col(s).cast("double").alias("value"))
                        for s in SETTINGS])
    long = rows.select(F.explode(entries).alias("e"), "runtime_training", "f1_val")
    return long.groupBy(F.col("e.setting").alias("setting"), F.col("e.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.avg("runtime_training").alias("mean_fit_s"),
        F.avg("f1_val").alias("mean_f1_val"))


def grid_settings() -> list:
    """The standard grid as structs with their trial numbers."""
    return [F.struct(F.lit(i).alias("trial_no"), F.lit(k).alias("num_top_features"),
                     F.lit(float(r)).alias("reg_param"), F.lit(it).alias("max_iter"),
                     F.lit(p).alias("p"))
            for i, (k, r, it, p) in enumerate(STANDARD_GRID)]


def trials_to_resume(log: DataFrame) -> DataFrame:
    """Per run, the standard settings not yet finished (no row with an F1).

    Every run gets the fixed grid by exploding a 24-entry literal per run,
    then finished settings are removed with an anti join on run and setting.
    """
    runs = log.select("run_id").distinct()
    wanted = runs.select("run_id", F.explode(F.array(*grid_settings())).alias("g")).select(
        "run_id", "g.*")
    done = (log.where(F.col("f1_val").isNotNull())
            .select("run_id", *[F.col(s) for s in SETTINGS]).distinct())
    return wanted.join(done, ["run_id", *SETTINGS], "left_anti").select(
        "run_id", F.col("trial_no").cast("int"), F.col("num_top_features").cast("int"),
        F.col("reg_param").cast("double"), F.col("max_iter").cast("int"), F.col("p").cast("int"))
