"""Analyses of the tuning trial log: winners, curves, summaries, resumption.

The tuning job appends one row per finished trial to a CSV log; these jobs
read a trial table and answer the questions asked of a search: which setting
won each run, how validation F1 moves along one setting, what each setting
value costs and scores on average, and what a stopped run still has to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import trials as TR
from textlens.session import job_folder
from textlens.sources import trials as trial_io
from textlens.sources.tables import read_trial_log


def trial_log_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the trial table to a new CSV folder and read it back.

    Each call writes to its own folder, so the rows read back are exactly
    the rows appended by this call.
    """
    path = f"{job_folder(spark, 'trial-csv', tables_dir)}/{uuid.uuid4().hex}"
    trial_io.append_trials(read_trial_log(spark, tables_dir), path)
    return trial_io.read_trials(spark, path)


def best_trial_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.best_trial_per_run(read_trial_log(spark, tables_dir))


def trial_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.trial_curves(read_trial_log(spark, tables_dir))


def trial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.trial_summary(read_trial_log(spark, tables_dir))


def trials_to_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.trials_to_resume(read_trial_log(spark, tables_dir))
