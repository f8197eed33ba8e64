"""Queries over the flag history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagwright.operators import episodes, patients, runs, sketches
from flagwright.plans import flag_history
from flagwright.plans.outputs import store
from flagwright.sources.tables import parquet_tables, read_table
from flagwright.workspace import new_scratch_folder


def newly_flagged_cases(
    spark: SparkSession, data_dir: str, vendor_id: str | None = None
) -> DataFrame:
    """Return the latest run's rows for cases not flagged in the previous run, for each vendor or only `vendor_id`."""
    return runs.newly_flagged(_read_history(spark, data_dir), vendor_id)


def resolved_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases flagged in each vendor's previous run but not in its latest run."""
    return runs.resolved_cases(_read_history(spark, data_dir))


def misspelled_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false positives among the newly flagged cases: those spelled differently in the previous run."""
    return runs.find_case_id_variants(_read_history(spark, data_dir))


def run_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two runs compared for each vendor, with their sizes."""
    return runs.run_bounds(_read_history(spark, data_dir))


def missed_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a report was requested but no run was stored."""
    return runs.find_missed_weeks(
        _read_history(spark, data_dir), read_table(spark, data_dir, "report_requests")
    )


def newly_flagged_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the newly flagged cases for every past run, distinguishing returning from first-time cases."""
    return episodes.newly_flagged_in_every_run(_read_history(spark, data_dir))


def run_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's first-time, returning, carried-over and resolved cases."""
    return episodes.run_churn(_read_history(spark, data_dir))


def flag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each case was continuously flagged."""
    return episodes.build_episodes(_read_history(spark, data_dir))


def rule_changed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that remain flagged under different rules, which the newly flagged list does not show."""
    return episodes.rule_changes(_read_history(spark, data_dir))


def flag_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each vendor's flags still open after each subsequent run."""
    return episodes.survival_curve(_read_history(spark, data_dir))


def late_flag_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find newly flagged cases that a report missed or wrongly included because of late-arriving rows."""
    return episodes.late_restatements(_read_history(spark, data_dir))


def exception_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a rule flags far more cases than its baseline for that vendor."""
    return episodes.exception_spikes(_read_history(spark, data_dir))


def cross_vendor_flagged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients flagged at two or more vendors in the same week."""
    return patients.find_multi_vendor_patients(_read_history(spark, data_dir))


def flagged_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw snapshots, store them by vendor and run date, and return a load summary covering every row."""
    raw = parquet_tables(spark, data_dir)("flagged_history")
    return flag_history.load_summary(
        flag_history.load_history(raw, new_scratch_folder(spark, "flag-history"))
    )


def approx_rolling_flagged_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per run, then estimate distinct case counts over the last four runs and to date."""
    sketch_table = store(
        sketches.run_sketches(_read_history(spark, data_dir)),
        new_scratch_folder(spark, "run-sketches"),
    )
    return sketches.estimate_rolling_cases(sketch_table.read())


def approx_first_time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest runs against a stored Bloom filter to find cases never flagged before."""
    return flag_history.screen_first_time_flags(
        _read_history(spark, data_dir), new_scratch_folder(spark, "known-cases")
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flagged_history")
