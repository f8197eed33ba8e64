"""Queries that train models on earlier data and score later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagwright.models import clearing, forecast, notes, queues, risk
from flagwright.operators.count_logs import weekly_series
from flagwright.sources.tables import read_table

# Cutoffs between the training and scoring periods.
FIRST_SCORED_BATCH = "20250210"
FIRST_FORECAST_WEEK = date(2024, 11, 25)


def flag_persistence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each case in a vendor's previous run is flagged again in its latest run."""
    return risk.predict_flag_persistence(read_table(spark, data_dir, "flagged_history"))


def flag_persistence_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each case in a vendor's latest run will be flagged again in the next run."""
    return risk.predict_flag_persistence(
        read_table(spark, data_dir, "flagged_history"), hidden_runs=0
    ).drop("still_flagged")


def record_failure_model(
    spark: SparkSession, data_dir: str, first_batch: str = FIRST_SCORED_BATCH
) -> DataFrame:
    """Predict each record's failure probability from its own fields, for batches from `first_batch` onward."""
    return risk.predict_record_failure(
        read_table(spark, data_dir, "qc_results"), first_batch
    )


def note_rule_classifier(
    spark: SparkSession, data_dir: str, first_batch: str = FIRST_SCORED_BATCH
) -> DataFrame:
    """Predict the most likely rule for each reviewer note."""
    return notes.suggest_rules(read_table(spark, data_dir, "qc_results"), first_batch)


def weekly_count_forecast(
    spark: SparkSession, data_dir: str, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Forecast eight weeks of exception counts for each vendor and rule."""
    return forecast.forecast_weeks(
        weekly_series(read_table(spark, data_dir, "weekly_count_log")), first_week
    )


def expected_runs_to_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of runs a flagged case takes to clear, per vendor and rule."""
    return clearing.estimate_runs_to_clear(
        read_table(spark, data_dir, "flagged_history")
    )


def case_failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failing cases into six work queues based on the rules they fail."""
    return queues.cluster_failures(read_table(spark, data_dir, "qc_results"))
