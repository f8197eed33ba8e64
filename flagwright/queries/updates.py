"""Queries on status updates, whose timestamps are entered in Pacific time and reported in India time."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwright.functions.ages import AGE_UNITS
from flagwright.functions.times import INDIA, to_wall_time
from flagwright.operators import sketches, statuses
from flagwright.operators.typed_times import with_parsed_timestamps
from flagwright.plans import time_intake
from flagwright.sources.tables import read_table
from flagwright.workspace import new_scratch_folder

# Reference time for age calculations, fixed so that queries are reproducible.
AS_OF = datetime(2025, 3, 1, 5, tzinfo=ZoneInfo(INDIA))


def pacific_to_india_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's timestamp in Pacific, UTC and India time, or null if it is invalid."""
    return with_parsed_timestamps(
        _read_updates(spark, data_dir), "status_time_text"
    ).select(
        "update_id",
        F.col("wall_time").alias("pacific_time"),
        F.col("instant").alias("utc_time"),
        to_wall_time(F.col("instant"), INDIA).alias("india_time"),
    )


def timestamp_age(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the age of each valid timestamp in calendar units, using the India time zone."""
    timestamps_df = _read_updates(spark, data_dir).select(
        "update_id", "status_time_text"
    )
    ages_df = time_intake.compute_timestamp_ages(
        timestamps_df, "status_time_text", new_scratch_folder(spark, "bad-times"), now
    )
    return ages_df.select("update_id", *AGE_UNITS, "direction", "age_text")


def timestamp_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine updates with invalid timestamps and return them with the rejection reason."""
    output_dir = new_scratch_folder(spark, "timed-updates")
    split = time_intake.split_by_time_validity(
        _read_updates(spark, data_dir), "status_time_text", output_dir
    )
    return split.quarantine.read().select(
        "update_id", "vendor_id", "status_time_text", "reason"
    )


def case_age_buckets(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Bucket each vendor's cases by time spent in their current status."""
    return statuses.compute_backlog_ages(_read_updates(spark, data_dir), now)


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed time between case status changes, accounting for DST transitions."""
    return statuses.compute_dwell_times(_read_updates(spark, data_dir))


def delivery_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery lag of each vendor's updates per India calendar day."""
    return statuses.compute_delivery_lag(_read_updates(spark, data_dir))


def status_at_flag_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged case's status as of the run that flagged it."""
    return statuses.get_status_at_flag_time(
        read_table(spark, data_dir, "flagged_history"), _read_updates(spark, data_dir)
    )


def newly_flagged_case_age(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each newly flagged case with its last received status and that status's human-readable age."""
    return statuses.compute_newly_flagged_ages(
        read_table(spark, data_dir, "flagged_history"),
        _read_updates(spark, data_dir),
        now,
    )


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the approximate median and upper percentiles of status timestamp age for each vendor."""
    return sketches.age_quantiles(_read_updates(spark, data_dir), now)


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_updates")
