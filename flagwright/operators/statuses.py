"""Derive case statuses and timing metrics from vendor status updates.

An update's event time is its parsed status timestamp, regardless of when it was received. Ties are
broken by `update_id`, with the higher ID treated as later.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.functions.ages import age_bucket
from flagwright.functions.text import normalize_text
from flagwright.functions.times import (
    INDIA,
    seconds_between,
    time_literal,
    to_wall_time,
)
from flagwright.operators.exceptions import filter_failed_rows
from flagwright.operators.ordered import exact_median, with_preceding
from flagwright.operators.runs import CASE_KEY, newly_flagged_cases
from flagwright.operators.typed_times import filter_valid_timestamps, with_calendar_age
from flagwright.skew import HotKeys
from flagwright.workspace import materialize

SECONDS_PER_DAY = 86400


def parse_case_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a non-null case key and a valid timestamp, adding the parsed `instant`."""
    keyed_updates = updates.filter(
        F.col("vendor_id").isNotNull() & F.col("case_id").isNotNull()
    )
    return filter_valid_timestamps(keyed_updates, "status_time_text")


def get_current_statuses(parsed_updates: DataFrame) -> DataFrame:
    """Return the `instant`, `update_id` and `case_status` of each case's latest update. Supports streaming."""
    latest = F.max(F.struct("instant", "update_id", "case_status")).alias("latest")
    return parsed_updates.groupBy(*CASE_KEY).agg(latest).select(*CASE_KEY, "latest.*")


def compute_backlog_ages(updates: DataFrame, now: datetime) -> DataFrame:
    """Count cases per vendor, status and age bucket as of `now`."""
    now_instant = time_literal(now)
    days = (seconds_between(F.col("instant"), now_instant) / SECONDS_PER_DAY).cast(
        "int"
    )
    return (
        get_current_statuses(
            parse_case_updates(updates).filter(F.col("instant") <= now_instant)
        )
        .select(
            "vendor_id",
            normalize_text(F.col("case_status")).alias("case_status"),
            days.alias("days"),
        )
        .groupBy(
            "vendor_id", "case_status", age_bucket(F.col("days")).alias("age_bucket")
        )
        .agg(F.count("*").alias("cases"), F.max("days").alias("oldest_days"))
    )


def compute_dwell_times(updates: DataFrame) -> DataFrame:
    """Compute dwell time statistics in seconds per vendor and status transition."""
    statuses = parse_case_updates(
        updates.filter(F.col("case_status").isNotNull())
    ).select(
        *CASE_KEY,
        "instant",
        "update_id",
        normalize_text(F.col("case_status")).alias("status"),
    )
    transition_key = ["vendor_id", "from_status", "to_status"]
    histogram = materialize(
        with_preceding(
            statuses,
            HotKeys.find(updates, CASE_KEY),
            ["instant", "update_id"],
            F.struct("instant", "status"),
        )
        .filter(F.col("preceding").isNotNull())
        .groupBy(
            "vendor_id",
            F.col("preceding.status").alias("from_status"),
            F.col("status").alias("to_status"),
            seconds_between(F.col("preceding.instant"), F.col("instant")).alias(
                "seconds"
            ),
        )
        .count()
    )
    totals = histogram.groupBy(*transition_key).agg(
        F.sum("count").alias("moves"),
        F.sum(F.col("count") * F.col("seconds")).alias("total_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = exact_median(histogram, transition_key, "seconds", "count")
    return totals.join(
        medians.withColumnRenamed("median", "median_seconds"), transition_key
    )


def compute_delivery_lag(updates: DataFrame) -> DataFrame:
    """Compute update delivery lag per vendor and date received (India time)."""
    group_key = ["vendor_id", "india_date"]
    lag, count = F.col("lag"), F.col("count")
    histogram = materialize(
        filter_valid_timestamps(updates, "status_time_text")
        .groupBy(
            "vendor_id",
            to_wall_time(F.col("received_at"), INDIA).cast("date").alias("india_date"),
            seconds_between(F.col("instant"), F.col("received_at")).alias("lag"),
        )
        .agg(F.count_distinct("update_id").alias("count"))
    )
    medians = exact_median(histogram.filter(lag >= 0), group_key, "lag", "count")
    return (
        histogram.unionByName(medians, allowMissingColumns=True)
        .groupBy(*group_key)
        .agg(
            F.sum(count).alias("updates"),
            F.sum(F.when(lag < 0, count).otherwise(0)).alias("future_dated"),
            F.sum(F.when(lag > SECONDS_PER_DAY, count).otherwise(0)).alias(
                "over_one_day"
            ),
            F.max("median").alias("median_lag_seconds"),
        )
    )


def get_status_at_flag_time(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each case's latest update as of each run that flagged it (an as-of join)."""
    flags = history.select(
        *CASE_KEY, F.col("process_datetime").alias("at"), F.lit(True).alias("is_flag")
    ).dropna()
    changes = parse_case_updates(updates).select(
        *CASE_KEY,
        F.col("instant").alias("at"),
        F.lit(False).alias("is_flag"),
        "update_id",
        "case_status",
    )
    update = F.when(
        ~F.col("is_flag"),
        F.struct("update_id", "case_status", F.col("at").alias("status_utc")),
    )
    timeline = changes.unionByName(flags, allowMissingColumns=True)
    hot_keys = HotKeys.find(
        history.select(*CASE_KEY).union(updates.select(*CASE_KEY)), CASE_KEY
    )
    return (
        with_preceding(timeline, hot_keys, ["at", "is_flag", "update_id"], update)
        .filter("is_flag")
        .select(*CASE_KEY, F.col("at").alias("process_datetime"), "preceding.*")
    )


def compute_newly_flagged_ages(
    history: DataFrame, updates: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return each newly flagged case with its rules, last received status and human-readable status age."""
    last_update = F.max(
        F.struct("received_at", "update_id", "case_status", "status_time_text")
    ).alias("last")
    last_received = (
        parse_case_updates(updates)
        .groupBy(*CASE_KEY)
        .agg(last_update)
        .select(*CASE_KEY, "last.*")
    )
    status_ages = with_calendar_age(last_received, "status_time_text", now).select(
        *CASE_KEY, "case_status", "age_text"
    )
    return newly_flagged_cases(history).join(status_ages, CASE_KEY, "left")


def build_case_events(results: DataFrame, updates: DataFrame) -> DataFrame:
    """Union failures (at `checked_at`) and updates (at `received_at`) into one event table. Supports streaming."""
    failure_events = filter_failed_rows(results).select(
        *CASE_KEY, "checked_at", F.lit(True), "record_id"
    )
    update_events = updates.select(*CASE_KEY, "received_at", F.lit(False), "update_id")
    return (
        failure_events.union(update_events)
        .toDF(*CASE_KEY, "at", "is_failure", "id")
        .dropna()
    )


def find_first_follow_ups(
    events: DataFrame, max_delay: timedelta, hot_keys: HotKeys
) -> DataFrame:
    """For each distinct failure from `build_case_events`, find the case's next update within `max_delay`.

    Each case's events are scanned once in descending order, so the cost for a hot key scales with the
    sum of its failures and updates rather than their product.
    """
    update = F.when(
        ~F.col("is_failure"),
        F.struct(F.col("id").alias("update_id"), F.col("at").alias("received_at")),
    )
    is_within_max_delay = F.col("preceding.received_at") <= F.col("at") + F.lit(
        max_delay
    )
    return (
        with_preceding(
            events, hot_keys, ["at", "is_failure", "id"], update, descending=True
        )
        .filter("is_failure")
        .withColumn("follow_up", F.when(is_within_max_delay, F.col("preceding")))
        .select(
            F.col("id").alias("record_id"),
            *CASE_KEY,
            F.col("at").alias("checked_at"),
            "follow_up.*",
        )
    )
