"""Streaming jobs over the vendors' status updates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.functions.labels import week_start
from flagwright.functions.times import (
    INDIA,
    parse_local_timestamp,
    to_wall_time,
    timestamp_parse_error,
)
from flagwright.operators.runs import CASE_KEY
from flagwright.operators.statuses import (
    build_case_events,
    get_current_statuses,
    find_first_follow_ups,
    parse_case_updates,
)
from flagwright.scaling import with_pushdown_barrier
from flagwright.skew import HotKeys, salted_join
from flagwright.sources.stored import COMPACTION_THRESHOLD, KeyedTable, StoredTable
from flagwright.sources.tables import SCHEMAS
from flagwright.streaming.job import StreamJob, build_batch_writer, deduplicate_stream
from flagwright.workspace import materialize


def case_statuses(updates: DataFrame, output: str) -> StreamJob:
    """Upsert each case's latest update by reported status time. Quarantine updates with no case key or valid time."""
    spark = updates.sparkSession
    schema = """
        vendor_id string, case_id string, update_id bigint, case_status string,
        status_utc timestamp_ntz, status_india timestamp_ntz"""
    table = KeyedTable(spark, f"{output}/table", CASE_KEY, schema)
    quarantine = StoredTable(
        spark,
        f"{output}/quarantine",
        f"{SCHEMAS['case_updates']}, reason string",
        max_commits=COMPACTION_THRESHOLD,
    )

    latest_statuses = get_current_statuses(parse_case_updates(updates)).withColumns(
        {
            "status_utc": F.col("instant"),
            "status_india": to_wall_time(F.col("instant"), INDIA),
        }
    )
    is_missing_case_key = F.col("vendor_id").isNull() | F.col("case_id").isNull()
    reason = F.when(is_missing_case_key, "no_case").otherwise(
        timestamp_parse_error(F.col("status_time_text"))
    )
    invalid_updates = with_pushdown_barrier(updates, "reason", reason).filter(
        F.col("reason").isNotNull()
    )
    writers = {
        "statuses": build_batch_writer(latest_statuses, table, table.upsert),
        "quarantine": build_batch_writer(
            invalid_updates, quarantine, quarantine.append
        ),
    }
    return StreamJob(output, writers, table, quarantine)


def time_reject_monitor(
    updates: DataFrame, output: str, window_days: int = 7
) -> StreamJob:
    """Count each vendor's updates and unparseable timestamps in sliding windows that start daily in India time.

    Redelivered updates are deduplicated. New updates are pre-aggregated by day before being exploded
    into their windows, so overlapping windows replicate only the daily totals.
    """
    schema = "vendor_id string, window_start date, updates bigint, rejected bigint"
    table = StoredTable(updates.sparkSession, f"{output}/table", schema)

    def merge_window_counts(batch_df: DataFrame, label: str) -> None:
        increments = (
            batch_df.groupBy("vendor_id", "day")
            .agg(
                F.count("*").alias("updates"),
                F.count_if("is_rejected").alias("rejected"),
            )
            .withColumn(
                "window_start",
                F.explode(F.sequence(F.date_sub("day", window_days - 1), "day")),
            )
        )
        windows = (
            table.read()
            .unionByName(increments.drop("day"))
            .groupBy("vendor_id", "window_start")
        )
        table.replace(
            windows.agg(
                F.sum("updates").alias("updates"), F.sum("rejected").alias("rejected")
            ),
            label,
        )

    flagged_updates = updates.select(
        "update_id",
        "vendor_id",
        to_wall_time(F.col("received_at"), INDIA).cast("date").alias("day"),
        parse_local_timestamp(F.col("status_time_text")).isNull().alias("is_rejected"),
    )
    return StreamJob(
        output,
        {
            "windows": build_batch_writer(
                deduplicate_stream(flagged_updates), table, merge_window_counts
            )
        },
        table,
    )


def failure_follow_ups(
    results: DataFrame,
    updates: DataFrame,
    output: str,
    within: timedelta = timedelta(hours=72),
) -> StreamJob:
    """Store every failure with the first update for its case received at most `within` after it, if any.

    A stream-stream join would pair every failure of a hot case key with all of its updates. Instead,
    both streams are appended to one event log, and each micro-batch recomputes only the failures it can
    affect: those of its own cases, from `within` before their earliest new event up to their latest.
    The log is partitioned by week and auto-compacted. A micro-batch reads only the partitions near its events.
    """
    spark = results.sparkSession
    event_schema = "vendor_id string, case_id string, at timestamp_ntz, is_failure boolean, id bigint, week date"
    event_log = StoredTable(
        spark, f"{output}/events", event_schema, ["week"], COMPACTION_THRESHOLD
    )
    schema = """
        record_id bigint, vendor_id string, case_id string, checked_at timestamp_ntz,
        update_id bigint, received_at timestamp_ntz"""
    table = KeyedTable(
        spark, f"{output}/table", ["record_id", *CASE_KEY, "checked_at"], schema
    )
    event_time, max_delay = F.col("at"), F.lit(within)

    def upsert_follow_ups(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        event_log.append(
            batch_df.withColumn("week", week_start(event_time)).hint(
                "rebalance", "week"
            ),
            label,
        )
        time_bounds = materialize(
            batch_df.groupBy(*CASE_KEY).agg(
                F.min(event_time).alias("earliest"), F.max(event_time).alias("latest")
            )
        )
        week_range = F.sequence(
            week_start(event_time - max_delay),
            week_start(event_time + max_delay),
            F.expr("INTERVAL 7 DAYS"),
        )
        weeks = [
            week
            for (week,) in batch_df.select(F.explode(week_range)).distinct().collect()
        ]
        candidate_events = (
            event_log.read().filter(F.col("week").isin(weeks)).drop("week")
        )
        hot_keys = HotKeys.find(candidate_events, CASE_KEY)
        upper_bound = F.when(F.col("is_failure"), F.col("latest")).otherwise(
            F.col("latest") + max_delay
        )
        events_in_range = salted_join(candidate_events, time_bounds, hot_keys).filter(
            event_time.between(F.col("earliest") - max_delay, upper_bound)
        )
        table.upsert(
            find_first_follow_ups(
                materialize(events_in_range.select(*candidate_events.columns)),
                within,
                hot_keys,
            ),
            label,
        )

    return StreamJob(
        output,
        {
            "events": build_batch_writer(
                build_case_events(results, updates), table, upsert_follow_ups
            )
        },
        table,
    )
