"""Operators for the history logs, which store per-rule counts from previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwright.functions.labels import parse_day_label, week_start
from flagwright.scaling import with_pushdown_barrier

SERIES_KEY = ["source_name", "qc_rule_no"]


def weekly_series(weekly_log: DataFrame) -> DataFrame:
    """Return total `exceptions` per vendor, rule and week, deduplicating identical rows left by reruns."""
    entries = (
        weekly_log.select(*SERIES_KEY, "week_label", "record_count").dropna().distinct()
    )
    return (
        with_pushdown_barrier(
            entries, "week_start", week_start(parse_day_label(F.col("week_label")))
        )
        .filter(F.col("week_start").isNotNull())
        .groupBy(*SERIES_KEY, "week_start")
        .agg(F.sum("record_count").alias("exceptions"))
    )


def weekly_trend(weekly_log: DataFrame) -> DataFrame:
    """Add week-over-week change and a four-week moving average to the weekly series, without zero-filling gaps."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("week_start"))
    return weekly_series(weekly_log).withColumns(
        {
            "weekly_change": F.col("exceptions")
            - F.max("exceptions").over(date_window.rangeBetween(-7, -7)),
            "average_4w": F.avg("exceptions").over(date_window.rangeBetween(-21, 0)),
        }
    )


def reconcile_count_logs(
    rule_log: DataFrame, weekly_log: DataFrame, requests: DataFrame, env: str = "prod"
) -> DataFrame:
    """Return mismatches between the two logs by vendor, date and rule, e.g. after an aborted run or a rerun.

    The rule log has no date column, so each batch takes the date of its earliest request.
    """
    batch_dates = (
        requests.filter(F.col("env") == env)
        .groupBy(F.col("source_name").alias("vendor_name"), "batch_id")
        .agg(F.min("requested_at").cast("date").alias("run_date"))
    )
    rule_log_totals = (
        rule_log.groupBy("vendor_name", "batch_id", "qc_rule_no")
        .agg(
            F.count("*").alias("rule_log_rows"),
            F.sum("record_count").alias("rule_log_total"),
        )
        .join(batch_dates, ["vendor_name", "batch_id"], "left")
        .withColumnRenamed("vendor_name", "vendor_id")
    )
    weekly_log_totals = (
        weekly_log.groupBy(
            F.col("source_name").alias("vendor_id"), "week_label", "qc_rule_no"
        )
        .agg(
            F.count("*").alias("weekly_log_rows"),
            F.sum("record_count").alias("weekly_log_total"),
        )
        .withColumn("run_date", parse_day_label(F.col("week_label")))
    )
    metric_cols = (
        "rule_log_rows",
        "weekly_log_rows",
        "rule_log_total",
        "weekly_log_total",
    )
    return (
        rule_log_totals.unionByName(weekly_log_totals, allowMissingColumns=True)
        .groupBy("vendor_id", "run_date", "qc_rule_no")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
        .filter(
            "rule_log_rows != weekly_log_rows OR rule_log_total != weekly_log_total"
        )
    )
