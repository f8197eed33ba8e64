"""Queries over the history logs of per-rule counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagwright.operators import count_logs
from flagwright.plans.count_history import WEEK_LOG_SCHEMA, record_batch_weeks
from flagwright.sources.stored import StoredTable
from flagwright.sources.tables import read_table
from flagwright.workspace import new_scratch_folder


def week_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each batch's per-rule counts under a week-number label, and read the log back."""
    week_log = StoredTable(
        spark, new_scratch_folder(spark, "week-log"), WEEK_LOG_SCHEMA
    )
    record_batch_weeks(read_table(spark, data_dir, "qc_results"), week_log)
    return week_log.read()


def weekly_exception_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly log as a time series per vendor and rule, with week-over-week change and moving average."""
    return count_logs.weekly_trend(read_table(spark, data_dir, "weekly_count_log"))


def history_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two count logs and return the mismatches."""
    table_names = ("rule_count_log", "weekly_count_log", "report_requests")
    return count_logs.reconcile_count_logs(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
