"""Streaming jobs over QC results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.functions.labels import day_label, week_start
from flagwright.operators.exceptions import EXCEPTION_COLUMNS, filter_failed_rows
from flagwright.sources.stored import COMPACTION_THRESHOLD, KeyedTable, StoredTable
from flagwright.streaming.job import StreamJob, build_batch_writer, deduplicate_stream


def rule_counts(results: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains the failure count and latest check time per vendor and rule."""
    keys = ["vendor_id", "qc_rule_no", "qc_rule"]
    schema = "vendor_id string, qc_rule_no int, qc_rule string, record_count bigint, last_checked timestamp_ntz"
    table = KeyedTable(results.sparkSession, f"{output}/table", keys, schema)
    counts_df = (
        filter_failed_rows(results)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("record_count"),
            F.max("checked_at").alias("last_checked"),
        )
    )
    return StreamJob(
        output, {"counts": build_batch_writer(counts_df, table, table.upsert)}, table
    )


def weekly_counts(results: DataFrame, output: str) -> StreamJob:
    """Build a job that counts exceptions per check week, vendor and rule. Late rows update their original week."""
    keys = ["week_start", "vendor_id", "qc_rule_no"]
    schema = "week_start date, vendor_id string, qc_rule_no int, week_label string, record_count bigint"
    table = KeyedTable(results.sparkSession, f"{output}/table", keys, schema)
    counts_df = (
        filter_failed_rows(results)
        .filter(F.col("checked_at").isNotNull())
        .withColumn("week_start", week_start(F.col("checked_at")))
        .groupBy(*keys)
        .agg(F.count("*").alias("record_count"))
        .withColumn("week_label", day_label(F.col("week_start")))
    )
    return StreamJob(
        output, {"weeks": build_batch_writer(counts_df, table, table.upsert)}, table
    )


def exception_feed(results: DataFrame, output: str) -> StreamJob:
    """Build a job that deduplicates exceptions per vendor and batch, appending each to a table when first seen."""
    schema = "vendor_id string, batch_id string, patient_id string, case_id string, qc_rule_no int, qc_rule string"
    table = StoredTable(
        results.sparkSession,
        f"{output}/table",
        schema,
        max_commits=COMPACTION_THRESHOLD,
    )
    exceptions_df = deduplicate_stream(
        filter_failed_rows(results).select("vendor_id", "batch_id", *EXCEPTION_COLUMNS)
    )
    return StreamJob(
        output,
        {"exceptions": build_batch_writer(exceptions_df, table, table.append)},
        table,
    )
