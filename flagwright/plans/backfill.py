"""Backfill exception reports for all past batches at once, without collecting the report list to the driver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwright.operators.exceptions import EXCEPTION_COLUMNS, filter_failed_rows
from flagwright.scaling import get_shuffle_partitions
from flagwright.sources.files import staging_folder
from flagwright.sources.reports import ReportStore, json_line, stage_sections
from flagwright.workspace import materialize

_REPORT_KEY = ("vendor_id", "batch_id")


def store_batch_reports(results: DataFrame, store: ReportStore) -> DataFrame:
    """Write a deduplicated exception report per vendor and batch, and return the (vendor, batch) pairs.

    A batch with no failures gets an empty report.
    """
    batch_results = results.filter(F.col("batch_id").isNotNull())
    batches = materialize(batch_results.select(*_REPORT_KEY).distinct())

    exceptions = (
        filter_failed_rows(batch_results)
        .select(*_REPORT_KEY, *EXCEPTION_COLUMNS)
        .distinct()
    )
    schema_ddl = exceptions.select(*EXCEPTION_COLUMNS).schema.toDDL()
    section = F.struct(
        F.lit("Exceptions").alias("name"), F.lit(schema_ddl).alias("columns")
    )
    manifest = F.to_json(F.struct(*_REPORT_KEY, F.array(section).alias("sections")))
    with staging_folder(results.sparkSession) as staging:
        line = json_line(F.struct(*EXCEPTION_COLUMNS))
        stage_sections(
            exceptions.withColumn("position", F.lit("1")),
            [*_REPORT_KEY, "position"],
            line,
            staging,
        )
        store.put(_with_report_paths(batches).withColumn("manifest", manifest), staging)
    return batches


def publish_batches(
    store: ReportStore, batches: DataFrame, agg_func: Callable[[str], Column] = F.max
) -> None:
    """Replace each vendor's outbound report with the stored report for the batch selected by `agg_func`."""
    store.publish(
        _with_report_paths(
            batches.groupBy("vendor_id").agg(agg_func("batch_id").alias("batch_id"))
        )
    )


def count_batch_rows(store: ReportStore, batches: DataFrame) -> DataFrame:
    """Read back each batch's row counts from the stored and outbound reports."""
    locations = _with_report_paths(batches).select(
        F.explode(F.array("report_path", "outbound_path")).alias("location")
    )
    is_outbound = F.col("location").startswith("outbound/")
    return (
        store.measure(
            locations.repartition(
                get_shuffle_partitions(store.spark), "location"
            ).distinct()
        )
        .groupBy(*_REPORT_KEY)
        .agg(
            F.sum(F.when(is_outbound, 0).otherwise(F.col("row_count"))).alias(
                "stored_rows"
            ),
            F.sum(F.when(is_outbound, F.col("row_count")).otherwise(0)).alias(
                "outbound_rows"
            ),
        )
    )


def _with_report_paths(batches: DataFrame) -> DataFrame:
    """Add the per-batch `report_path` and the per-vendor `outbound_path`."""
    vendor_dir = F.concat(F.lit("vendor-"), F.url_encode("vendor_id"))
    return batches.repartition(
        get_shuffle_partitions(batches.sparkSession), *_REPORT_KEY
    ).withColumns(
        {
            "report_path": F.concat(
                F.lit("reports/"),
                vendor_dir,
                F.lit("/batch-"),
                F.url_encode("batch_id"),
            ),
            "outbound_path": F.concat(F.lit("outbound/"), vendor_dir),
        }
    )
