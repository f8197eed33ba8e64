"""Queries for QC report sections, settings and requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwright.operators import vendors
from flagwright.operators.exceptions import count_by_rule
from flagwright.operators.requests import plan_requests
from flagwright.plans import backfill
from flagwright.scaling import salted_sort
from flagwright.sources.reports import ReportStore
from flagwright.sources.settings import Settings, Vendor, flatten_settings
from flagwright.sources.tables import parquet_tables, read_table
from flagwright.workspace import new_scratch_folder

log = logging.getLogger(__name__)

ACTIVE_SETTINGS_FILE = "conf.json"
DETAIL_SCHEMA = """
    patient_id string, case_id string, product string, case_status string, payer_type string,
    referral_date date, copay_amount decimal(9,2), quantity int, ship_date date, reviewer_note string,
    qc_rule_no int, qc_rule string"""


def vendor_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the QC results of all configured vendors from tables with different schemas."""
    return vendors.route_results(
        spark,
        _load_configured_vendors(spark, data_dir),
        parquet_tables(spark, data_dir),
    )


def exception_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's distinct failed records with its configured columns, sorted by rule."""
    detail = vendors.exception_detail(
        spark,
        _load_configured_vendors(spark, data_dir),
        parquet_tables(spark, data_dir),
    )
    for vendor_id, reason in detail.refused.items():
        log.warning("No exception detail for %s: %s", vendor_id, reason)
    return salted_sort(detail.side_by_side(DETAIL_SCHEMA), ["vendor_id", "qc_rule_no"])


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each configured vendor's failed rows by rule number and text, sorted by rule."""
    return count_by_rule(vendor_route(spark, data_dir)).orderBy(
        "vendor_id", "qc_rule_no", "qc_rule"
    )


def report_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each report request against the settings and resolve its paths and history labels."""
    active_settings = read_table(spark, data_dir, "report_settings").filter(
        F.col("file_name") == ACTIVE_SETTINGS_FILE
    )
    return plan_requests(
        read_table(spark, data_dir, "report_requests"),
        flatten_settings(active_settings),
    )


def report_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a report for every past batch, publish each vendor's earliest and then its latest, and count their rows."""
    store = ReportStore(spark, new_scratch_folder(spark, "batch-reports"))
    batches = backfill.store_batch_reports(
        read_table(spark, data_dir, "qc_results"), store
    )
    for agg_func in (F.min, F.max):
        backfill.publish_batches(store, batches, agg_func)
    return backfill.count_batch_rows(store, batches)


def _load_configured_vendors(spark: SparkSession, data_dir: str) -> list[Vendor]:
    return Settings.from_table(
        read_table(spark, data_dir, "report_settings"), ACTIVE_SETTINGS_FILE
    ).select()
