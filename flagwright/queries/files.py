"""Queries over CSV and XML files stored in tables (one row per file), plus the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagwright.operators import channels, deliveries, outlines, xml_structure
from flagwright.plans import csv_intake, xml_intake
from flagwright.plans.outputs import store, store_load
from flagwright.plans.status_timeline import StatusTimeline
from flagwright.scaling import repartition_small_scan
from flagwright.sources.csv_folder import split_large_files
from flagwright.sources.tables import read_table, union_by_name
from flagwright.workspace import materialize, new_scratch_folder


def exception_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the failed rows with their notes as CSV, and read the records back."""
    results = read_table(spark, data_dir, "qc_results")
    return csv_intake.export_exceptions(
        results, new_scratch_folder(spark, "exceptions-csv")
    ).read()


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the ragged records that consolidation rejects, and return them for reporting to their senders."""
    records = deliveries.parse_delivery_records(_read_csv_files(spark, data_dir))
    return store(
        deliveries.find_ragged_records(records),
        new_scratch_folder(spark, "csv-rejects"),
    ).read()


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file in the drop folder, flagging headers that would silently misalign columns."""
    return deliveries.audit_deliveries(_read_csv_files(spark, data_dir))


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the deliveries by column name into a table, and quarantine records that do not match their header."""
    records = deliveries.parse_delivery_records(_read_csv_files(spark, data_dir))
    output = new_scratch_folder(spark, "csv-by-name")
    return store_load(
        deliveries.map_columns_by_name(records),
        deliveries.find_ragged_records(records, width=None),
        output,
    ).table.read()


def csv_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that were delivered more than once, with the first occurrence of each."""
    return deliveries.find_redelivered_records(
        deliveries.parse_delivery_records(_read_csv_files(spark, data_dir))
    )


def xml_export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each XML file's conversion status, output path and page count."""
    return xml_intake.validate_documents(
        _read_documents(spark, data_dir), new_scratch_folder(spark, "xml-manifest")
    ).table.read()


def xml_case_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the XML case messages into a typed table of case statuses."""
    return xml_intake.load_case_messages(
        _read_documents(spark, data_dir), new_scratch_folder(spark, "xml-cases")
    ).table.read()


def xml_job_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported job definitions into a table of steps, with each step's flags and settings."""
    return xml_intake.load_job_steps(
        _read_documents(spark, data_dir), new_scratch_folder(spark, "xml-jobs")
    ).table.read()


def xml_element_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every XML element with its parent, size and page span."""
    return xml_structure.build_element_index(_read_documents(spark, data_dir))


def xml_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the XML collection's structure by element path, including the content that outlines omit."""
    return xml_structure.profile_paths(_read_documents(spark, data_dir))


def xml_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outline lines added or removed in each revision of an exported job."""
    return outlines.revision_diff(_read_documents(spark, data_dir))


def xml_duplicate_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find XML files with identical outlines, so that each outline is converted only once."""
    return outlines.find_duplicate_outlines(_read_documents(spark, data_dir))


def status_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose latest status differs between the update feed, CSV deliveries and XML messages."""
    return channels.find_status_conflicts(
        union_by_name(_read_status_reports(spark, data_dir))
    )


def case_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each case's status periods from the feed, then merge the CSV deliveries once and the XML messages twice."""
    timeline = StatusTimeline(spark, new_scratch_folder(spark, "timeline"))
    feed, csv, xml = _read_status_reports(spark, data_dir)
    xml = materialize(xml)
    for batch in (feed, csv, xml, xml):
        timeline.merge(batch, is_stored=batch is xml)
    return timeline.read()


def _read_status_reports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        channels.feed_reports(read_table(spark, data_dir, "case_updates")),
        channels.parse_csv_reports(
            deliveries.parse_delivery_records(_read_csv_files(spark, data_dir))
        ),
        channels.xml_reports(_read_documents(spark, data_dir)),
    ]


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        split_large_files(read_table(spark, data_dir, "csv_files"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "xml_files"))
