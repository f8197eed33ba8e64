"""Publish the QC report as an Excel workbook with one sheet per section."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagwright.operators.ordered import with_line_numbers
from flagwright.plans.reports import ReportPlan, configured_paths
from flagwright.scaling import get_shuffle_partitions
from flagwright.sources import workbooks
from flagwright.sources.files import (
    Folder,
    rows_to_arrow_batches,
    foreach_row,
    flat_map_rows,
    arrow_batches_to_rows,
    staging_folder,
)
from flagwright.sources.reports import Destination, ReportStore
from flagwright.sources.settings import Settings
from flagwright.sources.stored import StoredTable
from flagwright.sources.tables import TableOpener, local_table, union_by_name
from flagwright.sources.workbooks import Sheet
from flagwright.workspace import materialize

log = logging.getLogger(__name__)

_WORKBOOK_KEY = ("vendor_id", "book_no")
_ZIP64_THRESHOLD_BYTES = 2_000_000_000


@dataclass(frozen=True)
class WorkbookRun:
    """The result of a publish: accepted vendors' destinations, rejection reasons and values over the cell limit."""

    store: ReportStore
    published: Mapping[str, Destination]
    refused: Mapping[str, str]
    sheets: Mapping[str, Sequence[Sheet]]
    overlong: StoredTable

    def rows(self) -> DataFrame:
        """Read the outbound workbooks' data rows as string `cells`, plus one header row per vendor and section."""
        spark = self.store.spark
        bucket = self.store.bucket
        sheets = self.sheets

        def list_vendor_workbooks(vendor_id: str, path: str) -> Iterator[tuple]:
            return (
                (vendor_id, book_no, name)
                for book_no, name in _list_workbooks_from(bucket, path, 1)
            )

        def read_workbook_rows(
            vendor_id: str, book_no: int, name: str
        ) -> Iterator[tuple]:
            with bucket.open(name) as file:
                for position, is_header, cells in workbooks.read_workbook(file):
                    if book_no == 1 or not is_header:
                        yield vendor_id, position, sheets[vendor_id][
                            position - 1
                        ].name, is_header, cells

        paths = (
            (vendor_id, destination.outbound_path)
            for vendor_id, destination in self.published.items()
        )
        outbound = local_table(spark, paths, "vendor_id string, path string")
        workbook_files = flat_map_rows(
            outbound,
            list_vendor_workbooks,
            "vendor_id string, book_no int, name string",
        )
        schema = "vendor_id string, position int, section_name string, is_header boolean, cells array<string>"
        return flat_map_rows(
            workbook_files.repartition(get_shuffle_partitions(spark), "name"),
            read_workbook_rows,
            schema,
        )


def publish_workbooks(
    spark: SparkSession,
    settings_file: str,
    open_table: TableOpener,
    history: DataFrame,
    env: str,
    batch_id: str,
    *,
    vendor_ids: Iterable[str] | None = None,
    store: ReportStore | None = None,
    sheet_rows: int = workbooks.MAX_SHEET_ROWS,
) -> WorkbookRun:
    """Write each report to `<report path>.xlsx` and copy it to `<outbound path>.xlsx`, overwriting that file.

    Sections with more than `sheet_rows` rows overflow into `<path>.2.xlsx` and so on, each written by its own task.
    Overflow workbooks left by a previous report are emptied if no longer needed. Nothing is published until all
    workbooks are built. Values over the cell limit are truncated and saved in full to a table under `_overlong`.
    """
    settings = Settings.from_file(spark, settings_file)
    store = store or ReportStore.named(spark, settings.bucket)
    plan = ReportPlan.make(
        spark,
        settings,
        open_table,
        vendor_ids,
        lambda v: configured_paths(v, env, batch_id),
    )
    overlong_path = (
        f"{store.bucket.uri}/_overlong/{quote(f'{env}-{batch_id}', safe='')}"
    )
    overlong = StoredTable(
        spark,
        overlong_path,
        "vendor_id string, position int, column string, value string",
    )
    if not plan.accepted:
        return WorkbookRun(store, {}, plan.refused, {}, overlong)

    with staging_folder(spark) as staging:
        records = plan.records(list(plan.accepted), history)
        records = materialize(
            records.withColumn("position", F.col("position").cast("int"))
        )
        sheets = {
            v: [Sheet(name, schema.names) for name, schema in plan.sections(v, records)]
            for v in plan.accepted
        }
        typed_columns = [
            (F.col(name), records.schema[name].dataType)
            for name in plan.record_columns()
        ]
        overlong_values = F.inline(
            F.concat(
                *(
                    workbooks.find_overlong_values(*typed_column)
                    for typed_column in typed_columns
                )
            )
        )
        overlong.replace(records.select("vendor_id", "position", overlong_values))
        if n_overlong := overlong.read().count():
            log.warning(
                "%d values are too long for a cell; they are listed in %s",
                n_overlong,
                overlong.path,
            )
        xml = F.coalesce(
            *(
                workbooks.encode_sheet_row(*typed_column)
                for typed_column in typed_columns
            )
        )
        staged_files = _stage_workbooks(
            records.withColumn("xml", xml), sheets, sheet_rows, staging
        )
        _deliver_workbooks(staged_files, plan.accepted, sheets, staging, store.bucket)
    return WorkbookRun(store, plan.accepted, plan.refused, sheets, overlong)


def _stage_workbooks(
    records: DataFrame,
    sheets: Mapping[str, Sequence[Sheet]],
    sheet_rows: int,
    staging: Folder,
) -> DataFrame:
    """Write the workbooks to the staging folder and return one row per workbook with its `file` name."""
    spark = records.sparkSession
    schema = StructType.fromDDL("vendor_id string, book_no int, file string")
    section = F.struct("vendor_id", "position").alias("section")
    rule = F.zeroifnull("qc_rule_no").alias("rule")
    numbered = with_line_numbers(
        records.select(section, rule, "xml"), "section", "rule"
    )
    book_no = F.expr(f"int((line_no - 1) div {sheet_rows}) + 1").alias("book_no")
    first_workbooks = local_table(
        spark, ((vendor_id, 1) for vendor_id in sheets), "vendor_id string, book_no int"
    )
    rows = (
        union_by_name(
            [numbered.select("section.*", book_no, "line_no", "xml"), first_workbooks]
        )
        .repartition(get_shuffle_partitions(spark), *_WORKBOOK_KEY)
        .withColumn(
            "is_huge",
            F.sum(F.octet_length("xml")).over(Window.partitionBy(*_WORKBOOK_KEY))
            > _ZIP64_THRESHOLD_BYTES,
        )
        .sortWithinPartitions(*_WORKBOOK_KEY, "position", "line_no")
        .select(*_WORKBOOK_KEY, "is_huge", "position", "xml")
    )

    def write_workbooks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (vendor_id, book_no, needs_zip64), workbook_rows in groupby(
            rows, lambda row: row[:3]
        ):
            name = f"{vendor_id.encode().hex()}-{book_no}.xlsx"
            with staging.create(name) as file:
                workbooks.write_workbook(
                    file,
                    sheets[vendor_id],
                    (row[3:] for row in workbook_rows if row[3]),
                    bool(needs_zip64),
                )
            yield vendor_id, book_no, name

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_arrow_batches(
            write_workbooks(arrow_batches_to_rows(batches)), schema
        )

    return materialize(rows.mapInArrow(write_partition, schema))


def _deliver_workbooks(
    staged_files: DataFrame,
    destinations: Mapping[str, Destination],
    sheets: Mapping[str, Sequence[Sheet]],
    staging: Folder,
    bucket: Folder,
) -> None:
    def deliver_workbook(
        vendor_id: str, book_no: int, file: str, is_last: bool
    ) -> None:
        report_path, outbound_path = (
            posixpath.normpath(path.strip("/")) for path in destinations[vendor_id]
        )
        bucket.take_from(staging, file, _workbook_path(report_path, book_no))
        if outbound_path != report_path:
            bucket.copy_from(
                bucket,
                _workbook_path(report_path, book_no),
                _workbook_path(outbound_path, book_no),
            )
        for path in {report_path, outbound_path} if is_last else ():
            for _, stale_path in _list_workbooks_from(bucket, path, book_no + 1):
                with bucket.create(stale_path) as stale_file:
                    workbooks.write_workbook(
                        stale_file, sheets[vendor_id], (), is_huge=False
                    )

    is_last = F.col("book_no") == F.max("book_no").over(Window.partitionBy("vendor_id"))
    foreach_row(
        staged_files.withColumn("is_last", is_last).repartition(
            get_shuffle_partitions(staged_files.sparkSession), "file"
        ),
        deliver_workbook,
    )


def _list_workbooks_from(
    bucket: Folder, path: str, first_book_no: int
) -> Iterator[tuple[int, str]]:
    """Yield the number and file name of each consecutive workbook at `path`, starting at `first_book_no`."""
    for book_no in count(first_book_no):
        if not bucket.has_file(name := _workbook_path(path, book_no)):
            return
        yield book_no, name


def _workbook_path(path: str, book_no: int) -> str:
    return path.rstrip("/") + (".xlsx" if book_no == 1 else f".{book_no}.xlsx")
