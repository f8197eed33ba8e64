"""Jobs that ingest CSV deliveries from a drop folder or export exceptions as CSV."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwright.operators.deliveries import (
    DELIVERY_COLUMNS,
    REJECTION_SCHEMA,
    map_columns_by_position,
    validate_records,
)
from flagwright.operators.exceptions import filter_failed_rows
from flagwright.operators.runs import CASE_KEY
from flagwright.operators.statuses import get_current_statuses, parse_case_updates
from flagwright.operators.typed_times import with_parsed_timestamps
from flagwright.scaling import get_shuffle_partitions
from flagwright.sources import hadoop
from flagwright.sources.csv_folder import CsvFolder, read_written_csv, write_csv
from flagwright.sources.stored import KeyedTable, StoredTable
from flagwright.workspace import materialize

EXPORT_COLUMNS = (
    "record_id",
    "vendor_id",
    "case_id",
    "referral_date",
    "copay_amount",
    "qc_rule_no",
    "qc_rule",
    "reviewer_note",
)


@dataclass(frozen=True)
class CsvDataset:
    """A job's CSV output folder and its column names."""

    spark: SparkSession
    folder: str
    columns: Sequence[str]

    def read(self) -> DataFrame:
        """Read the records, keeping every field as an unmodified string."""
        return map_columns_by_position(
            read_written_csv(self.spark, self.folder), self.columns
        )


def consolidate_csv(
    spark: SparkSession, folder: str, output: str, columns: Sequence[str] | None = None
) -> tuple[CsvDataset, StoredTable]:
    """Union the top-level `*.csv` files in `folder` by column position and write them to `output` as CSV.

    Each file's header row is dropped, and the first header in file name order becomes the output header. If
    `columns` is given, only headers with that many fields qualify. Records with a different field count and
    unreadable files are written to the `<output>/_rejects` table with a reason. Existing output is overwritten
    and is never read as input.
    """
    if hadoop.qualify_path(spark, output) == hadoop.qualify_path(spark, folder):
        raise ValueError(
            "The output must not be the input folder, or the next run would read it as a delivery."
        )
    source = CsvFolder(spark, folder)
    listing = source.list()
    has_valid_header = (
        F.col("header").isNotNull()
        if columns is None
        else F.array_size("header") == len(columns)
    )
    # Try the first few files first: one almost always has a valid header, which avoids opening the rest.
    for files in (
        listing.orderBy("name").limit(20),
        listing.repartition(get_shuffle_partitions(spark)),
    ):
        if (
            header_row := source.headers(files)
            .filter(has_valid_header)
            .orderBy("file_path")
            .first()
        ):
            break
    header = header_row.header if header_row else columns
    if not header:
        raise FileNotFoundError(f"No CSV file with a header in {folder}")
    rejects = StoredTable(spark, f"{output}/_rejects", REJECTION_SCHEMA)
    records = validate_records(
        source.read(listing), [f"cell_{index}" for index in range(len(header))]
    )
    write_csv(records, output, header, quarantine=rejects)
    return CsvDataset(spark, output, columns or header), rejects


def export_exceptions(
    results: DataFrame, output: str, columns: Sequence[str] = EXPORT_COLUMNS
) -> CsvDataset:
    """Write the failed rows and their free-text notes as CSV, overwriting any previous export."""
    write_csv(filter_failed_rows(results).select(*columns), output)
    return CsvDataset(results.sparkSession, output, columns)


class StatusTable:
    """The current status of every case, loaded from the update feed and CSV deliveries."""

    SCHEMA = "vendor_id string, case_id string, case_status string, status_utc timestamp_ntz, origin string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, f"{path}/table", CASE_KEY, self.SCHEMA)
        self.quarantine = StoredTable(
            spark,
            f"{path}/quarantine",
            "file_path string, reason string, cells array<string>",
        )

    def load_updates(self, updates: DataFrame) -> None:
        """Upsert the latest update with a valid timestamp for each case."""
        self._upsert_if_later(get_current_statuses(parse_case_updates(updates)), "feed")

    def load_deliveries(self, folder: str) -> None:
        """Upsert the latest valid record for each case, breaking timestamp ties by the greatest status.

        The quarantine table is overwritten with this load's unreadable files and its `ragged`, `missing_field`
        and `bad_time` records. Reloading the same files is idempotent.
        """
        delivery_columns = {
            name: F.get("cells", index) for index, name in enumerate(DELIVERY_COLUMNS)
        }
        reason = (
            F.when(F.col("fault").isNotNull(), F.col("fault"))
            .when(F.array_size("cells") != len(DELIVERY_COLUMNS), "ragged")
            .when(
                F.array_contains(F.array(*CASE_KEY, "case_status"), ""), "missing_field"
            )
            .when(F.col("instant").isNull(), "bad_time")
        )
        records = (
            CsvFolder(self.spark, folder)
            .read()
            .filter("cells IS NOT NULL OR fault IS NOT NULL")
        )
        validated = with_parsed_timestamps(
            records.withColumns(delivery_columns), "status_time"
        ).withColumn("reason", reason)
        rejected_cells = F.when(F.col("reason").isNotNull(), F.col("cells")).alias(
            "cells"
        )
        rows = materialize(
            validated.select(
                "file_path",
                *CASE_KEY,
                "case_status",
                "instant",
                "reason",
                rejected_cells,
            )
        )
        self.quarantine.replace(rows.filter(F.col("reason").isNotNull()))
        latest = F.max(F.struct("instant", "case_status")).alias("latest")
        valid_rows = rows.filter(F.col("reason").isNull())
        self._upsert_if_later(
            valid_rows.groupBy(*CASE_KEY).agg(latest).select(*CASE_KEY, "latest.*"),
            "file",
        )

    def read(self) -> DataFrame:
        """Return one row per case."""
        return self.table.read()

    def _upsert_if_later(self, statuses: DataFrame, origin: str) -> None:
        incoming = statuses.withColumnRenamed("instant", "status_utc").withColumn(
            "origin", F.lit(origin)
        )
        existing = self.table.read()
        is_superseded = [
            *(incoming[key] == existing[key] for key in CASE_KEY),
            incoming["status_utc"] <= existing["status_utc"],
        ]
        self.table.upsert(incoming.join(existing, is_superseded, "left_anti"))
