"""Combine CSV deliveries by column position or name, and validate them.

Operators take a DataFrame of parsed records, which `sources.csv_folder` builds from a folder or from
file contents stored as strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwright.sources.csv_folder import parse_csv_records

DELIVERY_COLUMNS = (
    "vendor_id",
    "case_id",
    "site_code",
    "case_status",
    "status_time",
    "note",
)
REJECTION_SCHEMA = (
    "file_path string, cell_count int, cells array<string>, reason string"
)


def is_delivery(folder: str = "inbox") -> Column:
    """Check whether `file_path` is directly under the drop folder and ends in `.csv`."""
    path = F.col("file_path")
    relative_path = F.substr(path, F.lit(len(folder) + 2))
    return (
        path.startswith(f"{folder}/")
        & path.endswith(".csv")
        & ~relative_path.contains("/")
    )


def parse_delivery_records(files: DataFrame, folder: str = "inbox") -> DataFrame:
    """Parse the delivery files in a `(file_path, content)` DataFrame into records."""
    return parse_csv_records(files.filter(is_delivery(folder)))


def map_columns_by_position(
    records: DataFrame,
    columns: Sequence[str] = DELIVERY_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map cells to `columns` by position, dropping ragged records. `keep` lists file columns to pass through."""
    cell_cols = (
        F.get("cells", index).alias(name) for index, name in enumerate(columns)
    )
    return records.filter(F.array_size("cells") == len(columns)).select(
        *keep, *cell_cols
    )


def validate_records(
    records: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Map `CsvFolder` records like `map_columns_by_position`, but keep invalid ones and append `rejection`.

    `rejection` is set for records with the wrong cell count (reason `ragged`) and for files with a `fault`.
    """
    cell_count = F.array_size("cells")
    reason = F.coalesce("fault", F.when(cell_count != len(columns), "ragged"))
    rejection = F.struct(
        "file_path", cell_count.alias("cell_count"), "cells", reason.alias("reason")
    )
    cell_cols = (
        F.get("cells", index).alias(name) for index, name in enumerate(columns)
    )
    return records.filter(
        F.col("cells").isNotNull() | F.col("fault").isNotNull()
    ).select(
        *keep, *cell_cols, F.when(reason.isNotNull(), rejection).alias("rejection")
    )


def map_columns_by_name(
    records: DataFrame, columns: Sequence[str] = DELIVERY_COLUMNS
) -> DataFrame:
    """Map cells to `columns` by name for records that match their header's width. Missing columns are null."""
    cell_cols = (
        F.get("cells", F.array_position("names", name).cast("int") - 1).alias(name)
        for name in columns
    )
    return records.filter(F.array_size("cells") == F.array_size("header")).select(
        "file_path", *cell_cols
    )


def find_ragged_records(
    records: DataFrame, width: int | None = len(DELIVERY_COLUMNS)
) -> DataFrame:
    """Return records whose cell count differs from `width`, or from their header's width if `width` is None."""
    cell_count = F.array_size("cells")
    expected_count = F.array_size("header") if width is None else width
    return records.filter(cell_count != expected_count).select(
        "file_path", cell_count.alias("cell_count"), "cells"
    )


def audit_deliveries(
    files: DataFrame, folder: str = "inbox", columns: Sequence[str] = DELIVERY_COLUMNS
) -> DataFrame:
    """Validate each file's header and count its data records and ragged records.

    The verdicts `reordered` and `renamed` mark files that positional mapping accepts but may misalign.
    """
    header_names = F.col("names")
    expected_names = F.lit(list(columns))
    verdict = (
        F.when(~is_delivery(folder), "ignored")
        .when(header_names.isNull(), "empty")
        .when(header_names == expected_names, "ok")
        .when(F.sort_array(header_names) == F.sort_array(expected_names), "reordered")
        .when(F.array_size(header_names) == len(columns), "renamed")
        .otherwise("other_width")
    )
    return (
        parse_csv_records(
            files.select(
                "file_path",
                F.when(is_delivery(folder), F.col("content")).alias("content"),
            )
        )
        .groupBy("file_path", "names")
        .agg(
            F.count("cells").alias("data_records"),
            F.count_if(F.array_size("cells") != F.array_size(header_names)).alias(
                "ragged_records"
            ),
        )
        .select(
            "file_path",
            verdict.alias("verdict"),
            header_names.alias("header"),
            "data_records",
            "ragged_records",
        )
    )


def find_redelivered_records(
    records: DataFrame, columns: Sequence[str] = DELIVERY_COLUMNS
) -> DataFrame:
    """Return duplicate records with their occurrence count, file count and earliest source file."""
    return (
        map_columns_by_position(records, columns, keep=["file_path", "modified_at"])
        .groupBy(*columns, "file_path", "modified_at")
        .count()
        .groupBy(*columns)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("file_count"),
            F.min(F.struct("modified_at", "file_path"))["file_path"].alias(
                "first_file"
            ),
        )
        .filter(F.col("copies") > 1)
    )
