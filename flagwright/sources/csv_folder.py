"""Read and write folders of UTF-8 CSV files, preserving cell values exactly."""

from __future__ import annotations

import csv
import io
import posixpath
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwright.functions.csv_text import (
    normalize_header_names,
    join_cells,
    split_cells,
    split_records,
)
from flagwright.scaling import with_pushdown_barrier
from flagwright.sources import hadoop
from flagwright.sources.csv_chunks import read_headers, read_in_chunks
from flagwright.sources.files import Folder, foreach_row, list_files, staging_folder
from flagwright.sources.stored import StoredTable
from flagwright.sources.tables import local_table

STATUS_FILE = "_STATUS"
RECORD_TERMINATOR = "\r\n"

_PART_NAME = re.compile(r"part-\d{6,}\.csv")


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Parse each file's `content` into one row per data record, with its `cells` and the file's `header`.

    The first record is always treated as the header; `names` holds its normalized form for comparison.
    A file with no data records yields one row with null cells.
    """
    records = F.col("records")
    raw_df = (
        files_df.withColumn("records", split_records(F.col("content")))
        .withColumn("header", split_cells(F.get(records, 0)))
        .withColumn("names", normalize_header_names(F.col("header")))
        .withColumn("record", F.explode_outer(F.slice(records, 2, F.size(records))))
    )
    return with_pushdown_barrier(raw_df, "cells", split_cells(F.col("record"))).drop(
        "content", "records", "record"
    )


def split_large_files(
    files_df: DataFrame, max_bytes: int = 1 << 20, piece_records: int = 5000
) -> DataFrame:
    """Split `content` larger than `max_bytes` into chunks, each with the header and up to `piece_records` records.

    `parse_csv_records` returns the same rows either way, but the chunks can be processed by different tasks.
    """
    records = F.col("records")

    def build_chunk(start: Column) -> Column:
        return F.concat_ws(
            RECORD_TERMINATOR, records[0], F.slice(records, start, piece_records)
        )

    start_indices = F.sequence(F.lit(2), F.size(records), F.lit(piece_records))
    chunks = F.when(
        F.size(records) > 1, F.transform(start_indices, build_chunk)
    ).otherwise(F.array("content"))
    return (
        files_df.withColumn(
            "records",
            F.when(
                F.octet_length("content") > max_bytes, split_records(F.col("content"))
            ),
        )
        .withColumn("content", F.explode(chunks))
        .drop("records")
    )


class CsvFolder:
    """Reader for all `*.csv` files directly in a folder, including hidden files and names with special characters.

    Files up to `chunk_bytes` are read by a single task. Larger files, of any size, are read in parallel
    chunks. Records are not shuffled in either case. Their `file_path` is `<folder name>/<file name>`.
    """

    def __init__(
        self, spark: SparkSession, path: str, chunk_bytes: int = 16 << 20
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.chunk_bytes = chunk_bytes

    def list(self) -> DataFrame:
        """Return the `name` and `length` of each non-empty CSV file currently in the folder."""
        files_df = list_files(
            self.spark, self.folder, recursive=False
        ).withColumnRenamed("file_path", "name")
        return files_df.filter(F.col("name").endswith(".csv") & (F.col("length") > 0))

    def read(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Read all files, or only the listed ones, in the format returned by `parse_csv_records`.

        A file that is not valid UTF-8 or is otherwise unreadable yields no records, since they could be
        silently corrupted. It yields a single row with its `fault` instead.
        """
        return self._records(
            read_in_chunks(
                self.list() if listing_df is None else listing_df,
                self.folder,
                self.chunk_bytes,
            )
        )

    def headers(self, listing_df: DataFrame) -> DataFrame:
        """Return the `file_path` and `header` of the listed files, reading only the start of each file."""
        return self._records(read_headers(listing_df, self.folder)).select(
            "file_path", "header"
        )

    def _records(self, files_df: DataFrame) -> DataFrame:
        file_path = F.concat(F.lit(f"{posixpath.basename(self.folder.uri)}/"), "name")
        return parse_csv_records(
            files_df.withColumn("name", file_path).withColumnRenamed(
                "name", "file_path"
            )
        )


def write_csv(
    df: DataFrame,
    folder: str,
    header: Sequence[str] | None = None,
    rows_per_file: int = 1_000_000,
    quarantine: StoredTable | None = None,
) -> None:
    """Write a DataFrame as `part-000000.csv` and so on, with minimal quoting, CRLF and a header in each file.

    The files are staged first and then overwrite those of the previous run; leftover parts from that run
    are reduced to just the header. Other files in the folder are never modified. `_STATUS` contains `complete`
    once all parts belong to the same run. `header` defaults to the column names, and `rows_per_file` to a
    size that a spreadsheet can open.

    If `quarantine` is given, the last column must be a `rejection` struct. Rows with a non-null rejection are
    excluded from the CSV output, and the quarantine table is overwritten with the struct's fields in the same pass.
    """
    spark = df.sparkSession
    target = Folder(df.sparkSession, folder)
    columns = df.columns[:-1] if quarantine else df.columns
    csv.writer(
        header_buffer := io.StringIO(), lineterminator=RECORD_TERMINATOR
    ).writerow(header or columns)
    record = join_cells([df[index].cast("string") for index in range(len(columns))])
    rejection_json = F.to_json("rejection") if quarantine else F.lit(None)
    lines_df = df.select(
        rejection_json.isNotNull().alias("rejected"),
        F.coalesce(rejection_json, record).alias("value"),
    )
    # Each task starts a new file every `rows_per_file` rows, so prepend the header to the first row of each file.
    is_first_in_file = F.monotonically_increasing_id() % (1 << 33) % rows_per_file == 0
    value_with_header = F.concat_ws(
        "",
        F.when(is_first_in_file & ~F.col("rejected"), header_buffer.getvalue()),
        "value",
    )
    # Both branches also stop the optimizer from assigning row IDs to a local table before it is split across tasks.
    lines_df = (
        lines_df.sortWithinPartitions("rejected")
        if quarantine
        else with_pushdown_barrier(lines_df, "value", F.col("value"))
    )
    lines_df = lines_df.withColumn("value", value_with_header)

    with staging_folder(spark) as staging:
        writer = lines_df.write.partitionBy("rejected").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.text(staging.uri, "none", RECORD_TERMINATOR)
        if quarantine:
            rejected_paths = (
                [hadoop.escape_glob(f"{staging.uri}/rejected=true")]
                if staging.entries("rejected=true")
                else []
            )
            parsed_rejection = F.from_json("value", df.schema["rejection"].dataType)
            quarantine.replace(
                spark.read.text(rejected_paths).select(
                    F.inline(F.array(parsed_rejection))
                )
            )
        staged_parts = {
            f"part-{index:06d}.csv": part
            for index, part in enumerate(staging.part_files("rejected=false"))
        }
        existing_parts = {
            name for name, _ in target.entries() if _PART_NAME.fullmatch(name)
        }
        target.write(STATUS_FILE, b"incomplete\n")
        moves_df = local_table(
            spark,
            zip(staged_parts.values(), staged_parts),
            "source string, target string",
        )
        foreach_row(moves_df, partial(target.take_from, staging))
        for name in (existing_parts | {"part-000000.csv"}) - staged_parts.keys():
            target.write(name, header_buffer.getvalue().encode())
        target.write(STATUS_FILE, b"complete\n")


def read_written_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_csv`. Raise FileNotFoundError if the write did not complete."""
    if Folder(spark, folder).read(STATUS_FILE) != b"complete\n":
        raise FileNotFoundError(f"No complete CSV output in {folder}")
    return CsvFolder(spark, folder).read()
