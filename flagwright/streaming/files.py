"""Streaming jobs that ingest each incoming CSV or XML file exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.operators.deliveries import (
    DELIVERY_COLUMNS,
    REJECTION_SCHEMA,
    validate_records,
)
from flagwright.operators.outlines import (
    LINE_SCHEMA,
    UNREADABLE_SCHEMA,
    build_validated_outline,
)
from flagwright.sources.csv_folder import CsvFolder
from flagwright.sources.stored import COMPACTION_THRESHOLD, StoredTable
from flagwright.streaming.job import (
    StreamJob,
    build_batch_writer,
    build_trigger_writers,
)
from flagwright.workspace import materialize


def csv_consolidation(
    inbox: CsvFolder, output: str, columns: Sequence[str] = DELIVERY_COLUMNS
) -> StreamJob:
    """Build a job that appends the records of new CSV files to one table, mapping columns by position.

    Unreadable files and records with the wrong number of fields are quarantined.

    Spark's file source ignores some file names, so each trigger lists the directory and compares it with a stored
    manifest. New files are registered in the manifest as a batch (`wave`) before they are read, and each batch is
    committed with its own label. After a restart, the next trigger completes the last batch first.
    """
    spark = inbox.spark
    schema = ", ".join(f"`{name}` string" for name in ("file_path", *columns))
    table = StoredTable(
        spark, f"{output}/table", schema, max_commits=COMPACTION_THRESHOLD
    )
    quarantine = StoredTable(
        spark,
        f"{output}/quarantine",
        REJECTION_SCHEMA,
        max_commits=COMPACTION_THRESHOLD,
    )
    manifest = StoredTable(
        spark,
        f"{output}/files",
        "name string, length bigint, wave bigint",
        max_commits=COMPACTION_THRESHOLD,
    )

    def load_batch(batch_id: int) -> None:
        if not table.holds(f"wave-{batch_id}"):
            records_df = inbox.read(manifest.read().filter(F.col("wave") == batch_id))
            table.append(
                validate_records(records_df, columns, keep=["file_path"]),
                f"wave-{batch_id}",
                quarantine,
            )

    def ingest_new_files() -> None:
        last_batch_id = manifest.read().agg(F.max("wave")).first()[0] or 0
        if last_batch_id:
            load_batch(last_batch_id)
        new_files_df = materialize(
            inbox.list().join(manifest.read(), "name", "left_anti")
        )
        if not new_files_df.isEmpty():
            manifest.append(new_files_df.withColumn("wave", F.lit(last_batch_id + 1)))
            load_batch(last_batch_id + 1)

    return StreamJob(
        output, build_trigger_writers(spark, ingest_new_files), table, quarantine
    )


def xml_outlines(documents: DataFrame, output: str) -> StreamJob:
    """Build a job that appends the outline lines of incoming documents to a table and quarantines unreadable files."""
    spark = documents.sparkSession
    table = StoredTable(
        spark, f"{output}/table", LINE_SCHEMA, max_commits=COMPACTION_THRESHOLD
    )
    quarantine = StoredTable(
        spark,
        f"{output}/quarantine",
        UNREADABLE_SCHEMA,
        max_commits=COMPACTION_THRESHOLD,
    )

    def append_outlines(batch_df: DataFrame, label: str) -> None:
        table.append(build_validated_outline(batch_df), label, quarantine)

    writer = build_batch_writer(
        documents.select("doc_id", "file_path", "content"), table, append_outlines
    )
    return StreamJob(output, {"documents": writer}, table, quarantine)
