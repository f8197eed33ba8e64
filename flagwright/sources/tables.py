"""Input tables and their declared schemas. All timestamps are in UTC."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TableOpener = Callable[[str], DataFrame]
"""Resolves a table name from the report settings to a DataFrame, like `spark.table`."""

# By default, Spark's streaming file source ignores files more than a week older than the latest file seen.
UNLIMITED_FILE_AGE = "36500000d"

SCHEMAS = {
    "qc_results": """
        record_id bigint, vendor_id string, batch_id string, patient_id string, case_id string,
        product string, case_status string, payer_type string, intake_channel string,
        referral_date date, copay_amount decimal(9,2), checked_at timestamp_ntz,
        qc_rule_no int, qc_rule string, reviewer_note string""",
    "qc_pharmacy_results": """
        dispense_id bigint, batch_id string, case_ref string, patient_ref string, product string,
        lot_code string, quantity int, ship_date date, checked_at timestamp_ntz,
        qc_rule_no int, qc_rule string""",
    "flagged_history": """
        vendor_id string, patient_id string, case_id string, qc_rule_no int,
        process_datetime timestamp_ntz, loaded_at timestamp_ntz""",
    "case_updates": """
        update_id bigint, vendor_id string, case_id string, case_status string,
        status_time_text string, received_at timestamp_ntz""",
    "csv_files": "file_path string, content string, modified_at timestamp_ntz",
    "xml_files": "doc_id bigint, file_path string, content binary, modified_at timestamp_ntz",
    "report_settings": "file_name string, content string",
    "report_requests": """
        request_id bigint, source_name string, env string, batch_id string, requested_at timestamp_ntz""",
    "rule_count_log": """
        batch_id string, vendor_name string, qc_rule_no int, qc_rule string, record_count bigint""",
    "weekly_count_log": "week_label string, source_name string, qc_rule_no int, record_count bigint",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, input_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the declared schema of table `name`.

    `options`, such as `maxBytesPerTrigger`, are passed to Spark's file source.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFileAge=UNLIMITED_FILE_AGE, **options)
        .parquet(input_dir)
    )


def parquet_tables(spark: SparkSession, data_dir: str) -> TableOpener:
    """Return a memoized function that reads `<data_dir>/<name>.parquet` with an inferred schema."""
    return cache(lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet"))


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
    )


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from rows on the driver, such as a job's own results."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_schema(df: DataFrame, schema: str) -> None:
    """Raise `SchemaError` unless `df` has every column in `schema` with exactly the declared type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
