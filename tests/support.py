"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagwright.sources.tables import SCHEMAS, local_table


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor. Skip the test if `TEST_DATA_DIR` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input table from row mappings, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return local_table(
        spark,
        (tuple(row.get(column) for column in columns) for row in rows),
        SCHEMAS[table_name],
    )


def make_table(
    spark: SparkSession, table_name: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build an input table from tuples matching the space-separated names in `columns`."""
    return table(
        spark,
        table_name,
        (dict(zip(columns.split(), row, strict=True)) for row in rows),
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, converting lists to tuples and rounding floats to 11 significant digits."""
    return Counter(
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus, e.g. {extra[:3]}\n{len(missing)} lacking, e.g. {missing[:3]}"
        )


def run_sql(query: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `input_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, input_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected_columns, expected_rows = run_sql(query, input_dir)
    assert actual_df.columns == expected_columns
    assert_rows_equal(actual_df, expected_rows)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def records(scale_factor: str, table_name: str) -> list[SimpleNamespace]:
    """Load the rows of a sample table as plain objects for computing expected results in Python."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(
            f"{data_dir(scale_factor)}/{table_name}.parquet"
        ).to_pylist()
    ]


def write_tree(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write `files`, keyed by relative path, under `root` and return the root path."""
    for rel_path, content in files.items():
        (root / rel_path).parent.mkdir(parents=True, exist_ok=True)
        (root / rel_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value
