"""Jobs that parse a column of manually entered timestamps and quarantine unparseable rows instead of failing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from flagwright.functions.times import INDIA, PACIFIC
from flagwright.operators.typed_times import (
    filter_invalid_timestamps,
    filter_valid_timestamps,
    with_calendar_age,
)
from flagwright.plans.outputs import Loaded, store, store_load


def split_by_time_validity(
    df: DataFrame, text_column: str, output: str, zone: str = PACIFIC
) -> Loaded:
    """Write valid rows with their parsed timestamp, and quarantine invalid rows with a `reason`."""
    return store_load(
        filter_valid_timestamps(df, text_column, zone),
        filter_invalid_timestamps(df, text_column),
        output,
    )


def compute_timestamp_ages(
    df: DataFrame,
    text_column: str,
    quarantine_path: str,
    now: datetime | None = None,
    zone: str = PACIFIC,
    now_zone: str = INDIA,
) -> DataFrame:
    """Quarantine rows with an invalid timestamp and return the rest with their calendar age as of a single `now`."""
    store(filter_invalid_timestamps(df, text_column), quarantine_path)
    return with_calendar_age(df, text_column, now, zone, now_zone)
