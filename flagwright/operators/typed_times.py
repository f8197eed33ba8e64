"""Parse manually entered timestamps and compute their age in calendar units."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwright.functions.ages import AGE_UNITS, format_age, time_direction
from flagwright.functions.times import (
    INDIA,
    PACIFIC,
    parse_local_timestamp,
    time_literal,
    to_instant,
    timestamp_parse_error,
)
from flagwright.scaling import with_pushdown_barrier

_MICROS_PER_SECOND = 1_000_000


def with_parsed_timestamps(
    df: DataFrame, text_column: str, zone: str = PACIFIC
) -> DataFrame:
    """Parse `text_column` into a local `wall_time` and its `instant`; both are null for invalid text."""
    parsed = with_pushdown_barrier(
        df, "wall_time", parse_local_timestamp(F.col(text_column))
    )
    return parsed.withColumn("instant", to_instant(F.col("wall_time"), zone))


def filter_valid_timestamps(
    df: DataFrame, text_column: str, zone: str = PACIFIC
) -> DataFrame:
    """Apply `with_parsed_timestamps` and keep rows with a valid timestamp."""
    return with_parsed_timestamps(df, text_column, zone).filter(
        F.col("wall_time").isNotNull()
    )


def filter_invalid_timestamps(df: DataFrame, text_column: str) -> DataFrame:
    """Return the rows dropped by `filter_valid_timestamps`, with the parse error in `reason`."""
    validated = with_pushdown_barrier(
        df, "reason", timestamp_parse_error(F.col(text_column))
    )
    return validated.filter(F.col("reason").isNotNull())


def with_calendar_age(
    df: DataFrame,
    text_column: str,
    now: datetime | None = None,
    zone: str = PACIFIC,
    now_zone: str = INDIA,
) -> DataFrame:
    """Add age columns for each valid timestamp: `years` through `minutes`, `direction` and `age_text`.

    Whole calendar months are counted from the earlier timestamp, in its own time zone, with the day
    clamped to the end of the month. The remainder is elapsed time, so a day spanning a DST transition
    counts as 23 or 25 hours. `now` is evaluated once for all rows. Rows with invalid timestamps are
    dropped; use `filter_invalid_timestamps` to retrieve them.
    """
    now = now or datetime.now(timezone.utc)
    wall_time = F.col("wall_time")
    event_parts = _WallTimeParts(F.col("typed_day"), F.col("typed_time_of_day"), zone)
    event_micros = F.col("typed_at")
    now_parts = _WallTimeParts.at(now, now_zone)
    now_micros = _WallTimeParts.at(now, "UTC").after_months(0)
    is_past = event_micros <= now_micros

    def remainder(months: Column) -> Column:
        shifted_now = F.greatest(now_parts.after_months(months), now_micros)
        return F.when(is_past, now_micros - event_parts.after_months(months)).otherwise(
            event_micros - shifted_now
        )

    # Dates in two time zones can differ by a day, so the month difference overestimates by at most 2.
    month_diff = _month_index(now_parts.day) - _month_index(event_parts.day)
    upper = F.col("most_months")
    whole_months = (
        F.when(remainder(upper) >= 0, upper)
        .when(remainder(upper - 1) >= 0, upper - 1)
        .otherwise(upper - 2)
    )
    months = F.col("whole_months")
    minutes = F.col("minutes_left")
    amounts = (
        months / 12,
        months % 12,
        minutes / 1440,
        minutes % 1440 / 60,
        minutes % 60,
    )
    return (
        filter_valid_timestamps(df, text_column, zone)
        .withColumns(
            {
                "typed_day": wall_time.cast("date"),
                "typed_time_of_day": _micros_since_midnight(wall_time),
            }
        )
        .withColumn("typed_at", event_parts.after_months(0))
        .withColumn(
            "most_months",
            F.greatest(F.when(is_past, month_diff).otherwise(-month_diff), F.lit(0)),
        )
        .withColumn("whole_months", F.greatest(whole_months, F.lit(0)))
        .withColumn(
            "minutes_left", F.floor(remainder(months) / (60 * _MICROS_PER_SECOND))
        )
        .select(
            *df.columns,
            *(
                amount.cast("int").alias(unit)
                for amount, unit in zip(amounts, AGE_UNITS)
            ),
            time_direction(event_micros, now_micros).alias("direction"),
        )
        .withColumn(
            "age_text",
            format_age([F.col(unit) for unit in AGE_UNITS], F.col("direction")),
        )
    )


class _WallTimeParts(NamedTuple):
    """A wall-clock time in a time zone, split so that adding months is cheap integer arithmetic."""

    day: Column
    time_of_day: Column
    zone: str

    @classmethod
    def at(cls, instant: datetime, zone: str) -> _WallTimeParts:
        """Return the wall-clock time of `instant` in `zone`."""
        wall_time = time_literal(instant, zone)
        return cls(wall_time.cast("date"), _micros_since_midnight(wall_time), zone)

    def after_months(self, months: Column | int) -> Column:
        """Add `months`, preserving the local time of day, and return the result in epoch microseconds."""
        midnight = F.unix_date(F.add_months(self.day, months)) * (
            86400 * _MICROS_PER_SECOND
        )
        return F.unix_micros(
            F.to_utc_timestamp(
                F.timestamp_micros(midnight + self.time_of_day), self.zone
            )
        )


def _micros_since_midnight(wall_time: Column) -> Column:
    return ((wall_time - wall_time.cast("date")) * _MICROS_PER_SECOND).cast("bigint")


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)
