"""Human-readable formatting and bucketing of elapsed time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AGE_UNITS = ("years", "months", "days", "hours", "minutes")


def time_direction(instant: Column, now: Column) -> Column:
    """Return `from now` if `instant` is after `now`, otherwise `ago`. Null input returns null."""
    return F.when(instant <= now, "ago").when(instant > now, "from now")


def format_age(amounts: Sequence[Column], direction: Column) -> Column:
    """Format an age from one amount per unit, e.g. `1 years, 0 months, 3 days, 4 hours, 0 minutes ago`."""
    parts = []
    for amount, unit in zip(amounts, AGE_UNITS, strict=True):
        parts += [
            amount.cast("string"),
            F.lit(f" {unit} " if unit == AGE_UNITS[-1] else f" {unit}, "),
        ]
    return F.concat(*parts, direction)


def age_bucket(
    days: Column, lower_bounds: Sequence[int] = (0, 7, 30, 90, 365)
) -> Column:
    """Return the bucket label for an age in days, e.g. `7-29` or `365+`."""
    bucket = F.when(days >= lower_bounds[-1], f"{lower_bounds[-1]}+")
    for start, end in zip(lower_bounds, lower_bounds[1:]):
        bucket = bucket.when(days.between(start, end - 1), f"{start}-{end - 1}")
    return bucket
