"""Parsing and time zone conversion for manually entered 12-hour timestamps.

Local times and instants are both `timestamp_ntz` values, with instants expressed in UTC. Results do not
depend on the session or system time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagwright.functions.text import WHITE_SPACE, is_blank

PACIFIC = "America/Los_Angeles"
INDIA = "Asia/Kolkata"


def _timestamp_pattern(date_regex: str, time_regex: str) -> str:
    return rf"\A{WHITE_SPACE}*+{date_regex}{WHITE_SPACE}++{time_regex}{WHITE_SPACE}++[AaPp][Mm]{WHITE_SPACE}*+\z"


_CLOCK = r"(1[0-2]|0?[1-9]):([0-5]?\d):([0-5]?\d)"
_VALID_FORMAT_PATTERN = _timestamp_pattern(r"\d\d?/\d\d?/\d{4}", r"\d\d?:\d\d?:\d\d?")
_VALID_TIME_PATTERN = _timestamp_pattern(r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})", _CLOCK)
_ALWAYS_VALID_DATE_PATTERN = _timestamp_pattern(
    r"(1[0-2]|0?[1-9])/(1\d|2[0-8]|0?[1-9])/(?!0000)\d{4}", _CLOCK
)


def parse_local_timestamp(text: Column) -> Column:
    """Parse text like `11/07/2024 03:41:09 PM` as a local timestamp, returning null if it is invalid.

    Zero-padding is optional, AM/PM is case-insensitive, and any whitespace may separate the parts.
    """
    parsed = F.regexp_replace(text, _VALID_TIME_PATTERN, "$3-$1-$2 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )
    is_pm = text.contains("P") | text.contains("p")
    is_hour_12 = F.substring_index(text, ":", 1).endswith("12")
    half_day_offset = is_pm.cast("int") - is_hour_12.cast("int")
    return F.when(
        text.rlike(_VALID_TIME_PATTERN),
        parsed + half_day_offset * F.expr("INTERVAL 12 HOURS"),
    )


def timestamp_parse_error(text: Column) -> Column:
    """Return the parse error (`missing`, `bad_format`, `out_of_range`), or null for a valid timestamp."""
    reason = (
        F.when(is_blank(text), "missing")
        .when(~text.rlike(_VALID_FORMAT_PATTERN), "bad_format")
        .otherwise("out_of_range")
    )
    # Fast path: most values match the first regex and skip parsing.
    return F.when(text.rlike(_ALWAYS_VALID_DATE_PATTERN), None).when(
        parse_local_timestamp(text).isNull(), reason
    )


def to_instant(local_time: Column, zone: str) -> Column:
    """Convert a local time in `zone` to UTC. In a DST gap or overlap, the earlier offset applies."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local_time)


def to_wall_time(instant: Column, zone: str) -> Column:
    """Convert a UTC instant to local time in `zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), instant)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to `end`, floored to an integer."""
    elapsed = end - start
    truncated = elapsed.cast("bigint")
    return truncated - (elapsed < truncated.cast("interval second")).cast("bigint")


def time_literal(dt: datetime, zone: str = "UTC") -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in `zone`. Naive datetimes are treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    local_time = dt.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    return F.lit(local_time.isoformat()).cast("timestamp_ntz")
