"""Tests for timestamp parsing, calendar ages, labels and paths."""

import posixpath
import random
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from dateutil.relativedelta import relativedelta
from pyspark.sql import functions as F
from flagwright.functions.ages import AGE_UNITS
from flagwright.functions.times import INDIA, PACIFIC, timestamp_parse_error
from flagwright.operators import statuses
from flagwright.operators.typed_times import with_calendar_age, with_parsed_timestamps
from flagwright.plans.time_intake import split_by_time_validity
from flagwright.sources.tables import local_table
from tests.support import assert_rows_equal, get_final_plan, make_table

TIMESTAMP_FORMAT = "%m/%d/%Y %I:%M:%S %p"

# Input strings mapped to their expected UTC timestamps.
VALID_TIMESTAMPS = {
    "04/15/2020 08:30:00 PM": datetime(2020, 4, 16, 3, 30),
    "4/5/2020 8:3:0 pm": datetime(2020, 4, 6, 3, 3),
    "\u00a0 12/12/2012\t12:12:12\u202faM\n": datetime(2012, 12, 12, 8, 12, 12),
    "12/12/2012  12:00:00   Pm": datetime(2012, 12, 12, 20),
    "02/29/2024 01:12:00 AM": datetime(2024, 2, 29, 9, 12),
    "03/10/2024 02:30:00 AM": datetime(2024, 3, 10, 10, 30),
    "11/03/2024 01:30:00 AM": datetime(2024, 11, 3, 8, 30),
    "01/01/1900 12:00:00 AM": datetime(1900, 1, 1, 8),
    "07/01/9998 12:00:00 AM": datetime(9998, 7, 1, 7),
}
# Synthetic invalid inputs, grouped by expected rejection reason.
INVALID_TIMESTAMPS = {
    "missing": [None, "", " \t\u2003"],
    "bad_format": [
        "n/a",
        "2024-01-01 10:00:00",
        "1/1/24 1:00:00 AM",
        "1/1/2024 1:00:00AM",
        "1/1/2024 1:00:00 AM PST",
        "1/1/2024 1:00 AM",
        "001/1/2024 1:00:00 AM",
        "١/1/2024 1:00:00 AM",
    ],
    "out_of_range": [
        "02/30/2024 1:00:00 AM",
        "02/29/2023 1:00:00 AM",
        "13/1/2024 1:00:00 AM",
        "0/1/2024 1:00:00 AM",
        "1/1/2024 13:00:00 PM",
        "1/1/2024 00:00:00 AM",
        "1/1/2024 1:60:00 AM",
        "1/1/2024 1:00:60 AM",
        "1/1/0000 1:00:00 AM",
    ],
}


def make_text_table(spark, values):
    return local_table(spark, [(value,) for value in values], "text string")


def test_valid_timestamps_use_offset_before_dst_transition(spark):
    assert_rows_equal(
        with_parsed_timestamps(make_text_table(spark, VALID_TIMESTAMPS), "text").select(
            "text", "instant"
        ),
        VALID_TIMESTAMPS.items(),
    )


def test_timestamp_rejection_reasons(spark):
    expected = [
        (text, reason) for reason, texts in INVALID_TIMESTAMPS.items() for text in texts
    ] + [(text, None) for text in VALID_TIMESTAMPS]
    assert_rows_equal(
        make_text_table(spark, dict(expected)).select(
            "text", timestamp_parse_error(F.col("text"))
        ),
        expected,
    )


def test_validity_split_preserves_all_input_rows(spark, tmp_path):
    df = make_text_table(
        spark,
        [
            *VALID_TIMESTAMPS,
            *VALID_TIMESTAMPS,
            *INVALID_TIMESTAMPS["missing"],
            *INVALID_TIMESTAMPS["out_of_range"],
        ],
    )
    valid, rejected = (
        table.read() for table in split_by_time_validity(df, "text", str(tmp_path))
    )
    assert valid.count() == 2 * len(VALID_TIMESTAMPS)
    assert_rows_equal(valid.select("text").union(rejected.select("text")), df)


@pytest.mark.parametrize(
    ("text", "india_now", "sentence"),
    [
        (
            "04/15/2020 08:30:00 PM",
            "2024-06-01 12:00:00",
            "4 years, 1 months, 16 days, 3 hours, 0 minutes ago",
        ),
        (
            "01/01/2024 12:00:00 AM",
            "2024-01-01 13:30:00",
            "0 years, 0 months, 0 days, 0 hours, 0 minutes ago",
        ),
        (
            "01/31/2024 10:00:00 AM",
            "2024-02-29 23:30:00",
            "0 years, 1 months, 0 days, 0 hours, 0 minutes ago",
        ),
        (
            "01/31/2024 11:00:00 PM",
            "2024-03-01 01:00:00",
            "0 years, 0 months, 28 days, 12 hours, 30 minutes ago",
        ),
        (
            "03/09/2024 12:00:00 PM",
            "2024-03-11 00:30:00",
            "0 years, 0 months, 0 days, 23 hours, 0 minutes ago",
        ),
        (
            "03/31/2024 08:00:00 PM",
            "2024-03-01 02:00:00",
            "0 years, 0 months, 31 days, 6 hours, 30 minutes from now",
        ),
        (
            "09/30/2023 10:23:25 PM",
            "2023-10-01 05:36:40",
            "0 years, 0 months, 0 days, 5 hours, 16 minutes from now",
        ),
    ],
)
def test_age_text_formatting(spark, text, india_now, sentence):
    now = datetime.fromisoformat(india_now).replace(tzinfo=ZoneInfo(INDIA))
    assert with_calendar_age(
        make_text_table(spark, [text, "never"]), "text", now
    ).select("age_text").collect() == [(sentence,)]


def test_age_when_now_is_second_occurrence_of_ambiguous_dst_hour(spark):
    now = datetime(2024, 11, 3, 1, 30, tzinfo=ZoneInfo(PACIFIC), fold=1)
    df = make_text_table(spark, ["11/3/2024 1:30:00 AM", "11/3/2024 2:00:00 AM"])
    actual = with_calendar_age(df, "text", now, now_zone=PACIFIC)
    assert_rows_equal(
        actual.select("hours", "minutes", "direction"),
        [(1, 0, "ago"), (0, 30, "from now")],
    )


@pytest.mark.parametrize(
    "india_now", ["2025-03-01 05:00:00", "2024-10-31 23:59:59.5", "2024-02-29 02:15:00"]
)
def test_ages_match_dateutil_around_month_ends(spark, india_now):
    now = datetime.fromisoformat(india_now).replace(tzinfo=ZoneInfo(INDIA))
    rng = random.Random(4)
    expected = []
    for _ in range(3000):
        month_start = datetime(
            rng.randint(2019, 2029), rng.randint(1, 12), 1, tzinfo=ZoneInfo(PACIFIC)
        )
        timestamp = month_start + timedelta(seconds=rng.randint(-4 * 86400, 12 * 86400))
        earlier, later = sorted(
            [timestamp, now], key=lambda dt: dt.astimezone(timezone.utc)
        )
        # Skip cases where the later timestamp falls in an earlier month in its own time zone: dateutil gives -1 month.
        if (later.year, later.month) >= (earlier.year, earlier.month):
            age = relativedelta(later, earlier)
            expected.append(
                (
                    timestamp.strftime(TIMESTAMP_FORMAT),
                    *(getattr(age, unit) for unit in AGE_UNITS),
                )
            )
    actual = with_calendar_age(
        make_text_table(spark, [row[0] for row in expected]), "text", now
    )
    assert_rows_equal(actual.select("text", *AGE_UNITS), expected)
    assert "Python" not in get_final_plan(actual)


def make_updates(spark, rows):
    columns = "vendor_id case_id update_id case_status status_time_text"
    return make_table(
        spark, "case_updates", columns, [("v", "c", *row) for row in rows]
    )


def test_dwell_times_use_elapsed_time_across_dst_transition(spark):
    rows = [
        (1, " open", "3/10/2024 1:00:00 AM"),
        (3, "open", "3/10/2024 4:00:00 AM"),
        (2, "HOLD", "3/10/2024 4:00:00 AM"),
    ]
    assert_rows_equal(
        statuses.compute_dwell_times(
            make_updates(
                spark,
                [*rows, rows[0], (4, None, "3/11/2024 1:00:00 AM"), (5, "X", "soon")],
            )
        ),
        [
            ("v", "OPEN", "HOLD", 1, 7200, 7200, 7200.0),
            ("v", "HOLD", "OPEN", 1, 0, 0, 0.0),
        ],
    )


def test_as_of_status_includes_update_at_run_time(spark):
    noon = datetime(2025, 1, 6, 20)
    second = timedelta(seconds=1)
    flags = [
        ("v", "c", noon - second),
        ("v", "c", noon),
        ("v", "c", noon),
        ("v", "other", noon),
        ("v", None, noon),
    ]
    history = make_table(
        spark, "flagged_history", "vendor_id case_id process_datetime", flags
    )
    updates = make_updates(
        spark,
        [
            (1, "A", "1/6/2025 12:00:00 PM"),
            (2, None, "1/6/2025 12:00:00 PM"),
            (3, "C", "1/6/2025 12:00:01 PM"),
        ],
    )
    assert_rows_equal(
        statuses.get_status_at_flag_time(history, updates),
        [
            (*flags[0], None, None, None),
            (*flags[1], 2, None, noon),
            (*flags[3], None, None, None),
        ],
    )
