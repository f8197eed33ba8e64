"""Tests for the status timeline against a single-pass reference implementation over all reports."""

import random
from datetime import datetime, timedelta
from itertools import groupby
from unittest.mock import patch

import pytest

from flagwright.operators.channels import (
    CHANNELS,
    build_status_periods,
    filter_valid_reports,
)
from flagwright.operators.xml_structure import (
    CASE_MESSAGE_FIELDS,
    CASE_MESSAGE_NAMES,
    extract_message_cases,
)
from flagwright.plans import status_timeline
from flagwright.plans.status_timeline import StatusTimeline
from flagwright.skew import HotKeys
from flagwright.sources.tables import local_table
from flagwright.sources.xml_elements import read_elements
from flagwright.workspace import materialize
from tests.support import assert_rows_equal, configured, get_final_plan

REPORT_SCHEMA = """
    vendor_id string, case_id string, instant timestamp_ntz, update_id bigint, case_status string, channel string,
    origin string, reason string"""


def day(offset):
    return datetime(2025, 1, 1) + timedelta(days=offset)


def load(spark, rows, reason=None):
    return local_table(
        spark, [("v", *row, "test", reason) for row in rows], REPORT_SCHEMA
    )


def reference_periods(rows):
    deduped = {
        row[:2]: row
        for row in sorted(
            rows, key=lambda row: (-CHANNELS.index(row[4]), row[2] or 0, row[3])
        )
    }
    for case, case_rows in groupby(
        sorted(deduped.values(), key=lambda row: row[:2]), lambda row: row[0]
    ):
        starts = [
            next(period_rows)
            for _, period_rows in groupby(case_rows, lambda row: row[3])
        ]
        ends = [start[1] for start in starts[1:]] + [None]
        for period_no, (start, end) in enumerate(zip(starts, ends), start=1):
            yield "v", case, period_no, start[3], start[1], end, start[4]


def count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_late_reports_split_and_merge_periods(spark, tmp_path):
    timeline = StatusTimeline(spark, str(tmp_path))
    timeline.merge(
        load(spark, [("c", day(offset), None, "OPEN", "csv") for offset in (1, 50)])
    )
    timeline.merge(load(spark, [("c", day(20), None, "HELD", "xml")]))
    assert_rows_equal(
        timeline.read().drop("vendor_id", "case_id"),
        [
            (1, "OPEN", day(1), day(20), "csv"),
            (2, "HELD", day(20), day(50), "xml"),
            (3, "OPEN", day(50), None, "csv"),
        ],
    )
    missing_timestamp = load(spark, [("c", None, 2, "X", "feed")], "bad_time")
    last_batch = load(spark, [("c", day(20), 1, "OPEN", "feed")]).union(
        missing_timestamp
    )
    for _ in range(2):
        timeline.merge(last_batch)
        assert_rows_equal(timeline.read(), [("v", "c", 1, "OPEN", day(1), None, "csv")])
        assert_rows_equal(
            timeline.quarantine.read().select("channel", "reason"),
            [("feed", "bad_time")],
        )
        assert len(timeline.periods.commits()) == 3


def test_out_of_order_loads_with_hot_key_match_reference(spark, tmp_path):
    rng, rows = random.Random(1), []
    for i in range(6000):
        channel = rng.choice(CHANNELS)
        case = rng.choice(["busy", str(rng.randrange(100))])
        rows.append(
            (
                case,
                day(rng.randrange(400)),
                i if channel == "feed" else None,
                rng.choice("AB"),
                channel,
            )
        )
    timeline = StatusTimeline(spark, str(tmp_path))
    for batch in (rows[:3500], rows[3000:]):
        timeline.merge(load(spark, batch))
    assert_rows_equal(timeline.read(), reference_periods(rows))


def test_periods_without_skew_use_one_shuffle_and_one_sort(spark):
    rows = [
        (str(case), day(20 * step), None, "AAB"[step % 3], "csv")
        for case in range(20)
        for step in range(6)
    ]
    periods = build_status_periods(filter_valid_reports(load(spark, rows)))
    assert_rows_equal(periods, reference_periods(rows))
    plan = get_final_plan(periods)
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_merge_writes_only_changed_rows_without_full_table_shuffle(spark, tmp_path):
    timeline = StatusTimeline(spark, str(tmp_path))
    rows = [
        (case, day(offset), None, status, "xml")
        for case in "cd"
        for offset, status in enumerate("ABCB")
    ]
    timeline.merge(load(spark, rows))
    merging_report = ("c", day(2), None, "B", "csv")
    splitting_report = ("c", day(2), 1, "C", "feed")
    for late_report, expected_statuses in (
        (merging_report, ["B", None, None]),
        (splitting_report, ["B", "C", "B"]),
    ):
        rows.append(late_report)
        with patch.object(
            type(timeline.periods),
            "read",
            side_effect=AssertionError("shuffles the whole table"),
        ):
            timeline.merge(load(spark, rows))
        periods, reports = (
            table.read_commits(table.commits()[-1:])
            for table in (timeline.periods, timeline.reports)
        )
        assert_rows_equal(
            periods.select("case_id", "period_no", "case_status"),
            zip("ccc", (2, 3, 4), expected_statuses),
        )
        assert_rows_equal(reports, [("v", *late_report)])
        assert_rows_equal(timeline.read(), reference_periods(rows))


def test_merge_materializes_only_required_scratch_tables(spark, tmp_path):
    timeline = StatusTimeline(spark, str(tmp_path))

    def merge_and_list_scratch_tables(rows):
        with patch.object(
            status_timeline, "materialize", wraps=materialize
        ) as materialize_spy:
            timeline.merge(materialize(load(spark, rows)), is_stored=True)
        table_by_last_column = {
            "reason": "rejects",
            "case_hash": "cases",
            "is_known": "reports",
        }
        return [
            table_by_last_column[call.args[0].columns[-1]]
            for call in materialize_spy.call_args_list
        ]

    initial_rows = [(case, day(1), None, "A", "csv") for case in "cd"]
    mostly_new = [
        initial_rows[1],
        ("c", day(2), None, "B", "csv"),
        ("c", day(3), None, "A", "csv"),
    ]
    mostly_duplicates = [*initial_rows, *mostly_new, ("d", day(0), None, "B", "csv")]
    assert merge_and_list_scratch_tables(initial_rows) == ["rejects"]
    assert merge_and_list_scratch_tables(mostly_new) == ["rejects", "cases", "reports"]
    assert_rows_equal(
        timeline.periods.read_commits(timeline.periods.commits()[-1:]).select(
            "case_id"
        ),
        [("c",)] * 3,
    )
    assert merge_and_list_scratch_tables(mostly_duplicates) == [
        "rejects",
        "cases",
        "reports",
        "cases",
    ]
    assert_rows_equal(timeline.read(), reference_periods(mostly_duplicates))


def test_hot_key_is_detected_without_full_scan(spark, tmp_path):
    timeline = StatusTimeline(spark, str(tmp_path / "my state"))
    original_find = HotKeys.find
    find_calls = []
    rows = [
        ("busy", day(offset), None, "AB"[offset // 1000 % 2], "csv")
        for offset in range(3000)
    ]

    def find_spy(df, *args, **kwargs):
        hot_keys = original_find(df, *args, **kwargs)
        find_calls.append(
            (count_scanned_rows(df) < len(rows) / 4, len(hot_keys.shares))
        )
        return hot_keys

    small_files_conf = configured(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    )
    with small_files_conf, patch.object(HotKeys, "find", find_spy):
        for batch in (rows[2:], rows[:2]):
            timeline.merge(load(spark, batch))
    assert find_calls == [(True, 1)] * 2
    assert_rows_equal(timeline.read(), reference_periods(rows))


@pytest.mark.parametrize(
    ("stopped", "table"), [(0, "periods"), (1, "periods"), (1, "reports")]
)
def test_initial_and_incremental_loads_recover_from_failed_upsert(
    spark, tmp_path, stopped, table
):
    timeline = StatusTimeline(spark, str(tmp_path))
    batches = [
        [(case, day(offset), None, status, "csv") for case in "cd"]
        for offset, status in enumerate("AB")
    ]
    intervening_batch = [("c", day(1), 1, "A", "feed")]
    for rows in batches[:stopped]:
        timeline.merge(load(spark, rows))
    with patch.object(
        getattr(timeline, table), "upsert", side_effect=OSError
    ), pytest.raises(OSError):
        timeline.merge(load(spark, batches[stopped]))
    for rows in (intervening_batch, *batches[stopped:]):
        timeline.merge(load(spark, rows))
    assert_rows_equal(
        timeline.read(),
        reference_periods([*batches[0], *batches[1], *intervening_batch]),
    )


def test_empty_invalid_and_duplicate_loads(spark, tmp_path):
    timeline = StatusTimeline(spark, str(tmp_path))
    missing_keys = local_table(
        spark,
        [(None, None, None, None, None, "xml", None, "no_case")] * 2,
        REPORT_SCHEMA,
    )
    for batch in (load(spark, []), missing_keys, missing_keys):
        timeline.merge(batch)
    assert not timeline.periods.commits() and not timeline.reports.commits()
    duplicates = load(spark, [("c", day(1), None, "A", "csv")] * 2)
    for batch in (duplicates, duplicates.union(missing_keys), load(spark, [])):
        timeline.merge(batch)
    assert_rows_equal(timeline.read(), [("v", "c", 1, "A", day(1), None, "csv")])
    assert_rows_equal(timeline.quarantine.read(), missing_keys.distinct())
    assert [
        len(table.commits())
        for table in (timeline.periods, timeline.reports, timeline.quarantine)
    ] == [1, 1, 1]


def test_partially_committed_load_can_be_retried_after_another_load(spark, tmp_path):
    timeline = StatusTimeline(spark, str(tmp_path))
    failed_batch = [
        ("c", day(offset), None, status, "csv") for offset, status in enumerate("ABA")
    ]
    intervening_batch = [("c", day(1), 1, "A", "feed")]
    with patch.object(timeline.reports, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        timeline.merge(load(spark, failed_batch))
    for rows in (intervening_batch, failed_batch):
        timeline.merge(load(spark, rows))
    assert_rows_equal(timeline.read(), [("v", "c", 1, "A", day(0), None, "csv")])


def test_filtering_elements_by_name_preserves_extracted_cases(spark):
    # Synthetic test data, including the malformed document.
    contents = [
        b"""<caseMessage xmlns="urn:a"><note><status>NO</status></note><case><forms><status>NO</status></forms>
            <caseId>c<b/>d</caseId><status>A</status><status>B</status></case><vendor>v</vendor></caseMessage>""",
        b"<job><vendor>v</vendor><case><caseId>e</caseId></case></job>",
        b"<job><steps></job>",
        None,
    ]
    documents = local_table(spark, enumerate(contents), "doc_id bigint, content binary")
    filtered = read_elements(documents, CASE_MESSAGE_FIELDS, CASE_MESSAGE_NAMES)
    assert_rows_equal(filtered.groupBy("doc_id").count(), [(0, 6), (2, 1), (3, 1)])
    assert_rows_equal(
        extract_message_cases(filtered),
        extract_message_cases(read_elements(documents, CASE_MESSAGE_FIELDS)),
    )
