"""Query tests on small inputs with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from flagwright.queries import files, flags, logs, reports, results, updates
from tests.support import assert_rows_equal, make_table

FIRST, SECOND, THIRD = (datetime(2025, 1, day, 2) for day in (6, 13, 20))
UPDATE_COLUMNS = "update_id vendor_id case_id case_status status_time_text received_at"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes each `(columns, rows)` table to Parquet and runs a query on them."""

    def run_query(query, **tables):
        for name, (columns, rows) in tables.items():
            make_table(spark, name, columns, rows).coalesce(1).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def test_scorecard_counts_distinct_records_and_ranks_ties_equally(run):
    rows = [
        (1, "a", "1", 5),
        (1, "a", "1", 6),
        (2, "a", "1", None),
        (3, "b", "1", -1),
        (4, "b", "1", 0),
    ]
    rows += [(4, "b", "1", None), (5, "c", "1", 0), (6, "a", "3", 0), (7, "a", None, 1)]
    assert_rows_equal(
        run(
            results.vendor_batch_scorecard,
            qc_results=("record_id vendor_id batch_id qc_rule_no", rows),
        ),
        [
            ("a", "1", 2, 1, 1, 0.5, None, 2),
            ("b", "1", 2, 1, 0, 0.5, None, 2),
            ("c", "1", 1, 0, 0, 0.0, None, 1),
            ("a", "3", 1, 0, 0, 0.0, 0.5, 1),
        ],
    )


def test_primary_rule_text_is_most_frequent_with_lexicographic_tiebreak(run):
    columns = "qc_rule_no qc_rule checked_at"
    qc_rows = [
        (1, "Late", FIRST),
        (1, "early", None),
        (1, "early", None),
        (1, " ", FIRST),
        (0, "ok", FIRST),
    ]
    pharmacy_rows = [(1, " LATE ", THIRD), (2, None, FIRST)]
    assert_rows_equal(
        run(
            results.rule_text_variants,
            qc_results=(columns, qc_rows),
            qc_pharmacy_results=(columns, pharmacy_rows),
        ),
        [(1, "late", 2, 2, FIRST, THIRD, False), (1, "early", 2, 1, None, None, True)],
    )


def test_rule_cooccurrence_metrics(run):
    rows = [
        (1, 2),
        (1, 2),
        (1, 7),
        (2, 2),
        (2, 7),
        (2, -1),
        (3, 2),
        (4, 9),
        (4, 0),
        (5, None),
    ]
    assert_rows_equal(
        run(results.rule_cooccurrence, qc_results=("record_id qc_rule_no", rows)),
        [
            (2, 7, 2, 3, 2, 2 / 3, 4 / 3),
            (-1, 2, 1, 1, 3, 1 / 3, 4 / 3),
            (-1, 7, 1, 1, 2, 0.5, 2.0),
        ],
    )


def test_case_counts_as_fixed_only_if_rechecked(run):
    checks = [
        ("fixed", "1", 5),
        ("fixed", "3", 0),
        ("other rule", "1", 5),
        ("other rule", "2", 6),
    ]
    checks += [
        ("again", "1", 5),
        ("again", "2", 5),
        ("gone", "1", 5),
        ("gone", "2", None),
    ]
    rows = [("v", *check) for check in checks]
    assert_rows_equal(
        run(
            results.exception_fix_rates,
            qc_results=("vendor_id case_id batch_id qc_rule_no", rows),
        ),
        [
            ("v", "1", 5, 4, 2, 1, 1, 2 / 3),
            ("v", "2", 5, 1, 0, 0, 1, None),
            ("v", "2", 6, 1, 0, 0, 1, None),
        ],
    )


def test_patients_are_linked_by_cases_across_tables_and_vendors(run):
    columns = "vendor_id case_id patient_id"
    qc_rows = [
        ("a", "1", "p3"),
        ("A ", " 1", "P2"),
        ("b", "1", "p9"),
        ("a", "", "p7"),
        ("a", "", "p8"),
    ]
    flagged_rows = [("a", "1", " "), ("b", "2", "p3"), ("b", "2", "p1")]
    assert_rows_equal(
        run(
            results.patient_identity_groups,
            qc_results=(columns, qc_rows),
            flagged_history=(columns, flagged_rows),
        ),
        [
            ("P1", "P1", 3),
            ("P2", "P1", 3),
            ("P3", "P1", 3),
            ("P7", "P7", 1),
            ("P8", "P8", 1),
            ("P9", "P9", 1),
        ],
    )


def test_logs_are_reconciled_on_first_request_date(run):
    requests = [
        ("v", "uat", "b", FIRST),
        ("v", "prod", "b", SECOND),
        ("v", "prod", "b", THIRD),
    ]
    by_batch = [
        ("b", "v", 1, 4),
        ("b", "v", 2, 3),
        ("b", "v", 2, 3),
        ("b", "v", None, None),
        ("unasked", "v", 1, 9),
    ]
    by_day = [
        ("January 13, 2025", "v", *row) for row in [(1, 4), (2, 3), (None, 0), (3, 1)]
    ] + [("13 Jan", "v", 1, 8)]
    mismatches_df = run(
        logs.history_log_reconcile,
        report_requests=("source_name env batch_id requested_at", requests),
        rule_count_log=("batch_id vendor_name qc_rule_no record_count", by_batch),
        weekly_count_log=("week_label source_name qc_rule_no record_count", by_day),
    )
    day = SECOND.date()
    assert_rows_equal(
        mismatches_df,
        [
            ("v", day, 2, 2, 1, 6, 3),
            ("v", day, 3, 0, 1, 0, 1),
            ("v", None, 1, 1, 1, 9, 8),
        ],
    )


def test_trend_does_not_zero_fill_missing_weeks(run):
    counts = [
        ("06", 4),
        ("06", 4),
        ("12", 2),
        ("13", 10),
        ("27", 2),
        ("32", 1),
        ("7", 1),
        ("28", None),
    ]
    rows = [(f"January {day}, 2025", "v", 1, count) for day, count in counts] + [
        ("February 03, 2025", "v", 1, 3)
    ]
    trend_df = run(
        logs.weekly_exception_trend,
        weekly_count_log=("week_label source_name qc_rule_no record_count", rows),
    )
    assert_rows_equal(
        trend_df.drop("source_name", "qc_rule_no"),
        [
            (date(2025, 1, 6), 6, None, 6.0),
            (date(2025, 1, 13), 10, 4, 8.0),
            (date(2025, 1, 27), 2, None, 6.0),
            (date(2025, 2, 3), 3, 1, 5.0),
        ],
    )


def test_case_age_counts_whole_days_since_latest_past_update(run):
    status_updates = [
        (1, "a", " open", "2/21/2025 3:30:01 PM"),
        (2, "a", "FUTURE", "2/28/2025 3:30:01 PM"),
        (3, "b", "LOSES", "2/21/2025 3:30:00 PM"),
        (4, "b", "Open", "2/21/2025 3:30:00 PM"),
        (5, "c", "OPEN", "2/28/2025 3:30:00 PM"),
        (6, "d", None, "2/29/2024 3:30:00 PM"),
    ]
    rows = [(update_id, "v", *rest, FIRST) for update_id, *rest in status_updates]
    assert_rows_equal(
        run(updates.case_age_buckets, case_updates=(UPDATE_COLUMNS, rows)),
        [
            ("v", "OPEN", "0-6", 2, 6),
            ("v", "OPEN", "7-29", 1, 7),
            ("v", None, "365+", 1, 365),
        ],
    )


def test_delivery_lag_is_grouped_by_received_date_in_india_time(run):
    received_at = datetime(2025, 1, 6, 18, 30, 0, 900_000)
    times = [
        "1/6/2025 10:30:00 AM",
        "1/6/2025 10:29:55 AM",
        "1/5/2025 10:30:00 AM",
        "1/5/2025 10:29:59 AM",
    ]
    rows = [
        (n, None, "c", "S", time, received_at)
        for n, time in enumerate([*times, "1/6/2025 10:30:01 AM", "soon"])
    ]
    rows += [rows[0], (9, "v", "c", "S", times[0], datetime(2025, 1, 6, 18, 29, 59))]
    assert_rows_equal(
        run(updates.delivery_lag_by_day, case_updates=(UPDATE_COLUMNS, rows)),
        [
            (None, date(2025, 1, 7), 5, 1, 1, 43202.5),
            ("v", date(2025, 1, 6), 1, 1, 0, None),
        ],
    )


def test_newly_flagged_case_reports_last_received_status(run):
    flagged_rows = [
        ("v", "old", 1, FIRST),
        ("v", "old", 2, SECOND),
        ("v", "quiet", None, SECOND),
        ("v", None, 1, SECOND),
    ]
    flagged_rows += [("v", "new", rule, SECOND) for rule in (9, 3, 9)]
    update_rows = [
        (1, "v", "new", "typed later", "2/28/2025 9:00:00 AM", FIRST),
        (2, "v", "new", " received later", "1/27/2025 1:25:00 PM", SECOND),
        (3, "v", "new", "untimed", "soon", THIRD),
    ]
    history = ("vendor_id case_id qc_rule_no process_datetime", flagged_rows)
    assert_rows_equal(
        run(
            updates.newly_flagged_case_age,
            flagged_history=history,
            case_updates=(UPDATE_COLUMNS, update_rows),
        ),
        [
            (
                "v",
                "new",
                [3, 9],
                " received later",
                "0 years, 1 months, 1 days, 2 hours, 5 minutes ago",
            ),
            ("v", "quiet", [], None, None),
        ],
    )


def test_request_gets_first_matching_outcome(run):
    paths = {
        "prod": {
            "csv_file_path": "{batch_id}/a_{batch_id}",
            "qc_outbound_path": "out/{batch_id}",
        }
    }
    details = {
        "sheet_1": {"A": "x"},
        "sheet_2": "y",
        "a_qc_table": "t",
        "a_qc_details": paths,
        "b_qc_table": "t",
    }
    settings = [("conf.json", json.dumps({"conf_json": {"qc_details": details}}))]
    requests = [
        ("A", "prod", "$1"),
        ("a", "prod", "1"),
        ("B", None, None),
        ("A", "PROD", None),
        ("A", "prod", None),
    ]
    rows = [
        (request_id, *request, datetime(2025, 1, 5 + bool(request_id)))
        for request_id, request in enumerate(requests)
    ]
    plan_df = run(
        reports.report_request_plan,
        report_settings=("file_name content", settings),
        report_requests=("request_id source_name env batch_id requested_at", rows),
    )
    rejections = enumerate(
        ["unknown_vendor", "no_section_name", "unknown_env", "no_batch"], start=1
    )
    expected = [
        (*rejection, None, None, "January 06, 2025", "01 2025")
        for rejection in rejections
    ]
    assert_rows_equal(
        plan_df,
        [
            (0, "ok", "$1/a_$1", "out/{batch_id}", "January 05, 2025", "00 2025"),
            *expected,
        ],
    )


def test_redelivery_ignores_quoting_and_line_endings(run):
    rows = [
        ("inbox/a.csv", "h\n1,2,3,4,5,\n1,2,3,4,5,\nonce,2,3,4,5,\n", SECOND),
        ("inbox/c.csv", 'h\r\n"1",2,3,4,5,""\r\n', FIRST),
        ("inbox/b.csv", "once,2,3,4,5,\n1,2,3,4,5,", FIRST),
        ("inbox/old/d.csv", "h\nonce,2,3,4,5,\n", FIRST),
    ]
    assert_rows_equal(
        run(
            files.csv_redelivered_records,
            csv_files=("file_path content modified_at", rows),
        ),
        [("1", "2", "3", "4", "5", "", 4, 3, "inbox/b.csv")],
    )


def test_backfill_finds_newly_flagged_cases_per_run(run):
    flagged_cases = [
        ("back", FIRST),
        (None, FIRST),
        ("stays", SECOND),
        ("stays", THIRD),
        ("back", THIRD),
        ("back", THIRD),
    ]
    rows = [("v", *flag) for flag in [*flagged_cases, ("untimed", None)]]
    backfill_df = run(
        flags.newly_flagged_backfill,
        flagged_history=("vendor_id case_id process_datetime", rows),
    )
    assert_rows_equal(
        backfill_df.select("process_datetime", "case_id", "last_flagged_before"),
        [
            (FIRST, None, None),
            (SECOND, "stays", None),
            (THIRD, "back", FIRST),
            (THIRD, "back", FIRST),
        ],
    )


def test_status_conflicts_break_ties_by_update_id_and_map_columns_by_header(run):
    nine_am = "1/6/2025 9:00:00 AM"
    ten_am = "1/6/2025 10:00:00 AM"
    feed = [
        ("tie", "Z", nine_am),
        ("tie", "A", nine_am),
        ("agreed", "OLD", nine_am),
        ("agreed", " open", ten_am),
    ]
    feed += [
        (case, "OPEN", nine_am)
        for case in ("reordered", "wider", "renamed", "", "alone")
    ]
    csv_contents = [
        f"vendor_id,case_id,case_status,status_time\nv,tie,Z,{nine_am}\nv,agreed,OPEN,{ten_am}\nv,,HELD,{ten_am}\n",
        f"status_time,note,case_status,site_code,case_id,vendor_id\n{ten_am},,held,1,reordered,v\n",
        f"x,VENDOR_ID,case_id,site_code,case_status,status_time,note\n,v,wider,1,HELD,{ten_am},\n,v,alone,1, ,{ten_am},\n",
        f"a,b,c,d,e,f\nv,renamed,1,HELD,{ten_am},\nv,alone,1,HELD,soon,\n",
    ]
    conflicts_df = run(
        files.status_source_conflicts,
        case_updates=(
            UPDATE_COLUMNS,
            [(update_id, "v", *row, FIRST) for update_id, row in enumerate(feed)],
        ),
        csv_files=(
            "file_path content",
            [(f"inbox/{index}.csv", text) for index, text in enumerate(csv_contents)],
        ),
        xml_files=("doc_id file_path content", [(1, "broken.xml", b"<")]),
    )
    held_rows = [
        (case, "OPEN", "HELD", None, "csv", datetime(2025, 1, 6, 18))
        for case in ("reordered", "wider", "renamed")
    ]
    assert_rows_equal(
        conflicts_df.drop("vendor_id"),
        [("tie", "A", "Z", None, "feed", datetime(2025, 1, 6, 17)), *held_rows],
    )
