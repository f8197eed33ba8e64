"""Tests for streaming jobs: late and duplicate rows, restarts, and replayed batches."""

import os
from datetime import date, datetime, timedelta

import pytest

from flagwright.operators.outlines import page_summary
from flagwright.sources.csv_folder import CsvFolder
from flagwright.sources.stored import COMPACTION_THRESHOLD
from flagwright.sources.tables import read_stream
from flagwright.streaming import files, flags, results, updates
from tests.support import assert_rows_equal, configured, make_table, write_tree

NOON = datetime(2025, 1, 8, 12)


def delete_last_batch_commit(output_dir):
    """Simulate a crash after the last batch was written but before Spark committed it to the checkpoint."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends input rows, restarts a job, and returns it once all input is processed.

    Each restart first replays the previous batch to simulate crash recovery.
    """

    def run_job(job_factory, **inputs):
        for name, (columns, rows) in inputs.items():
            make_table(spark, name, columns, rows).coalesce(1).write.mode(
                "append"
            ).parquet(str(tmp_path / name))
        delete_last_batch_commit(tmp_path / "out")
        job = job_factory(
            *(read_stream(spark, str(tmp_path / name), name) for name in inputs),
            str(tmp_path / "out"),
        )
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            job.catch_up()
        return job

    return run_job


def test_rule_counts_include_duplicates(feed):
    columns = "vendor_id qc_rule_no qc_rule checked_at"
    row = ("v", 1, None, NOON)
    feed(
        results.rule_counts,
        qc_results=(columns, [row, ("v", 0, "ok", NOON), ("v", 2, "x", None)]),
    )
    job = feed(
        results.rule_counts,
        qc_results=(columns, [row, ("v", 1, None, NOON - timedelta(days=400))]),
    )
    assert_rows_equal(job.read(), [("v", 1, None, 3, NOON), ("v", 2, "x", 1, None)])


def test_running_job_picks_up_new_files(spark, tmp_path):
    def append_input():
        make_table(spark, "qc_results", "vendor_id qc_rule_no", [("v", 1)]).write.mode(
            "append"
        ).parquet(input_dir)

    input_dir = str(tmp_path / "in")
    append_input()
    job = results.rule_counts(
        read_stream(spark, input_dir, "qc_results"), str(tmp_path / "out")
    )
    (query,) = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        append_input()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read(), [("v", 1, None, 2, None)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_row_updates_its_weekly_count(feed):
    columns = "vendor_id qc_rule_no checked_at"
    sunday = datetime(2020, 1, 5, 23, 59, 59)
    feed(
        results.weekly_counts,
        qc_results=(columns, [("v", 1, sunday), ("v", 1, NOON), ("v", 1, None)]),
    )
    job = feed(results.weekly_counts, qc_results=(columns, [("v", 1, sunday)]))
    assert_rows_equal(
        job.read(),
        [
            (date(2019, 12, 30), "v", 1, "December 30, 2019", 2),
            (date(2025, 1, 6), "v", 1, "January 06, 2025", 1),
        ],
    )


def test_exception_feed_deduplicates_across_batches(feed):
    for cases in (["a", "a", None], [None, "b"], ["a", "b", "A"]):
        job = feed(
            results.exception_feed,
            qc_results=("vendor_id qc_rule_no case_id", [("v", 1, c) for c in cases]),
        )
    assert_rows_equal(job.read().select("case_id"), [("a",), (None,), ("b",), ("A",)])


def test_new_flags_are_retracted_by_late_rows_and_newer_runs(feed):
    first, second, third = (NOON + timedelta(weeks=n) for n in range(3))
    steps = [
        ([("a", second), (None, second)], [(None, second, 1)]),
        (
            [("z", first), ("a", second), ("b", second)],
            [(None, second, 1), ("a", second, 2), ("b", second, 1)],
        ),
        ([("a", first), ("c", None)], [(None, second, 1), ("b", second, 1)]),
        ([("z", third), ("b", third), ("y", first)], [("z", third, 1)]),
    ]
    for batch, expected in steps:
        rows = [("v", *row) for row in batch]
        job = feed(
            flags.newly_flagged,
            flagged_history=("vendor_id case_id process_datetime", rows),
        )
        assert_rows_equal(job.read().drop("vendor_id"), expected)


def test_small_batches_write_only_changes_and_are_compacted(spark, tmp_path):
    def merge_batch(label, rows):
        batch_df = make_table(
            spark, "flagged_history", "vendor_id case_id process_datetime", rows
        )
        with configured(
            spark,
            {
                "spark.sql.shuffle.partitions": "1",
                "spark.sql.adaptive.enabled": "false",
            },
        ):
            cases.merge(batch_df, label)

    cases = flags.NewCaseList(spark, str(tmp_path))
    week_later = NOON + timedelta(weeks=1)
    merge_batch(
        "start",
        [
            (vendor, case, run)
            for vendor in "vw"
            for case, run in (("old", NOON), ("new", week_later))
        ],
    )
    for batch_id in range(50):
        merge_batch(f"batch-{batch_id}", [("v", str(batch_id), week_later)])
        last_commit = cases.commits()[-1]
        assert len(cases.commits()) <= 2 * COMPACTION_THRESHOLD
        if not last_commit.level:
            assert_rows_equal(
                cases.read_commits([last_commit]).select("vendor_id", "case_id"),
                [("v", str(batch_id))],
            )
    assert_rows_equal(cases.read().groupBy("vendor_id").count(), [("v", 51), ("w", 1)])


def test_stale_update_does_not_overwrite_status(feed):
    columns = "update_id vendor_id case_id case_status status_time_text"
    ten_am = "1/6/2025 10:00:00 AM"
    feed(
        updates.case_statuses,
        case_updates=(
            columns,
            [(5, "v", "a", "OPEN", ten_am), (1, "v", None, "X", ten_am)],
        ),
    )
    next_batch = [
        (6, "v", "a", None, ten_am),
        (7, "v", "a", "OLD", "1/6/2025 9:00:00 AM"),
        (8, "v", "a", "X", "soon"),
    ]
    job = feed(updates.case_statuses, case_updates=(columns, next_batch))
    assert_rows_equal(
        job.read(),
        [("v", "a", 6, None, datetime(2025, 1, 6, 18), datetime(2025, 1, 6, 23, 30))],
    )
    assert_rows_equal(
        job.quarantine.read().select("update_id", "reason"),
        [(1, "no_case"), (8, "bad_format")],
    )


def test_windows_align_to_india_time_zone(feed):
    columns = "update_id status_time_text received_at"
    midnight = datetime(2025, 1, 9, 18, 30)
    before = (1, None, midnight - timedelta(microseconds=1))
    feed(updates.time_reject_monitor, case_updates=(columns, [before, before]))
    job = feed(
        updates.time_reject_monitor,
        case_updates=(columns, [before, (2, "1/6/2025 9:00:00 AM", midnight)]),
    )
    shared_windows = [(None, date(2025, 1, day), 2, 1) for day in range(4, 10)]
    assert_rows_equal(
        job.read(),
        [
            (None, date(2025, 1, 3), 1, 1),
            *shared_windows,
            (None, date(2025, 1, 10), 1, 0),
        ],
    )


def test_follow_up_join_handles_late_rows_on_either_side(feed):
    def at_hour(hours):
        return NOON + timedelta(hours=hours)

    def run_batch(checks, arrivals):
        job = feed(
            updates.failure_follow_ups,
            qc_results=(
                "vendor_id case_id qc_rule_no record_id checked_at",
                [("v", "a", 1, n, at_hour(h)) for n, h in checks],
            ),
            case_updates=(
                "vendor_id case_id update_id received_at",
                [("v", "a", n, at_hour(h)) for n, h in arrivals],
            ),
        )
        return job.read().select("record_id", "update_id")

    assert_rows_equal(run_batch([(1, 0), (1, 0)], [(10, 0), (11, 72.001)]), [(1, None)])
    assert_rows_equal(run_batch([], [(12, 72)]), [(1, 12)])
    assert_rows_equal(
        run_batch([(2, -72), (3, 72)], [(14, 5), (13, 5)]), [(1, 13), (2, 10), (3, 11)]
    )
    assert_rows_equal(run_batch([], [(15, -80)]), [(1, 13), (2, 10), (3, 11)])


def test_each_document_is_outlined_exactly_once(feed):
    columns = "doc_id file_path content"
    feed(
        files.xml_outlines, xml_files=(columns, [(1, "a", b"<a>x</a>"), (2, "b", None)])
    )
    job = feed(
        files.xml_outlines, xml_files=(columns, [(3, "c", b"<"), (4, "d", b"<d/>")])
    )
    assert_rows_equal(
        page_summary(job.read()),
        [(1, 1, 0, "<a>", 3, 1, 714), (4, 1, 0, "<d>", 2, 0, 728)],
    )
    assert_rows_equal(
        job.quarantine.read().select("doc_id", "outcome"),
        [(2, "missing"), (3, "malformed")],
    )


@pytest.mark.parametrize("chunk_bytes", [8, 1000])
def test_files_are_ingested_exactly_once_regardless_of_mtime_or_name(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    def make_job():
        return files.csv_consolidation(
            CsvFolder(spark, str(inbox), chunk_bytes),
            f"{tmp_path}/out",
            ["left", "right"],
        )

    inbox = tmp_path / "inbox"
    names = ["a (2).csv", "_b.csv", ".c.csv", "drop 10:30.csv"]
    write_tree(
        inbox,
        {"a.csv": "h,h\n1,\nragged\n", "latin.csv": "h,h\n1,größe\n".encode("latin-1")},
    )
    failing_job = make_job()
    monkeypatch.setattr(failing_job.quarantine, "append", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        failing_job.catch_up()

    write_tree(
        inbox,
        dict.fromkeys(names, "h,h\n1,\n") | {"old/b.csv": "h\n2,2", "c.tmp": "h\n3,3"},
    )
    os.utime(inbox / "a (2).csv", (0, 0))
    for job in (make_job(), make_job()):
        assert_rows_equal(
            job.catch_up(), [(f"inbox/{name}", "1", "") for name in ["a.csv", *names]]
        )
    rejected = [
        ("inbox/a.csv", 1, ["ragged"], "ragged"),
        ("inbox/latin.csv", None, None, "not_utf8"),
    ]
    assert_rows_equal(job.quarantine.read(), rejected)
    write_tree(inbox, {"_last.csv": "h\n2,\n"})
    assert job.catch_up().count() == 6
