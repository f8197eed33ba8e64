"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flagwright.operators import sketches
from flagwright.queries import flags, results, updates
from flagwright.queries.statements import expand_subqueries
from tests.support import assert_rows_equal, data_dir, records, run_sql, make_table

SCALE_FACTOR = "sf0.1"


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.fixture(scope="module")
def failures():
    return [row for row in records(SCALE_FACTOR, "qc_results") if row.qc_rule_no]


@pytest.fixture(scope="module")
def cases_by_run():
    """Map each vendor to its `(run timestamp, row counts per case)` pairs in chronological order."""
    runs_by_vendor = defaultdict(lambda: defaultdict(Counter))
    for row in records(SCALE_FACTOR, "flagged_history"):
        if row.vendor_id is not None and row.process_datetime is not None:
            runs_by_vendor[row.vendor_id][row.process_datetime].update(
                [row.case_id] if row.case_id is not None else []
            )
    return {
        vendor_id: sorted(runs.items()) for vendor_id, runs in runs_by_vendor.items()
    }


def test_estimates_distinct_patients_and_cases_per_rule(spark, failures):
    groups = defaultdict(list)
    for row in failures:
        groups[row.qc_rule_no, row.vendor_id].append(row)
        groups[row.qc_rule_no, None].append(row)
    actual = results.approx_failing_patients(spark, data_dir(SCALE_FACTOR)).collect()
    assert_rows_equal(
        (row[:3] for row in actual), [(*key, len(rows)) for key, rows in groups.items()]
    )
    for estimate in actual:
        rows = groups[estimate[:2]]
        assert estimate.patients == approx_count(
            len({row.patient_id for row in rows} - {None})
        )
        assert estimate.cases == approx_count(
            len(
                {
                    (row.vendor_id, row.case_id)
                    for row in rows
                    if row.case_id is not None
                }
            )
        )


def test_distinct_counts_include_empty_ids_and_exclude_nulls(spark):
    results_df = make_table(
        spark,
        "qc_results",
        "vendor_id qc_rule_no patient_id case_id",
        [("v", 1, "", None), ("w", 1, "", "")],
    )
    assert_rows_equal(
        sketches.estimate_rule_impact(results_df),
        [(1, "v", 1, 1, 0), (1, "w", 1, 1, 1), (1, None, 2, 1, 1)],
    )


def test_heavy_hitter_patients_match_exact_counts(spark, failures):
    counts = Counter(row.patient_id for row in failures if row.patient_id is not None)
    expected = [
        (patient_id, n, counts.total())
        for patient_id, n in counts.items()
        if n >= 0.002 * counts.total()
    ]
    assert expected
    assert_rows_equal(
        results.approx_heavy_patients(spark, data_dir(SCALE_FACTOR)), expected
    )


def test_estimates_rolling_distinct_cases(spark, cases_by_run):
    actual = {
        row[:2]: row[2:]
        for row in flags.approx_rolling_flagged_cases(
            spark, data_dir(SCALE_FACTOR)
        ).collect()
    }
    assert len(actual) == sum(map(len, cases_by_run.values()))
    for vendor_id, runs in cases_by_run.items():
        for end, (run_ts, _) in enumerate(runs, start=1):
            case_history = [cases for _, cases in runs[:end]]
            rolling_count = len(set().union(*case_history[-4:]))
            cumulative_count = len(set().union(*case_history))
            assert actual[vendor_id, run_ts] == (
                min(end, 4),
                approx_count(rolling_count),
                approx_count(cumulative_count),
            )


def test_first_time_flags_have_no_false_positives_and_high_recall(spark, cases_by_run):
    expected = {
        (vendor_id, case_id, latest_run_ts, row_count)
        for vendor_id, (
            *earlier_runs,
            (latest_run_ts, case_counts),
        ) in cases_by_run.items()
        for case_id, row_count in case_counts.items()
        if not any(case_id in seen_cases for _, seen_cases in earlier_runs)
    }
    actual = flags.approx_first_time_flags(spark, data_dir(SCALE_FACTOR)).collect()
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_bloom_filter_error_rate(spark):
    bloom_filter = sketches.build_bloom_filter(spark.range(100_000), 100_000)
    unseen_df = sketches.filter_not_in_bloom(spark.range(200_000), ["id"], bloom_filter)
    min_id, count = unseen_df.select(F.min("id"), F.count("*")).first()
    assert min_id >= 100_000 and count >= 99_600
    assert (
        sketches.filter_not_in_bloom(
            spark.range(5), ["id"], sketches.build_bloom_filter(spark.range(0), 0)
        ).count()
        == 5
    )


def test_age_quantiles_are_within_rank_error_bounds(spark):
    query = """
        SELECT vendor_id, list_sort(list(date_diff('second', instant, now)))
        FROM (SELECT *, TIMESTAMP '2025-02-28 23:30:00' AS now FROM ${timed_updates})
        WHERE instant <= now GROUP BY ALL"""
    ages_by_vendor = dict(run_sql(expand_subqueries(query), data_dir(SCALE_FACTOR))[1])
    actual = updates.approx_age_quantiles(spark, data_dir(SCALE_FACTOR)).collect()
    assert_rows_equal(
        (row[:2] for row in actual),
        [(vendor_id, len(ages)) for vendor_id, ages in ages_by_vendor.items()],
    )
    for vendor_id, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                ages_by_vendor[vendor_id][min_rank - 1]
                <= estimate
                <= ages_by_vendor[vendor_id][max_rank - 1]
            )
