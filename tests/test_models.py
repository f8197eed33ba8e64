"""Tests for model accuracy on holdout data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flagwright.models import clearing, forecast, notes, queues, risk
from flagwright.queries import logs, predictions
from flagwright.sources.tables import local_table, read_table
from tests.support import assert_rows_equal, data_dir, records, make_table

SCALE_FACTOR = "sf0.01"


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_flag_persistence_is_accurate_without_holdout_leakage(spark):
    key = ["vendor_id", "case_id"]
    scored = (
        predictions.flag_persistence_model(spark, data_dir(SCALE_FACTOR))
        .toPandas()
        .set_index(key)
        .sort_index()
    )
    assert scored.index.is_unique
    assert roc_auc(scored.probability, scored.still_flagged) >= 0.75
    assert scored.probability.mean() == pytest.approx(
        scored.still_flagged.mean(), abs=0.05
    )

    is_latest = F.col("process_datetime") == F.max("process_datetime").over(
        Window.partitionBy("vendor_id")
    )
    history = read_table(spark, data_dir(SCALE_FACTOR), "flagged_history")
    altered = history.withColumn(
        "case_id", F.when(is_latest, "someone else").otherwise(F.col("case_id"))
    )
    rescored = (
        risk.predict_flag_persistence(altered).toPandas().set_index(key).sort_index()
    )
    assert not rescored.still_flagged.any()
    assert rescored.probability.to_dict() == pytest.approx(
        scored.probability.to_dict(), abs=1e-9
    )


def test_prediction_matches_backtest_with_one_more_run(spark):
    history = read_table(spark, data_dir(SCALE_FACTOR), "flagged_history")
    latest = F.max("process_datetime").over(Window.partitionBy("vendor_id"))
    truncated_history = history.withColumn("latest", latest).where(
        "process_datetime < latest"
    )
    predicted = risk.predict_flag_persistence(
        truncated_history, hidden_runs=0
    ).collect()
    backtest = risk.predict_flag_persistence(history).collect()
    assert {row.still_flagged for row in predicted} == {None}
    assert {row[:2]: row[2] for row in predicted} == pytest.approx(
        {row[:2]: row[2] for row in backtest}, abs=1e-9
    )


def test_record_failure_is_accurate_without_label_leakage(spark):
    scored = (
        predictions.record_failure_model(spark, data_dir(SCALE_FACTOR))
        .toPandas()
        .set_index("record_id")
    )
    assert scored.index.is_unique
    assert roc_auc(scored.probability, scored.failed) >= 0.74
    assert scored.probability.mean() == pytest.approx(scored.failed.mean(), abs=0.03)

    results = read_table(spark, data_dir(SCALE_FACTOR), "qc_results")
    holdout = results.where(F.col("batch_id") >= predictions.FIRST_SCORED_BATCH)
    passed = holdout.withColumns(
        {
            "qc_rule_no": F.col("qc_rule_no") * 0,
            "qc_rule": F.lit(""),
            "reviewer_note": F.lit(""),
        }
    )
    altered = results.exceptAll(holdout).union(passed).union(passed)
    rescored = (
        risk.predict_record_failure(altered, predictions.FIRST_SCORED_BATCH)
        .toPandas()
        .set_index("record_id")
    )
    assert rescored.probability.to_dict() == pytest.approx(
        scored.probability.to_dict(), abs=1e-9
    )


@pytest.mark.parametrize("earlier_rules", [[], [0, 0], [0, 1, 1]])
def test_records_are_scored_with_minimal_training_data(spark, earlier_rules):
    rows = [(n, "v", "1", rule) for n, rule in enumerate(earlier_rules)]
    rows += [(9, "unseen", "2", 0), (9, "unseen", "1", 5)]
    (row,) = risk.predict_record_failure(
        make_table(
            spark, "qc_results", "record_id vendor_id batch_id qc_rule_no", rows
        ),
        "2",
    ).collect()
    assert (row.record_id, row.failed) == (9, True) and 0 < row.probability < 1


def test_note_classifier_predicts_rules_accurately(spark):
    scored = predictions.note_rule_classifier(spark, data_dir(SCALE_FACTOR)).toPandas()
    labeled = scored.dropna(subset="qc_rule_no")
    assert len(labeled) < len(scored) and scored.suggested_rule_no.notna().all()
    assert (labeled.qc_rule_no == labeled.suggested_rule_no).mean() >= 0.65


def test_suggestions_are_case_insensitive_and_use_full_note(spark):
    training_rows = [
        ("1", 7, "consent expired"),
        ("1", 7, "consent unsigned"),
        ("1", 40, "prescriber unknown"),
        ("1", 40, "prescriber moved"),
    ]
    expected = {"CONSENT": 7, "Prescriber?": 40, "filler " * 20_000 + "prescriber": 40}
    rows = training_rows + [("1", None, note) for note in [*expected, "  "]]
    actual = notes.suggest_rules(
        make_table(spark, "qc_results", "batch_id qc_rule_no reviewer_note", rows), "2"
    )
    assert_rows_equal(
        actual.select("reviewer_note", "suggested_rule_no"), expected.items()
    )


def test_forecast_beats_last_value_baseline(spark):
    key = ["source_name", "qc_rule_no"]
    series = (
        logs.weekly_exception_trend(spark, data_dir(SCALE_FACTOR))
        .toPandas()
        .sort_values("week_start")
    )
    history = (
        series[series.week_start < predictions.FIRST_FORECAST_WEEK]
        .groupby(key)
        .exceptions
    )
    result = (
        predictions.weekly_count_forecast(spark, data_dir(SCALE_FACTOR))
        .toPandas()
        .join(history.last(), on=key)
    )
    assert (
        len(result) == 8 * (history.size() >= 8).sum() and (result.forecast >= 0).all()
    )
    assert (result.forecast - result.actual).abs().sum() <= 0.8 * (
        result.exceptions - result.actual
    ).abs().sum()


def test_forecast_ignores_outliers_gaps_and_future_data(spark):
    start = date(2025, 1, 6)
    values = {-2 * n: 100 for n in range(2, 12)} | {-1: 5000, 1: 7}
    rows = [
        ("v", 1, start + timedelta(weeks=week), value) for week, value in values.items()
    ]
    rows += [("short", 1, start - timedelta(weeks=week), 5) for week in range(1, 8)]
    series = local_table(
        spark,
        rows,
        "source_name string, qc_rule_no int, week_start date, exceptions bigint",
    )
    result = (
        forecast.forecast_weeks(series, start, weeks=2)
        .orderBy("week_start")
        .select("forecast", "actual")
        .collect()
    )
    assert result == [
        (pytest.approx(100, rel=0.02), None),
        (pytest.approx(100, rel=0.02), 7),
    ]


def test_expected_runs_match_iterative_solution(spark):
    runs = defaultdict(lambda: defaultdict(dict))
    for row in records(SCALE_FACTOR, "flagged_history"):
        if row.vendor_id is not None and row.process_datetime is not None:
            states = runs[row.vendor_id][row.process_datetime]
            if row.case_id is not None and row.qc_rule_no:
                states[row.case_id] = min(
                    row.qc_rule_no, states.get(row.case_id, row.qc_rule_no)
                )
    actual = {
        row[:2]: row[2:]
        for row in predictions.expected_runs_to_clear(
            spark, data_dir(SCALE_FACTOR)
        ).collect()
    }

    expected = {}
    for vendor_id, vendor_runs in runs.items():
        counts = defaultdict(Counter)
        for (_, before), (_, after) in pairwise(sorted(vendor_runs.items())):
            for case, state in before.items():
                counts[state][after.get(case)] += 1
        states = list(
            {state for outgoing in counts.values() for state in outgoing if state}
            | set(counts)
        )
        matrix = np.array(
            [
                [counts[a][b] / counts[a].total() if a in counts else 0 for b in states]
                for a in states
            ]
        )
        total = np.ones(len(states))
        for _ in range(30 if states else 0):
            total = total + matrix @ total
            matrix = matrix @ matrix
        # A nonzero probability of still being flagged after 2**30 runs means the sum diverges.
        for state, value, still_flagged in zip(states, total, matrix):
            if state in counts:
                outgoing, mean_runs = counts[state], (
                    None if still_flagged.any() else pytest.approx(value)
                )
                expected[vendor_id, state] = (
                    outgoing.total(),
                    pytest.approx(outgoing[None] / outgoing.total()),
                    mean_runs,
                )
    assert actual == expected


def test_expected_runs_are_null_when_chain_may_never_clear(spark):
    paths = {"a": [1, 2, 2], "b": [1, None, None], "c": [None, 3, 4], "d": [None, 3, 0]}
    rows = [
        ("v", case, rule, datetime(2025, 1, day))
        for case, path in paths.items()
        for day, rule in enumerate(path, 1)
    ]
    history = make_table(
        spark, "flagged_history", "vendor_id case_id qc_rule_no process_datetime", rows
    )
    assert_rows_equal(
        clearing.estimate_runs_to_clear(history),
        [("v", 1, 2, 0.5, None), ("v", 2, 1, 0.0, None), ("v", 3, 2, 0.5, 1.5)],
    )


def test_clusters_are_compact_and_converged(spark):
    key = ["vendor_id", "case_id"]
    failed = pd.DataFrame(
        vars(row)
        for row in records(SCALE_FACTOR, "qc_results")
        if row.qc_rule_no and row.case_id is not None
    )
    counts = (
        failed.groupby([*key, "qc_rule_no"]).record_id.nunique().unstack(fill_value=0)
    )
    actual = (
        predictions.case_failure_clusters(spark, data_dir(SCALE_FACTOR))
        .toPandas()
        .set_index(key)
        .loc[counts.index]
    )
    assert actual.failures.equals(counts.sum(axis=1).rename("failures"))

    profiles = counts.div(actual.failures, axis=0)
    centroids = profiles.groupby(actual.cluster_no).mean()
    assert list(centroids.index) == list(range(6))
    distances = ((profiles.to_numpy()[:, None, :] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(actual)), actual.cluster_no]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("profiles", [1, 3, 6, 7])
def test_no_empty_clusters_with_few_distinct_profiles(spark, profiles):
    rows = [
        ("v", f"{rule}-{i}", i, rule)
        for rule in range(1, profiles + 1)
        for i in range(rule**3)
    ]
    actual = queues.cluster_failures(
        make_table(spark, "qc_results", "vendor_id case_id record_id qc_rule_no", rows)
    ).collect()
    assert {row.cluster_no for row in actual} == set(range(min(profiles, 6)))
    assert len({(row.case_id[0], row.cluster_no) for row in actual}) == profiles
