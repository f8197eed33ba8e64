"""Test the curriculum against its schedules and a reference that redistributes capped sources' excess budget."""

from collections import Counter

import numpy as np
import pytest

from flagwright.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    build_training_order,
)
from flagwright.llm.queries import SCHEDULES, source_mix
from flagwright.sources.tables import local_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, split_on_whitespace
from tests.support import assert_rows_equal, configured, get_final_plan, records

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def make_schedule_table(spark, schedules):
    return local_table(spark, schedules, "source string, schedule array<double>")


def test_each_source_meets_its_target_word_count(spark, tmp_path):
    rows = [(row.text, row.source) for row in records("sf0.01", "documents")]
    rows += [
        (text, source)
        for text in EDGE_CASE_TEXTS
        for source in (None, "", "Z", "～", "🙂")
    ]
    rows += [(None, "nothing"), (generate_text(1, 250_000), "long")]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    local_table(spark, rows_with_ids, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sizes, sampled_words = Counter(), Counter()
    for text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    targets = reference_targets(sizes)
    mix = source_mix(spark, str(tmp_path)).collect()

    assert sorted(row.doc_id for row in mix) == list(range(len(rows)))
    for row in mix:
        text, source = rows[row.doc_id]
        assert (row.size, row.source_size) == (
            len(split_on_whitespace(text)),
            sizes[source],
        )
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert source_mix(spark, str(tmp_path)).collect() == mix


def test_training_order_follows_schedules(spark):
    schedules = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 1.0, 2.0],
        "even": [1.0, 1.0, 1.0],
    }
    docs = local_table(
        spark,
        [(n, generate_text(n, 10), list(schedules)[n % 3]) for n in range(1500)],
        DOCUMENT_SCHEMA,
    )
    training_order = build_training_order(
        plan_curriculum(docs, make_schedule_table(spark, schedules.items()))
    )
    mix = training_order.collect()
    assert "rangepartitioning(position" in get_final_plan(training_order)
    assert (
        np.abs(
            np.array([row.position for row in mix])
            - np.cumsum([row.words for row in mix])
        ).max()
        <= 30
    )

    progress = np.linspace(0, 1, 20_001)
    target_curves = {
        source: np.interp(progress, [0, 0.5, 1], knots).cumsum()
        for source, knots in schedules.items()
    }
    target_curves = {
        source: 7500 * curve / curve[-1] for source, curve in target_curves.items()
    }
    for source, curve in target_curves.items():
        actual_words = np.cumsum([row.words * (row.source == source) for row in mix])
        expected_words = np.interp(
            [row.position for row in mix], sum(target_curves.values()), curve
        )
        assert np.abs(actual_words - expected_words).max() <= 10
        epochs = [row.epoch for row in mix if row.source == source]
        assert epochs == [0] * 500 + [1] * 250


def test_duplicate_rows_and_null_ids_are_separate_documents(spark):
    docs = local_table(
        spark, [(1, "a b", "s")] * 2 + [(None, "a b", "s")] * 2, DOCUMENT_SCHEMA
    )
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    assert sorted(row.taken for row in plan.collect()) == [2, 2, 4, 4]
    assert [
        row.position for row in build_training_order(plan).collect()
    ] == pytest.approx([1, 3, 5, 7, 9, 11])


def test_zero_weight_source_is_not_sampled_even_if_budget_is_unmet(spark):
    docs = local_table(
        spark,
        [(1, "a b", "on"), (2, "c d", "off"), (3, "e f", "unlisted")],
        DOCUMENT_SCHEMA,
    )
    plan = plan_curriculum(
        docs, make_schedule_table(spark, [("on", [1.0, 1.0]), ("off", [0.0, 0.0])])
    )
    assert_rows_equal(
        plan.select("doc_id", "target", "taken"),
        [(1, 4.0, 4), (2, 0.0, 0), (3, 0.0, 0)],
    )


@pytest.mark.parametrize(
    "schedules",
    [
        [("a", [1.0])],
        [("a", [1.0, -1.0])],
        [("a", [1.0, 1.0]), ("b", [1.0, 1.0, 1.0])],
        [("a", [1.0, 1.0])] * 2,
    ],
)
def test_rejects_invalid_schedules(spark, schedules):
    docs = local_table(spark, [(1, "x", "a"), (2, "y", "b")], DOCUMENT_SCHEMA)
    with pytest.raises(ValueError, match="one schedule"):
        plan_curriculum(docs, make_schedule_table(spark, schedules))
