"""Tests for order-dependent operators against pure Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flagwright.operators import components
from flagwright.operators.ordered import exact_median, with_preceding
from flagwright.skew import HotKeys, repartition_for_write, salted_join
from flagwright.sources.tables import local_table
from tests.support import assert_rows_equal, configured


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("sample_share", [0.0, 1.0])
def test_preceding_value_with_and_without_splitting_hot_keys(
    spark, descending, sample_share
):
    rng = random.Random(1)
    # The hot key has mostly null values and many tied times, so values must forward-fill across several ranges.
    rows = [
        ("hot", rng.randrange(3), n, n if rng.random() < 0.004 else None)
        for n in range(900)
    ]
    rows += [
        (
            rng.choice([None, *"abcdefghijkl"]),
            rng.randrange(50),
            n,
            rng.choice([n, None]),
        )
        for n in range(400)
    ]
    expected, last_by_key = [], {}
    for row in sorted(rows, key=lambda row: row[1:3], reverse=descending):
        expected.append((*row, last_by_key.get(row[0])))
        if row[3] is not None:
            last_by_key[row[0]] = row[3]

    with_duplicates = local_table(
        spark, rows + rows[::7], "key string, at int, id int, value int"
    )
    hot_keys = HotKeys.find(with_duplicates, ["key"], sample_share)
    assert len(hot_keys.shares) == sample_share
    actual = with_preceding(
        with_duplicates, hot_keys, ["at", "id"], F.col("value"), descending
    )
    assert_rows_equal(actual, expected)


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(40_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("at"), "id"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_preceding(
            df, HotKeys.find(df, ["key"]), ["at", "id"], F.col("id")
        )
        rows = actual.select(F.spark_partition_id(), "id", "preceding").collect()
    assert max(
        Counter(partition_id for partition_id, _, _ in rows).values()
    ) <= 0.3 * len(rows)
    assert all(
        preceding == (row_id - 1 if row_id else None) for _, row_id, preceding in rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["found"] * 300 + ["lost"] * 300 + [None] * 300 + [*"abcdef"]
    df = local_table(
        spark, [(key, n % 3) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup = local_table(
        spark,
        [("found", 1), ("found", 2), ("a", 3), (None, 4)],
        "key string, value int",
    )
    hot_keys = HotKeys.find(df, ["key"], sample_share=1.0)
    assert len(hot_keys.shares) == 3
    assert_rows_equal(
        salted_join(df, lookup, hot_keys, how), df.join(lookup, "key", how)
    )


def test_only_skewed_partition_is_written_by_multiple_tasks(spark):
    partition_col = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50).alias("folder")
    )
    repartitioned = repartition_for_write(
        spark.range(60_000).select(partition_col, "id"), ["folder"]
    )
    task_counts = Counter(
        name
        for name, _ in set(
            repartitioned.select("folder", F.spark_partition_id()).collect()
        )
    )
    assert task_counts.pop(-1) > 4 and set(task_counts.values()) == {1}


def test_exact_median_across_buckets(spark):
    rng = random.Random(2)
    groups = {
        key: [
            rng.choice([0, 1, -5, 2**19 - 1, 2**19, rng.randrange(10**10)])
            for _ in range(rng.randint(1, 12))
        ]
        for key in [None, *map(str, range(200))]
    }
    counts = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    histogram = local_table(spark, counts, "key string, value bigint, n bigint")
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows_equal(exact_median(histogram, ["key"], "value", "n"), expected)


@pytest.mark.parametrize("edges_per_task", [1, 10_000])
def test_connected_components(spark, monkeypatch, edges_per_task):
    rng = random.Random(3)
    names = [f"{rng.choice('aZé𝔸')}{n}" for n in range(400)]
    rng.shuffle(names)
    chain = list(zip(names[:60], names[1:60]))
    star = [(names[60], leaf) for leaf in names[61:200]]
    edges = chain + star + [tuple(rng.choices(names[200:], k=2)) for _ in range(120)]

    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = start
                frontier += neighbours[node]

    # With one edge per batch there is no local contraction, so only the star steps merge components.
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_task)}
    ):
        actual = components.find_connected_components(
            local_table(spark, edges, "one string, other string")
        )
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )
