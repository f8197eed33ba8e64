"""Co-occurrence analysis of failed rules.

Records and cases are first aggregated to their sets of failed rules. Set size is bounded by the rule
catalogue regardless of row count, and identical sets are deduplicated and weighted by frequency.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.operators.exceptions import filter_failed_rows
from flagwright.operators.runs import CASE_KEY
from flagwright.scaling import MAX_BROADCAST_ROWS, collect_bounded
from flagwright.sources.tables import empty_table, local_table
from flagwright.workspace import materialize


def failed_rule_sets(results: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a sorted array of failed `rules` for each record or case with at least one failure."""
    failures = filter_failed_rows(results).dropna(subset=list(key_columns))
    return (
        failures.groupBy(*key_columns)
        .agg(F.sort_array(F.collect_set("qc_rule_no")).alias("rules"))
        .select("rules")
    )


def cooccurrence(results: DataFrame) -> DataFrame:
    """Compute the count, Jaccard index and lift for each pair of rules that fail on the same record."""
    rule_sets = materialize(
        failed_rule_sets(results, ["record_id"]).groupBy("rules").count()
    )
    exploded = rule_sets.withColumn("rule_a", F.explode("rules"))
    rule_counts = exploded.groupBy("rule_a").agg(F.sum("count").alias("a_records"))
    pair_count = F.col("both_records")
    a_count = F.col("a_records")
    b_count = F.col("b_records")
    failing_records = rule_sets.select(F.sum("count")).scalar()
    return (
        exploded.withColumn(
            "rule_b", F.explode(F.filter("rules", lambda rule: rule > F.col("rule_a")))
        )
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("count").alias("both_records"))
        .join(rule_counts, "rule_a")
        .join(rule_counts.toDF("rule_b", "b_records"), "rule_b")
        .select(
            "rule_a",
            "rule_b",
            pair_count,
            a_count,
            b_count,
            (pair_count / (a_count + b_count - pair_count)).alias("jaccard"),
            (
                pair_count.cast("double")
                * failing_records
                / (a_count.cast("double") * b_count)
            ).alias("lift"),
        )
    )


def frequent_sets(
    results: DataFrame, min_support: float = 0.01, min_cases: int = 5
) -> DataFrame:
    """Find frequent rule sets of any size that meet both `min_support` and `min_cases` among failing cases."""
    baskets = materialize(failed_rule_sets(results, CASE_KEY))
    total = baskets.count()
    min_count = max(min_cases, math.ceil(Fraction(str(min_support)) * total), 1)
    if min_count > total:
        return empty_table(
            results.sparkSession, "rules array<int>, cases bigint, support double"
        )
    # FP-growth converts minSupport back to a count; subtract 0.5 to guard against floating-point error.
    model = FPGrowth(itemsCol="rules", minSupport=(min_count - 0.5) / total).fit(
        baskets
    )
    return model.freqItemsets.select(
        F.sort_array("items").alias("rules"),
        F.col("freq").alias("cases"),
        (F.col("freq") / total).alias("support"),
    )


def review_priority(results: DataFrame, shortlist_size: int = 10) -> DataFrame:
    """Rank rules by greedy set cover, at each step selecting the rule that covers the most uncovered cases.

    Each pass over the cases supports several selections. It counts every rule's cases, grouped by which
    shortlisted rules they also fail. That small table gives exact gains while the best rule is on the shortlist.
    """
    selected: dict[int, int] = {}
    rule_sets = materialize(
        failed_rule_sets(results, CASE_KEY).groupBy("rules").count()
    )
    gains = cases_per_rule = _coverage_gains(_count_overlaps(rule_sets, []))
    while gains:
        max_shortlist_size = int(math.log2(MAX_BROADCAST_ROWS / len(gains)))
        shortlist = _rank_rules_by_gain(gains)[
            : max(min(shortlist_size, max_shortlist_size), 1)
        ]
        uncovered = rule_sets.filter(
            ~F.arrays_overlap("rules", F.lit(list(selected)).cast("array<int>"))
        )
        overlaps = _count_overlaps(uncovered, shortlist)
        while gains and (best_rule := _rank_rules_by_gain(gains)[0]) in shortlist:
            selected[best_rule] = gains[best_rule]
            overlaps = [
                (subset, rule, cases)
                for subset, rule, cases in overlaps
                if best_rule not in subset
            ]
            gains = _coverage_gains(overlaps)

    total = sum(selected.values())
    rows = (
        (rank, rule, selected[rule], cases_per_rule[rule], covered / total)
        for rank, (rule, covered) in enumerate(
            zip(selected, accumulate(selected.values())), start=1
        )
    )
    schema = "pick_no int, qc_rule_no int, new_cases bigint, all_cases bigint, reached_share double"
    return local_table(results.sparkSession, rows, schema)


def _count_overlaps(
    rule_sets: DataFrame, shortlist: list[int]
) -> list[tuple[list[int], int, int]]:
    """Count cases per shortlist subset and rule, returning at most `2 ** len(shortlist)` rows per rule."""
    subset = F.array_intersect(F.lit(shortlist).cast("array<int>"), "rules")
    exploded = rule_sets.select(
        subset.alias("held"), F.explode("rules").alias("rule"), "count"
    )
    return collect_bounded(exploded.groupBy("held", "rule").sum("count"), of="rules")


def _coverage_gains(overlaps: list[tuple[list[int], int, int]]) -> Counter[int]:
    gains: Counter[int] = Counter()
    for _, rule, cases in overlaps:
        gains[rule] += cases
    return gains


def _rank_rules_by_gain(gains: Counter[int]) -> list[int]:
    return sorted(gains, key=lambda rule: (-gains[rule], rule))
