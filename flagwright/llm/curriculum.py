"""Curriculum data mixing with source weights that vary over training.

Each source has a piecewise linear weight schedule, with knots evenly spaced from the start of training to the end.
The schedule's integral determines the source's share of the mix, and its cumulative integral gives the number of words
the source should have supplied at any time. Inverting that function assigns each document a time, and the total
number of words supplied by all sources up to that time is its training position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwright.llm.batches import make_text_udf
from flagwright.llm.frames import unused_column_name
from flagwright.llm.words import count_words
from flagwright.scaling import get_shuffle_partitions
from flagwright.sources.tables import local_table
from flagwright.workspace import materialize


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign a `schedule` to each `source` round-robin, with sources sorted by code point, nulls last."""
    source_order = F.asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(source_order)
    sources = materialize(sources.withColumn("range", F.spark_partition_id()))
    # Safe to collect: the number of sources is unbounded, but this returns at most one row per partition.
    partition_sizes = dict(sorted(sources.groupBy("range").count().collect()))
    offsets = accumulate(partition_sizes.values(), initial=0)
    offsets_df = local_table(
        docs.sparkSession, zip(partition_sizes, offsets), "range int, earlier long"
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("range").orderBy(source_order))
        - 1
    )
    schedule_array = F.lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return sources.join(offsets_df, "range").select(
        "source", schedule_array[rank % len(schedules)].alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document and at which training positions.

    `schedules` has one row per `source`. Each `schedule` is an array of at least two weights, and all must have the
    same length. The budget, `budget_share` times the corpus word count, is allocated to sources in proportion to their
    schedule integrals. Each source is capped at `max_epochs` times its size, and the excess is redistributed to the
    others. Each source is shuffled using `seed` and read epoch by epoch until it reaches its target; only the last
    document read may be truncated.

    Adds `size` (word count, split on ASCII whitespace), the source's `source_size` and `target`, `taken` (words
    sampled, including repeats), and `visits` (the `epoch`, `words` and `position` of each read of the document).

    A null source is treated as a regular source. Null or empty texts and sources without a schedule are not sampled.
    IDs may be null, and duplicate rows are treated as separate, consecutive documents. Empty input produces empty
    output. The result is independent of the input partitioning.
    """
    hash_col, bucket_col, offset_col, plan_col = (
        unused_column_name(docs, base_name)
        for base_name in ("lot", "stretch", "offset", "plan")
    )
    # Bucket each source by the leading bits of the hash so that no single task aggregates an entire source.
    bucket_bits = (16 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    bucketed_docs = docs.withColumns(
        {
            "size": make_text_udf(count_words, "long")("text"),
            hash_col: F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    ).withColumn(
        bucket_col,
        F.struct("source", F.shiftright(hash_col, 64 - bucket_bits)).cast(
            "struct<source:string, number:long>"
        ),
    )

    bucket_sizes = materialize(
        bucketed_docs.groupBy(F.col(bucket_col).alias("stretch")).agg(
            F.sum("size").alias("size")
        )
    )
    sources = _with_targets(
        _compute_source_weights(bucket_sizes, schedules), budget_share, max_epochs
    )
    source_window = Window.partitionBy("stretch.source").orderBy("stretch.number")
    bucket_plans = (
        bucket_sizes.withColumn(
            "before", F.sum("size").over(source_window) - F.col("size")
        )
        .join(sources, F.col("stretch.source").eqNullSafe(F.col("source")))
        .select(
            F.col("stretch").alias(bucket_col),
            F.struct("before", "source_size", "target", "rates").alias(plan_col),
        )
    )

    bucket_window = (
        Window.partitionBy(bucket_col)
        .orderBy(hash_col, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    planned_docs = bucketed_docs.withColumn(
        offset_col, F.sum("size").over(bucket_window) - F.col("size")
    ).join(bucket_plans, bucket_col)
    visits = _document_visits(
        F.col(plan_col),
        F.col(plan_col)["before"] + F.col(offset_col),
        max_epochs,
        _combined_rates(sources),
    )
    return (
        planned_docs.withColumns(
            {
                "source_size": F.col(plan_col)["source_size"],
                "target": F.col(plan_col)["target"],
            }
        )
        .withColumn("visits", visits)
        .withColumn(
            "taken",
            F.aggregate(
                "visits.words",
                F.lit(0).cast("long"),
                lambda total, words: total + words,
            ),
        )
        .drop(hash_col, bucket_col, offset_col, plan_col)
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per visit, with `epoch`, `words` and `position`, globally sorted by position.

    Ties are broken by source and ID. Documents that were not sampled are omitted.
    """
    # With plain `inline`, the optimizer would evaluate the visits a second time to check that the array is non-empty.
    visits = plan.drop("epoch", "words", "position").select(
        "*", F.inline_outer("visits")
    )
    visits = visits.filter(F.col("epoch").isNotNull())
    return visits.orderBy(
        "position", F.asc_nulls_last("source"), F.asc_nulls_last("doc_id")
    )


def _compute_source_weights(bucket_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Validate schedules and return each `source` with `source_size`, `schedule` and `weight` (schedule integral)."""
    source_schedules = schedules.select(
        F.col("source").alias("scheduled"), F.col("schedule").cast("array<double>")
    )
    source_sizes = bucket_sizes.groupBy("stretch.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(
            source_schedules, F.col("source").eqNullSafe(F.col("scheduled")), "left"
        ).drop("scheduled")
    )
    num_knots = F.array_size("schedule")
    has_valid_weights = F.forall(
        "schedule",
        lambda weight: F.coalesce((weight >= 0) & (weight < math.inf), F.lit(False)),
    )
    checks = sources.agg(
        F.bool_and(has_valid_weights & (num_knots > 1)),
        F.min(num_knots) == F.max(num_knots),
        F.count("*") == F.count_distinct(F.struct("source")),
    )
    if False in tuple(checks.first()):
        raise ValueError(
            "Each source needs one schedule of equally many, and at least two, non-negative weights"
        )
    return sources.withColumn(
        "weight",
        F.coalesce(
            _integral(F.col("schedule"), num_knots - 1) / (num_knots - 1), F.lit(0.0)
        ),
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` word count and `rates` (its schedule scaled to words per segment).

    Uses water-filling: raise the words per unit of weight until the excess from capped sources is fully redistributed.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            _deterministic_sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = F.least(capacity.cast("double"), weight * level)
    scale = F.try_divide(target, weight * (F.array_size("schedule") - 1))
    return sources.withColumns(
        {"target": target, "rates": F.transform("schedule", lambda knot: knot * scale)}
    )


def _combined_rates(sources: DataFrame) -> Column:
    """Sum the rates of all sources at each schedule knot and return them as an array literal."""
    knot_totals = (
        sources.select(F.posexplode("rates"))
        .groupBy("pos")
        .agg(_deterministic_sum(F.col("col")))
    )
    return F.lit(
        [rate or 0.0 for _, rate in sorted(knot_totals.collect())] or [0.0, 0.0]
    )


def _document_visits(
    plan: Column, offset: Column, max_epochs: int, combined_rates: Column
) -> Column:
    """Build the visits for a document at word `offset` in its source. Each visit is positioned by its midpoint."""

    def build_visit(epoch: Column) -> Column:
        start_offset = epoch * plan["source_size"] + offset
        num_words = F.least("size", F.round(plan["target"]).cast("long") - start_offset)
        return F.struct(
            epoch.alias("epoch"),
            num_words.alias("words"),
            (start_offset + num_words / 2).alias("due"),
        )

    def with_position(visit: Column) -> Column:
        return visit.withField(
            "position", _mix_position(visit["due"], plan["rates"], combined_rates)
        ).dropFields("due")

    epochs = F.lit(list(range(max_epochs))).cast("array<int>")
    return F.transform(
        F.filter(F.transform(epochs, build_visit), lambda visit: visit["words"] > 0),
        with_position,
    )


def _mix_position(
    source_offset: Column, rates: Column, combined_rates: Column
) -> Column:
    """Return the cumulative word count across all sources at the time one source reaches `source_offset` words."""

    def interpolate_position(segment: Column) -> Column:
        # The rate is linear within a segment, so the cumulative word count is quadratic in time.
        remaining = source_offset - _integral(rates, segment)
        rate = rates[segment]
        slope = rates[segment + 1] - rates[segment]
        sqrt_discriminant = F.sqrt(
            F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0))
        )
        elapsed = F.coalesce(
            F.try_divide(2 * remaining, rate + sqrt_discriminant), F.lit(0.0)
        )
        rate = combined_rates[segment]
        slope = combined_rates[segment + 1] - combined_rates[segment]
        return _integral(combined_rates, segment) + elapsed * (
            rate + slope * elapsed / 2
        )

    def advance_segment(acc: Column, segment: Column) -> Column:
        return F.when(_integral(rates, segment) < source_offset, segment).otherwise(acc)

    return F.aggregate(
        F.sequence(F.lit(0), F.array_size(rates) - 2),
        F.lit(0),
        advance_segment,
        interpolate_position,
    )


def _integral(knots: Column, num_segments: Column) -> Column:
    """Integrate a piecewise linear function with unit-spaced knots over its first `num_segments` segments."""
    return F.aggregate(
        F.slice(knots, 1, num_segments),
        (knots[num_segments] - knots[0]) / 2,
        lambda area, knot: area + knot,
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum doubles as decimals so that the result is independent of row order."""
    return F.sum(values.cast("decimal(36,18)")).cast("double")
