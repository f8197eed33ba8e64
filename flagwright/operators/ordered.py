"""Order-dependent operations on groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwright.scaling import (
    broadcast_if_small,
    with_pushdown_barrier,
    get_shuffle_partitions,
)
from flagwright.skew import HotKeys
from flagwright.workspace import materialize

# Durations of up to 8,000 years, in seconds, fall into at most 2**19 bands of 2**19 values each.
_BAND_BITS = 19


def with_preceding(
    df: DataFrame,
    hot_keys: HotKeys,
    order_cols: Sequence[str],
    value: Column,
    descending: bool = False,
) -> DataFrame:
    """Add a `preceding` column with the last non-null `value` among earlier rows with the same key.

    Acts as `lag` when every row has a value, and as an as-of join when only one side's rows do.
    Exact duplicates are dropped; `order_cols` must uniquely order the remaining rows within each key.

    Non-skewed keys need one shuffle and a window. Hot keys are range-partitioned by sort order and
    processed in parallel, then values are forward-filled across partition boundaries.
    """
    sort_exprs = [F.desc(name) if descending else F.asc(name) for name in order_cols]
    non_skewed_df = (
        df.filter(~hot_keys.holds_row()).repartition(*hot_keys.columns).distinct()
    )
    result = non_skewed_df.withColumn(
        "preceding", _last_non_null_before(value, hot_keys.columns, sort_exprs)
    )
    if hot_keys.shares:
        skewed_df = df.filter(hot_keys.holds_row()).distinct()
        result = result.unionByName(
            _preceding_by_range(
                skewed_df, hot_keys.columns, order_cols, sort_exprs, value, descending
            )
        )
    return result


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact `median` of integers per group from a histogram with one weighted row per distinct value.

    Cumulative weights are computed across value bands, then within the band containing the median, so
    each task processes a bounded portion of a group. Keys may be null.
    """
    banded = histogram.select(
        F.struct(*keys).alias("group"),
        F.shiftright(value_col, _BAND_BITS).alias("band"),
        value_col,
        weight_col,
    )
    group_window = Window.partitionBy("group")
    median_bands = (
        banded.groupBy("group", "band")
        .agg(F.sum(weight_col).alias("band_weight"))
        .withColumn("total", F.sum("band_weight").over(group_window))
        .withColumn(
            "below",
            F.sum("band_weight").over(group_window.orderBy("band"))
            - F.col("band_weight"),
        )
        .filter(_spans_median(F.col("below"), F.col("band_weight")))
    )
    band_window = Window.partitionBy("group", "band").orderBy(value_col)
    return (
        banded.join(median_bands, ["group", "band"])
        .withColumn(
            "below",
            F.col("below") + F.sum(weight_col).over(band_window) - F.col(weight_col),
        )
        .filter(_spans_median(F.col("below"), F.col(weight_col)))
        .groupBy("group")
        .agg(F.avg(value_col).alias("median"))
        .select("group.*", "median")
    )


def with_line_numbers(df: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Number each key's rows from 1 by ascending `rank_col`, which must be low-cardinality and non-null.

    Adds `line_no`, plus the `first_line` and `last_line` of the row's rank. Tied rows are hash-partitioned
    into slices; each slice is numbered in its own task and offset by the row count of all preceding
    slices. The numbering is deterministic.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    slice_id = F.pmod(F.xxhash64("*"), F.lit(num_partitions)).cast("int")
    sliced = with_pushdown_barrier(
        df.filter(F.col(key).isNotNull() & F.col(rank_col).isNotNull()),
        "slice",
        slice_id,
    )
    rank_window = Window.partitionBy(key, rank_col)
    offsets = (
        sliced.groupBy(key, rank_col, "slice")
        .count()
        .withColumn(
            "end",
            F.sum("count").over(Window.partitionBy(key).orderBy(rank_col, "slice")),
        )
        .withColumn("offset", F.col("end") - F.col("count"))
        .withColumn("first_line", F.min("offset").over(rank_window) + 1)
        .withColumn("last_line", F.max("end").over(rank_window))
    )
    slice_window = Window.partitionBy(key, rank_col, "slice").orderBy(*df.columns)
    return (
        sliced.repartitionById(num_partitions, "slice")
        .withColumn("place", F.row_number().over(slice_window))
        .join(offsets, [key, rank_col, "slice"])
        .select(
            *df.columns,
            (F.col("offset") + F.col("place")).alias("line_no"),
            "first_line",
            "last_line",
        )
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `rank_col`.

    For `n` up to 1,000, Spark limits each task's output to `n` rows per group before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    return ranked.filter(F.col(rank_col) <= n)


def _spans_median(weight_below: Column, weight: Column) -> Column:
    return (2 * weight_below <= F.col("total")) & (
        2 * (weight_below + weight) >= F.col("total")
    )


def _last_non_null_before(
    value: Column, partition_cols: Sequence[str], sort_exprs: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_exprs)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(preceding_window)


def _preceding_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sort_exprs: Sequence[Column],
    value: Column,
    descending: bool,
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    range_partitioned = df.repartitionByRange(num_partitions, *keys, *sort_exprs)
    # Materialize because range boundaries are sampled, and both uses below must see the same partitioning.
    sliced = materialize(
        range_partitioned.withColumns(
            {"group": F.struct(*keys), "slice": F.spark_partition_id()}
        )
    )
    last_by = F.min_by if descending else F.max_by
    boundary_values = (
        sliced.groupBy("group", "slice")
        .agg(
            last_by(value, F.when(value.isNotNull(), F.struct(*order_cols))).alias(
                "last"
            )
        )
        .select(
            "group",
            "slice",
            _last_non_null_before(F.col("last"), ["group"], ["slice"]).alias("carried"),
        )
    )
    return (
        sliced.repartitionById(num_partitions, "slice")
        .withColumn(
            "in_slice", _last_non_null_before(value, ["slice", *keys], sort_exprs)
        )
        .join(broadcast_if_small(boundary_values), ["group", "slice"])
        .select(*df.columns, F.coalesce("in_slice", "carried").alias("preceding"))
    )
