"""Helpers that keep query plans efficient regardless of input size and skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(
    spark: SparkSession, total_work: int, work_per_task: int
) -> int:
    """Estimate the task count for a workload that Spark cannot size itself, such as reading a list of files."""
    return max(
        math.ceil(total_work / work_per_task), spark.sparkContext.defaultParallelism
    )


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it exceeds the broadcast limits."""
    head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    return (
        head
        if head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def collect_bounded(df: DataFrame, of: str) -> list[tuple]:
    """Collect rows needed to plan a job, such as all rules. Raise ValueError if they exceed the broadcast limits."""
    table = collect_if_small(df)
    if table is None:
        raise ValueError(
            f"There are too many {of}: over {MAX_BROADCAST_ROWS} rows or {MAX_BROADCAST_BYTES} bytes"
        )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a DataFrame for a broadcast join if its actual size is within the broadcast limits.

    By default, Spark learns the size of an aggregate only after it has started shuffling the
    other side of the join. A larger DataFrame is returned unchanged, for a shuffle join.
    """
    table = collect_if_small(df)
    return (
        df
        if table is None
        else F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that a later filter does not recompute it.

    Spark pushes a filter through a projection by copying the expression, but not through a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def prepend_key_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prefix window or sort-based aggregation keys with their hash, leaving the groups unchanged.

    Sorting is fast when the leading key has high cardinality and slow when it has low cardinality, like vendor.
    """
    return [F.xxhash64(*keys), *keys]


def salted_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort by low-cardinality columns, salting to spread ties, including exact duplicates, across partitions."""
    salt = F.xxhash64(*df.columns, F.spark_partition_id())
    return df.withColumn("tie", salt).orderBy(*columns, "tie").drop("tie")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits evenly across all cores, ahead of expensive per-row work.

    A scan with many splits is already load-balanced and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() <= 2 * num_cores else df
    )
