"""Approximate aggregations using sketches that stay compact as the data grows."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwright.functions.times import seconds_between, time_literal
from flagwright.operators.exceptions import filter_failed_rows
from flagwright.operators.runs import CASE_KEY, RUN_KEY, rows_in_runs
from flagwright.operators.typed_times import filter_valid_timestamps
from flagwright.sources.tables import local_table

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# Six bits per key and three keys per 64-bit word give a false positive rate of about 0.2%.
_BLOOM_HASH_COUNT = 6
_KEYS_PER_WORD = 3


def distinct_sketch(*columns: str) -> Column:
    """Aggregate combinations of `columns` into a mergeable HyperLogLog sketch, skipping any that contain a null."""
    all_not_null = reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
    # Hash first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(all_not_null, F.xxhash64(*columns)), _REGISTER_BITS)


def estimate_rule_impact(results: DataFrame) -> DataFrame:
    """Estimate the distinct patients and cases affected by each rule, per vendor and overall (null `vendor_id`)."""
    per_vendor = (
        filter_failed_rows(results)
        .groupBy("qc_rule_no", "vendor_id")
        .agg(
            F.count("*").alias("rows"),
            distinct_sketch("patient_id").alias("patients"),
            distinct_sketch(*CASE_KEY).alias("cases"),
        )
    )
    return per_vendor.groupingSets(
        [["qc_rule_no", "vendor_id"], ["qc_rule_no"]], "qc_rule_no", "vendor_id"
    ).agg(
        F.sum("rows").alias("failed_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"),
        F.hll_sketch_estimate(F.hll_union_agg("cases")).alias("cases"),
    )


def run_sketches(history: DataFrame) -> DataFrame:
    """Build one sketch of the flagged `cases` per vendor and run."""
    return (
        rows_in_runs(history)
        .groupBy(*RUN_KEY)
        .agg(distinct_sketch("case_id").alias("cases"))
    )


def estimate_rolling_cases(sketches: DataFrame, num_runs: int = 4) -> DataFrame:
    """Estimate rolling (last `num_runs` runs) and cumulative distinct case counts from `run_sketches` alone.

    A run may have multiple sketches, for example when late-arriving rows were sketched separately.
    """
    cumulative_window = Window.partitionBy("vendor_id").orderBy("process_datetime")
    rolling_window = cumulative_window.rowsBetween(1 - num_runs, 0)
    merged_sketch = F.hll_union_agg("cases")
    return (
        sketches.groupBy(*RUN_KEY)
        .agg(merged_sketch.alias("cases"))
        .select(
            *RUN_KEY,
            F.count("*").over(rolling_window).cast("int").alias("runs_covered"),
            F.hll_sketch_estimate(merged_sketch.over(rolling_window)).alias(
                f"cases_{num_runs}_runs"
            ),
            F.hll_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
                "cases_to_date"
            ),
        )
    )


def age_quantiles(
    updates: DataFrame, now: datetime, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of status age in seconds per vendor, with a rank error of at most 0.1%."""
    age = seconds_between(F.col("instant"), time_literal(now))
    non_negative_age = F.when(F.col("age") >= 0, F.col("age"))
    quantiles = F.percentile_approx(
        non_negative_age, [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        filter_valid_timestamps(updates, "status_time_text")
        .select("vendor_id", age.alias("age"))
        .groupBy("vendor_id")
        .agg(
            F.count(non_negative_age).alias("updates"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
        .filter(F.col("updates") > 0)
    )


def find_heavy_hitter_patients(
    results: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find patient IDs that account for at least `1 / inverse_support` of the failed rows.

    A Misra-Gries pass yields at most `inverse_support` candidates with no false negatives. Only the
    candidates are then counted, so shuffle size does not grow with the number of patients.
    """
    patient_id = F.col("patient_id")
    failures = (
        filter_failed_rows(results).select(patient_id).filter(patient_id.isNotNull())
    )
    candidates = failures.freqItems(
        ["patient_id"], support=1 / inverse_support
    ).first()[0]
    counts = dict(
        failures.groupBy(F.when(patient_id.isin(candidates), patient_id))
        .count()
        .collect()
    )
    total = sum(counts.values())
    rows = (
        (key, n, total)
        for key, n in counts.items()
        if key is not None and n * inverse_support >= total
    )
    return local_table(
        results.sparkSession,
        rows,
        "patient_id string, estimated_rows bigint, total_rows bigint",
    )


def build_bloom_filter(keys: DataFrame, capacity: int) -> DataFrame:
    """Build a blocked Bloom filter as a DataFrame of 64-bit words, sized for `capacity` distinct rows of `keys`.

    The filter is built with an aggregation and probed with a join, so it does not need to fit on one machine.
    """
    word_count = F.lit(max(1, math.ceil(capacity / _KEYS_PER_WORD))).cast("bigint")
    return (
        keys.groupBy(_word_index(keys.columns, word_count).alias("word_no"))
        .agg(F.bit_or(_key_bitmask(keys.columns)).alias("bits"))
        .withColumn("word_count", word_count)
    )


def filter_not_in_bloom(
    df: DataFrame, key_columns: Sequence[str], bloom: DataFrame
) -> DataFrame:
    """Return rows whose key is definitely not in the Bloom filter. False positives drop a few absent keys too."""
    word_count = F.lit(next((row.word_count for row in bloom.take(1)), 1)).cast(
        "bigint"
    )
    key_mask = _key_bitmask(key_columns)
    probed = df.withColumn("word_no", _word_index(key_columns, word_count)).join(
        bloom, "word_no", "left"
    )
    return probed.filter(F.zeroifnull("bits").bitwiseAND(key_mask) != key_mask).select(
        *df.columns
    )


def _word_index(columns: Sequence[str], word_count: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), word_count)


def _key_bitmask(columns: Sequence[str]) -> Column:
    digest = F.xxhash64(F.lit("bits"), *columns)
    positions = (
        F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BLOOM_HASH_COUNT)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
