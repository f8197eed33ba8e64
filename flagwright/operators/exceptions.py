"""List, count and sample exceptions (rows that failed a QC rule)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwright.operators.ordered import top_n_per_group, with_line_numbers
from flagwright.sources.tables import union_by_name
from flagwright.workspace import materialize

EXCEPTION_COLUMNS = ("patient_id", "case_id", "qc_rule_no", "qc_rule")


def is_failed() -> Column:
    """Check whether a row failed a rule. Rule 0 is a pass; the result is null for unevaluated rows."""
    return F.col("qc_rule_no") != 0


def filter_failed_rows(results: DataFrame) -> DataFrame:
    """Return the rows that failed a rule. The predicate is pushed down to file and database sources."""
    return results.filter(is_failed())


def count_by_rule(
    results: DataFrame, group_cols: Sequence[str] = ("vendor_id",)
) -> DataFrame:
    """Count failed rows, including duplicates, as `record_count` per group, rule number and exact rule text."""
    return (
        filter_failed_rows(results)
        .groupBy(*group_cols, "qc_rule_no", "qc_rule")
        .agg(F.count("*").alias("record_count"))
    )


def number_exceptions(results: DataFrame) -> DataFrame:
    """Number each vendor's distinct exceptions in rule order and add each rule's line range."""
    detail = (
        filter_failed_rows(results).select("vendor_id", *EXCEPTION_COLUMNS).distinct()
    )
    return with_line_numbers(detail, "vendor_id", "qc_rule_no").withColumnsRenamed(
        {"first_line": "rule_first_line", "last_line": "rule_last_line"}
    )


def rollup(results: DataFrame) -> DataFrame:
    """Compute exact failure totals by vendor and rule, by vendor, by rule and overall.

    `failed_rows` matches the sum of a report's counts, and `detail_rows` the row count of its detail section.
    """
    vendor = F.col("vendor_id")
    rule = F.col("qc_rule_no")
    detail = materialize(
        filter_failed_rows(results).groupBy(vendor, *EXCEPTION_COLUMNS).count()
    )
    row_counts = detail.groupBy(vendor, rule).agg(
        F.sum("count").alias("failed_rows"), F.count("*").alias("detail_rows")
    )
    cases = _expand_grouping_sets(
        detail.select(vendor, rule, "case_id"), "qc_rule_no"
    ).groupBy(vendor, rule)
    patients = _expand_grouping_sets(
        detail.select(vendor, rule, "patient_id"), "vendor_id", "qc_rule_no"
    ).groupBy(vendor, rule)
    # Row counts are additive across vendors and rules, case counts only across vendors, patient counts across neither.
    partial_totals = (
        _expand_grouping_sets(row_counts, "vendor_id", "qc_rule_no"),
        _expand_grouping_sets(
            cases.agg(F.count_distinct("case_id").alias("cases")), "vendor_id"
        ),
        patients.agg(F.count_distinct("patient_id").alias("patients")),
        results.sparkSession.range(1).select(F.lit(0).alias("failed_rows")),
    )
    level = F.concat_ws(
        "_", F.when(vendor.isNotNull(), "vendor"), F.when(rule.isNotNull(), "rule")
    )
    return (
        union_by_name(partial_totals)
        .groupBy(
            F.when(level == "", "all").otherwise(level).alias("level"), vendor, rule
        )
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("failed_rows", "detail_rows", "cases", "patients")
            )
        )
    )


def case_worklist(results: DataFrame) -> DataFrame:
    """Return one row per failed case with its failed rules, latest note and whether it is still failing.

    Rules, records and notes are aggregated separately, each reading only the columns it needs. A single
    aggregation would carry the notes and rule sets through the much larger distinct count of records.
    """
    case_key = ["vendor_id", "case_id"]
    failed = is_failed()
    case_results = results.filter(F.col("case_id").isNotNull())
    rule_summary = (
        case_results.groupBy(*case_key, "qc_rule_no")
        .agg(F.min("checked_at").alias("first"), F.max("checked_at").alias("last"))
        .groupBy(*case_key)
        .agg(
            F.sort_array(F.collect_list(F.when(failed, F.col("qc_rule_no")))).alias(
                "rules"
            ),
            F.min(F.when(failed, F.col("first"))).alias("first_failed"),
            F.max(F.when(failed, F.col("last"))).alias("last_failed"),
            F.max(F.when(~failed, F.col("last"))).alias("last_passed"),
        )
    )
    record_counts = (
        filter_failed_rows(case_results)
        .groupBy(*case_key)
        .agg(F.count_distinct("record_id").alias("failed_records"))
    )
    latest_notes = (
        filter_failed_rows(case_results)
        .filter(F.col("reviewer_note") != "")
        .groupBy(*case_key)
        .agg(
            F.max(F.struct("checked_at", "reviewer_note"))["reviewer_note"].alias(
                "latest_note"
            )
        )
    )
    still_failing = F.coalesce(
        F.col("last_passed") <= F.col("last_failed"), F.lit(True)
    ).alias("still_failing")
    return (
        rule_summary.join(record_counts, case_key)
        .join(latest_notes, case_key, "left")
        .select(
            *case_key,
            "rules",
            "failed_records",
            "first_failed",
            "last_failed",
            "latest_note",
            still_failing,
        )
    )


def top_failing_patients(results: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` patients per vendor by failed record count, breaking ties by smallest patient ID."""
    patient_counts = (
        filter_failed_rows(results)
        .filter(F.col("patient_id") != "")
        .groupBy("vendor_id", "patient_id")
        .agg(
            F.count_distinct("record_id").alias("failed_records"),
            F.count_distinct("qc_rule_no").alias("rule_count"),
        )
    )
    top_patients = top_n_per_group(
        patient_counts,
        ["vendor_id"],
        [F.desc("failed_records"), "patient_id"],
        n,
        "place",
    )
    return top_patients.select(
        "vendor_id", "place", "patient_id", "failed_records", "rule_count"
    )


def audit_sample(results: DataFrame, sample_size: int = 5, seed: int = 1) -> DataFrame:
    """Sample failed records uniformly within each vendor and rule stratum, and add sampling weights.

    Selects the records with the smallest seeded hash, so the sample depends only on the seed and
    the records themselves, never on row order or partitioning.
    """
    stratum_key = ["vendor_id", "qc_rule_no"]
    population = (
        filter_failed_rows(results).select(*stratum_key, "record_id").distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed).cast("bigint"), *stratum_key, "record_id")
    sampled = top_n_per_group(
        population, stratum_key, [sample_hash, "record_id"], sample_size, "draw_no"
    )
    stratum_sizes = population.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return sampled.join(stratum_sizes, stratum_key).select(
        *stratum_key, "draw_no", "record_id", "stratum_size", weight.alias("weight")
    )


def _expand_grouping_sets(df: DataFrame, *columns: str) -> DataFrame:
    """Replicate each row with every subset of `columns` set to null, where null means all values (as in CUBE)."""
    for column in columns:
        df = df.withColumn(column, F.explode(F.array(column, F.lit(None))))
    return df
