"""Data quality metrics per vendor: failure rates, field completeness and rule text consistency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwright.functions.text import normalize_id
from flagwright.operators.exceptions import filter_failed_rows, is_failed
from flagwright.operators.ordered import top_n_per_group
from flagwright.workspace import materialize

PROFILED_FIELDS = (
    "patient_id",
    "case_id",
    "product",
    "case_status",
    "payer_type",
    "intake_channel",
)


def batch_scorecard(results: DataFrame) -> DataFrame:
    """Compute the record failure rate per vendor and batch, with the previous rate and the rank within the batch."""
    records = (
        results.filter(F.col("batch_id").isNotNull())
        .groupBy("vendor_id", "batch_id", "record_id")
        .agg(F.bool_or(is_failed()).alias("failed"))
    )
    return (
        records.groupBy("vendor_id", "batch_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if("failed").alias("failed_records"),
            F.count_if(F.col("failed").isNull()).alias("unevaluated_records"),
        )
        .withColumn("failure_rate", F.col("failed_records") / F.col("records"))
        .withColumn(
            "previous_rate",
            F.lag("failure_rate").over(
                Window.partitionBy("vendor_id").orderBy("batch_id")
            ),
        )
        .withColumn(
            "batch_rank",
            F.rank().over(Window.partitionBy("batch_id").orderBy("failure_rate")),
        )
    )


def fix_rates(results: DataFrame) -> DataFrame:
    """Count failing cases per vendor, batch and rule by their outcome in the next batch that checked them.

    A case that no longer appears in a report may be `fixed` or just `not_rechecked`; only the results can
    distinguish the two. `fix_rate` is the fraction of rechecked cases that were fixed.
    """
    case_window = Window.partitionBy("vendor_id", "case_id").orderBy("batch_id")
    fails_again = F.array_contains("next_rules", F.col("qc_rule_no"))
    return (
        results.dropna(subset=["case_id", "batch_id", "qc_rule_no"])
        .groupBy("vendor_id", "case_id", "batch_id")
        .agg(F.collect_set(F.when(is_failed(), F.col("qc_rule_no"))).alias("rules"))
        .withColumn("next_rules", F.lead("rules").over(case_window))
        .withColumn("qc_rule_no", F.explode("rules"))
        .groupBy("vendor_id", "batch_id", "qc_rule_no")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(~fails_again).alias("fixed"),
            F.count_if(fails_again).alias("still_failing"),
            F.count_if(F.col("next_rules").isNull()).alias("not_rechecked"),
        )
        .withColumn(
            "fix_rate", F.try_divide("fixed", F.col("fixed") + F.col("still_failing"))
        )
    )


def profile_fields(
    results: DataFrame, fields: Sequence[str] = PROFILED_FIELDS
) -> DataFrame:
    """Profile each text field per vendor: null, blank and distinct counts, and the most frequent value.

    If `distinct_folded` is less than `distinct_values`, some value has multiple spellings.
    """
    value, row_count = F.col("value"), F.col("count")
    is_populated = F.trim(value) != ""
    most_frequent = F.min(F.when(is_populated, F.struct(-row_count, value, row_count)))
    return (
        results.unpivot("vendor_id", list(fields), "field_name", "value")
        .groupBy("vendor_id", "field_name", "value")
        .count()
        .groupBy("vendor_id", "field_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(~is_populated, row_count).otherwise(0)).alias("blank_count"),
            F.count_if(is_populated).alias("distinct_values"),
            F.count_distinct(normalize_id(value)).alias("distinct_folded"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(most_frequent["count"], F.lit(0)).alias("top_count"),
        )
    )


def rule_wordings(results: DataFrame) -> DataFrame:
    """Count failed rows per wording variant of each rule, marking the most frequent variant as `is_main`."""
    wordings = materialize(
        filter_failed_rows(results)
        .groupBy("qc_rule_no", "qc_rule")
        .agg(
            F.count("*").alias("rows"),
            F.min("checked_at").alias("first"),
            F.max("checked_at").alias("last"),
        )
        .groupBy("qc_rule_no", F.lower(F.trim("qc_rule")).alias("wording"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("spellings"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .filter(F.col("wording") != "")
    )
    top_wordings = top_n_per_group(
        wordings, ["qc_rule_no"], [F.desc("row_count"), "wording"], 1, "place"
    )
    main_flags = top_wordings.select(
        "qc_rule_no", "wording", F.lit(True).alias("is_main")
    )
    return wordings.join(main_flags, ["qc_rule_no", "wording"], "left").fillna(
        False, ["is_main"]
    )
