"""Match patients across cases and vendors. ID comparisons ignore letter case and surrounding whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.functions.labels import week_start
from flagwright.functions.text import normalize_id
from flagwright.operators.components import find_connected_components
from flagwright.operators.runs import CASE_KEY
from flagwright.skew import HotKeys, salted_join
from flagwright.workspace import materialize

IDENTIFIERS = ("vendor_id", "patient_id", "case_id")


def find_multi_vendor_patients(history: DataFrame) -> DataFrame:
    """Return patients flagged by two or more vendors in the same week, along with those vendors.

    Deduplication includes the case ID, so a placeholder patient's many cases are spread across tasks to avoid skew.
    """
    normalized_ids = (normalize_id(F.col(name)).alias(name) for name in IDENTIFIERS)
    return (
        history.filter((F.trim("vendor_id") != "") & (F.trim("patient_id") != ""))
        .filter(F.col("process_datetime").isNotNull())
        .select(
            week_start(F.col("process_datetime")).alias("week_start"), *normalized_ids
        )
        .distinct()
        .groupBy("week_start", "patient_id")
        .agg(
            F.sort_array(F.collect_set("vendor_id")).alias("vendor_ids"),
            F.count("case_id").alias("case_count"),
        )
        .filter(F.size("vendor_ids") > 1)
    )


def resolve_patient_identities(records: DataFrame) -> DataFrame:
    """Group patient IDs that are transitively linked by shared cases, using the smallest ID as `group_id`.

    Each patient ID in a case is linked only to the case's smallest patient ID, so the number of edges per
    case grows linearly rather than quadratically.
    """
    distinct_ids = materialize(
        records.select(
            *(normalize_id(F.col(name)).alias(name) for name in IDENTIFIERS)
        ).distinct()
    )
    shared_cases = (
        distinct_ids.dropna()
        .groupBy(*CASE_KEY)
        .agg(F.min("patient_id").alias("smallest"), F.count("*").alias("patients"))
        .filter(F.col("patients") > 1)
    )
    edges = salted_join(
        distinct_ids.dropna(), shared_cases, HotKeys.find(distinct_ids, CASE_KEY)
    ).select("patient_id", "smallest")
    members = find_connected_components(edges).toDF("patient_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    linked_patients = salted_join(
        members, group_sizes, HotKeys.find(members, ["group_id"])
    ).unionByName(group_sizes.withColumn("patient_id", F.col("group_id")))
    all_patients = distinct_ids.select("patient_id").dropna().distinct()
    return all_patients.join(linked_patients, "patient_id", "left").withColumns(
        {
            "group_id": F.coalesce("group_id", "patient_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )
