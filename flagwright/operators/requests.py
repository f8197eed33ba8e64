"""Validate report requests against vendor settings before building any report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.functions.labels import day_label, week_number_label
from flagwright.functions.paths import fill_batch
from flagwright.scaling import broadcast_if_small


def plan_requests(requests: DataFrame, vendor_settings: DataFrame) -> DataFrame:
    """Return the validation outcome, output paths and history labels for each request.

    `vendor_settings` is the output of `flatten_settings` for a single document.
    """
    paths_by_env = F.when(
        F.col("env").isNotNull(),
        F.struct("env", F.struct("path_template", "outbound_path")),
    )
    vendors = vendor_settings.groupBy(F.col("vendor_id").alias("source_name")).agg(
        F.bool_and(
            F.col("section_1").isNotNull() & F.col("section_2").isNotNull()
        ).alias("is_named"),
        F.map_from_entries(F.collect_list(paths_by_env)).alias("paths"),
    )
    paths = F.col("paths")[F.col("env")]
    outcome = (
        F.when(F.col("is_named").isNull(), "unknown_vendor")
        .when(~F.col("is_named"), "no_section_name")
        .when(paths.isNull(), "unknown_env")
        .when(F.col("batch_id").isNull(), "no_batch")
        .otherwise("ok")
    )
    return requests.join(broadcast_if_small(vendors), "source_name", "left").select(
        "request_id",
        outcome.alias("outcome"),
        F.when(
            outcome == "ok", fill_batch(paths["path_template"], F.col("batch_id"))
        ).alias("report_path"),
        F.when(outcome == "ok", paths["outbound_path"]).alias("outbound_path"),
        day_label(F.col("requested_at")).alias("day_label"),
        week_number_label(F.col("requested_at")).alias("week_label"),
    )
