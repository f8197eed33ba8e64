"""Compare each vendor's two latest runs.

The flag history holds one snapshot per run, where a run is a distinct `process_datetime` for a
vendor. Rows with a null vendor or run timestamp belong to no run. The number of runs grows with
time rather than data volume, so windows over runs stay small regardless of a vendor's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwright.functions.labels import week_start
from flagwright.functions.text import normalize_id
from flagwright.operators.ordered import top_n_per_group
from flagwright.scaling import collect_if_small
from flagwright.skew import HotKeys, salted_join

RUN_KEY = ["vendor_id", "process_datetime"]
CASE_KEY = ["vendor_id", "case_id"]

# Largest IN list that all databases accept.
_MAX_RUNS_IN_FILTER = 1000


def rows_in_runs(history: DataFrame) -> DataFrame:
    """Return rows with a non-null vendor and run timestamp."""
    return history.filter(
        F.col("vendor_id").isNotNull() & F.col("process_datetime").isNotNull()
    )


def run_calendar(history: DataFrame) -> DataFrame:
    """Return one row per run with its per-vendor `run_no`, `previous_run` and `next_run`."""
    run_window = Window.partitionBy("vendor_id").orderBy("process_datetime")
    return (
        rows_in_runs(history)
        .select(*RUN_KEY)
        .distinct()
        .select(
            *RUN_KEY,
            F.row_number().over(run_window).alias("run_no"),
            F.lag("process_datetime").over(run_window).alias("previous_run"),
            F.lead("process_datetime").over(run_window).alias("next_run"),
        )
    )


def run_bounds(history: DataFrame) -> DataFrame:
    """Return each vendor's two latest runs and their row counts. A vendor's only run is compared with itself."""
    run_window = Window.partitionBy("vendor_id").orderBy("process_datetime")
    last_two_window = run_window.rowsBetween(-1, 0)
    return (
        rows_in_runs(history)
        .groupBy(*RUN_KEY)
        .count()
        .select(
            "vendor_id",
            F.count("*").over(run_window).alias("run_count"),
            F.col("process_datetime").alias("latest_run"),
            F.first("process_datetime").over(last_two_window).alias("previous_run"),
            F.col("count").alias("latest_rows"),
            F.first("count").over(last_two_window).alias("previous_rows"),
            F.lead("process_datetime").over(run_window).alias("next_run"),
        )
        .filter(F.col("next_run").isNull())
        .drop("next_run")
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each vendor's two latest runs with `latest_run` and `previous_run` (equal if there is only one run)."""
    run_time = F.col("process_datetime")
    window = Window.partitionBy("vendor_id")
    return top_n_per_group(
        runs.select(*RUN_KEY).distinct(), ["vendor_id"], [run_time.desc()], 2, "age"
    ).select(
        *RUN_KEY,
        F.max(run_time).over(window).alias("latest_run"),
        F.min(run_time).over(window).alias("previous_run"),
    )


def filter_compared_runs(history: DataFrame) -> DataFrame:
    """Filter to each vendor's two latest runs, adding `latest_run` and `previous_run`.

    The runs are looked up first, reading only two columns. Their timestamps are then pushed down as a
    predicate, so the scan skips the files and row groups of other runs and a database does not return them.
    If the history is partitioned by `run_date`, the date of the run, partitions are pruned before the lookup.
    """
    run_rows = rows_in_runs(
        _filter_latest_dates(history) if "run_date" in history.columns else history
    )
    latest_runs = get_latest_runs(run_rows)
    if collected_runs := collect_if_small(latest_runs):
        latest_runs = F.broadcast(
            history.sparkSession.createDataFrame(collected_runs, latest_runs.schema)
        )
        run_times = collected_runs["process_datetime"].unique()
        if len(run_times) <= _MAX_RUNS_IN_FILTER and pa.types.is_temporal(
            run_times.type
        ):
            sql_type = run_rows.schema["process_datetime"].dataType.simpleString()
            literals = ", ".join(
                f"CAST('{run_time}' AS {sql_type})"
                for run_time in sorted(run_times.to_pylist())
            )
            run_rows = run_rows.filter(f"process_datetime IN ({literals})")
    return run_rows.join(latest_runs, RUN_KEY)


def newly_flagged(
    history: DataFrame, vendor_ids: str | Sequence[str] | None = None
) -> DataFrame:
    """Return latest-run rows whose case was not flagged in the previous run, optionally filtered by vendor.

    Rows are matched by case only, so a case that now fails a different rule is not new. Rows with a null
    case ID never match and are always new. Duplicate rows are preserved.
    """
    if vendor_ids is not None:
        selected_vendors = (
            [vendor_ids] if isinstance(vendor_ids, str) else list(vendor_ids)
        )
        history = history.filter(F.col("vendor_id").isin(selected_vendors))
    compared = filter_compared_runs(history)
    run_time = F.col("process_datetime")
    columns = ["vendor_id", "patient_id", "case_id", "qc_rule_no"]
    latest = compared.filter(run_time == F.col("latest_run")).select(
        *columns, "previous_run"
    )
    previous_cases = (
        compared.filter(run_time == F.col("previous_run"))
        .select(*CASE_KEY, "previous_run")
        .distinct()
    )
    # Include the run in the join keys so the optimizer does not push this join below the run selection.
    new = salted_join(
        latest,
        previous_cases,
        HotKeys.find(latest, CASE_KEY),
        "left_anti",
        also_on=["previous_run"],
    )
    return new.select(*columns)


def newly_flagged_cases(history: DataFrame) -> DataFrame:
    """Return one row per newly flagged case with its failed `rules`."""
    return _cases_exclusive_to_run(history, "latest_run").select(*CASE_KEY, "rules")


def resolved_cases(history: DataFrame) -> DataFrame:
    """Return cases flagged in the previous run but not the latest, with the `rules` they failed."""
    cases = _cases_exclusive_to_run(history, "previous_run")
    return cases.withColumnsRenamed(
        {"previous_run": "last_flagged", "latest_run": "resolved_at"}
    )


def find_case_id_variants(history: DataFrame) -> DataFrame:
    """Find cases that appear new only because their ID differs from the previous run in letter case or padding.

    `previous_spelling` is the smallest matching ID in the previous run.
    """
    run_time = F.col("process_datetime")
    variants = (
        filter_compared_runs(history)
        .groupBy(*CASE_KEY)
        .agg(
            F.bool_or(run_time == F.col("previous_run")).alias("in_previous"),
            F.count("*").alias("flag_rows"),
        )
        .withColumn("folded", normalize_id(F.col("case_id")))
    )
    previous_variants = variants.filter("in_previous").groupBy("vendor_id", "folded")
    return (
        variants.filter("NOT in_previous")
        .join(
            previous_variants.agg(F.min("case_id").alias("previous_spelling")),
            ["vendor_id", "folded"],
        )
        .select(*CASE_KEY, "previous_spelling", "flag_rows")
    )


def find_missed_weeks(
    history: DataFrame, requests: DataFrame, env: str = "prod"
) -> DataFrame:
    """Find weeks in which a vendor has a report request but no stored run.

    These reports compared stale runs. Only weeks within the history's date range are checked.
    """
    week = F.col("week_start")
    run_weeks = (
        history.groupBy(
            "vendor_id", week_start(F.col("process_datetime")).alias("week_start")
        )
        .agg(F.max("process_datetime").alias("run"))
        .filter(week.isNotNull())
    )
    request_weeks = (
        requests.filter((F.col("env") == env) & F.col("source_name").isNotNull())
        .groupBy(
            F.col("source_name").alias("vendor_id"),
            week_start(F.col("requested_at")).alias("week_start"),
        )
        .agg(F.count("*").alias("requests"))
    )
    run_range = run_weeks.select(F.array(F.min("run"), F.max("run"))).scalar()
    cumulative_window = Window.partitionBy("vendor_id").orderBy(week)
    return (
        request_weeks.join(run_weeks, ["vendor_id", "week_start"], "full")
        .withColumn("last_run", F.max("run").over(cumulative_window))
        .filter(
            F.col("run").isNull()
            & week.between(week_start(run_range[0]), week_start(run_range[1]))
        )
        .drop("run")
    )


def _filter_latest_dates(history: DataFrame) -> DataFrame:
    """Prune to each vendor's two latest dates, which contain its two latest runs. Reads only partition columns."""
    run_date = F.col("run_date")
    dates = history.select("vendor_id", run_date).dropna().distinct()
    latest_dates = top_n_per_group(dates, ["vendor_id"], [run_date.desc()], 2, "age")
    vendor_cutoffs = collect_if_small(
        latest_dates.groupBy("vendor_id").agg(F.min(run_date).alias("since"))
    )
    if not vendor_cutoffs:
        return history
    if len(vendor_cutoffs) > _MAX_RUNS_IN_FILTER:
        return history.filter(
            run_date.isin(
                [date for (date,) in latest_dates.select(run_date).distinct().collect()]
            )
        )
    vendors_by_cutoff = (
        vendor_cutoffs.group_by("since").aggregate([("vendor_id", "list")]).to_pylist()
    )
    cutoffs = [
        F.when(F.col("vendor_id").isin(row["vendor_id_list"]), F.lit(row["since"]))
        for row in vendors_by_cutoff
    ]
    return history.filter(run_date >= F.coalesce(*cutoffs))


def _cases_exclusive_to_run(history: DataFrame, run_column: str) -> DataFrame:
    """Return cases in the `run_column` run but not the other compared run, skipping vendors with only one run."""
    return (
        filter_compared_runs(history)
        .filter(
            F.col("case_id").isNotNull() & (F.col("previous_run") < F.col("latest_run"))
        )
        .groupBy(*CASE_KEY, "previous_run", "latest_run")
        .agg(
            F.sort_array(F.collect_set("qc_rule_no")).alias("rules"),
            F.bool_and(F.col("process_datetime") == F.col(run_column)).alias(
                "only_there"
            ),
        )
        .filter("only_there")
        .drop("only_there")
    )
