"""Track cases across the full flag history.

The history is first aggregated into observations: one row per case and run, regardless of the case's row
count in that run. A case's window partition is therefore bounded by the vendor's number of runs, even for a
heavily skewed catch-all case that accounts for a third of the history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flagwright.operators.exceptions import is_failed
from flagwright.operators.runs import CASE_KEY, RUN_KEY, rows_in_runs, run_calendar
from flagwright.scaling import broadcast_if_small
from flagwright.skew import HotKeys, salted_join
from flagwright.sources.tables import union_by_name


def case_timeline_window() -> WindowSpec:
    """Return a window over each case's observations in chronological order."""
    return Window.partitionBy(*CASE_KEY).orderBy("run_no")


def build_case_observations(
    history: DataFrame, *agg_exprs: Column, calendar: DataFrame | None = None
) -> DataFrame:
    """Aggregate the history to one row per case and run using `agg_exprs`, and join the run calendar.

    `seen_before` is the most recent earlier run containing the case. `carried` and `continues` indicate whether
    the case also appears in the vendor's previous and next run, respectively.
    """
    if calendar is None:
        calendar = broadcast_if_small(run_calendar(history))
    run_no = F.col("run_no")
    return (
        rows_in_runs(history)
        .filter(F.col("case_id").isNotNull())
        .groupBy(*CASE_KEY, "process_datetime")
        .agg(F.count("*").alias("flag_rows"), *agg_exprs)
        .join(calendar, RUN_KEY)
        .withColumns(
            {
                "seen_before": F.lag("process_datetime").over(case_timeline_window()),
                "carried": F.lag(run_no)
                .over(case_timeline_window())
                .eqNullSafe(run_no - 1),
                "continues": F.lead(run_no)
                .over(case_timeline_window())
                .eqNullSafe(run_no + 1),
            }
        )
    )


def streak_position() -> Column:
    """Return an observation's 1-based position within its streak of consecutive runs."""
    return (
        F.col("run_no")
        - F.max(F.when(~F.col("carried"), F.col("run_no"))).over(case_timeline_window())
        + 1
    )


def build_episodes(history: DataFrame) -> DataFrame:
    """Group each case's consecutive flagged runs into episodes. `cleared_at` is null for open episodes."""
    return (
        build_case_observations(history)
        .withColumn(
            "episode_no",
            F.count_if(~F.col("carried")).over(case_timeline_window()).cast("int"),
        )
        .groupBy(*CASE_KEY, "episode_no")
        .agg(
            F.min("process_datetime").alias("first_run"),
            F.max("process_datetime").alias("last_run"),
            F.count("*").cast("int").alias("run_count"),
            F.max_by("next_run", "run_no").alias("cleared_at"),
        )
    )


def newly_flagged_in_every_run(history: DataFrame) -> DataFrame:
    """Return the newly flagged rows of every historical run, with the last earlier run that flagged the case."""
    flags = rows_in_runs(history).select(
        *RUN_KEY, "patient_id", "case_id", "qc_rule_no"
    )
    newly_flagged_cases = (
        build_case_observations(history)
        .filter(~F.col("carried") & F.col("previous_run").isNotNull())
        .select(*RUN_KEY, "case_id", F.col("seen_before").alias("last_flagged_before"))
    )
    without_case = flags.filter(F.col("case_id").isNull())
    with_case = flags.filter(F.col("case_id").isNotNull())
    return union_by_name(
        [
            without_case,
            salted_join(
                with_case,
                newly_flagged_cases,
                HotKeys.find(with_case, [*RUN_KEY, "case_id"]),
            ),
        ]
    )


def run_churn(history: DataFrame) -> DataFrame:
    """Count the first-time, returned, carried-over and resolved cases for each run."""
    calendar = broadcast_if_small(run_calendar(history))
    is_first = F.col("seen_before").isNull()
    counts = (
        build_case_observations(history, calendar=calendar)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("case_id").alias("flagged"),
            F.count_if(~F.col("carried") & is_first).alias("first_time"),
            F.count_if(~F.col("carried") & ~is_first).alias("returned"),
            F.count_if("carried").alias("carried"),
        )
    )
    previous_flagged = F.lag("flagged", default=0).over(
        Window.partitionBy("vendor_id").orderBy("process_datetime")
    )
    return counts.withColumn("resolved", previous_flagged - F.col("carried"))


def rule_changes(history: DataFrame) -> DataFrame:
    """Return cases that are flagged in consecutive runs but whose set of failed rules changed."""
    failed_rules = F.sort_array(
        F.collect_set(F.when(is_failed(), F.col("qc_rule_no")))
    ).alias("rules")
    return (
        build_case_observations(history, failed_rules)
        .withColumn("rules_before", F.lag("rules").over(case_timeline_window()))
        .filter(F.col("carried") & (F.col("rules") != F.col("rules_before")))
        .select(
            *CASE_KEY,
            "process_datetime",
            F.array_except("rules", "rules_before").alias("added_rules"),
            F.array_except("rules_before", "rules").alias("dropped_rules"),
            F.array_intersect("rules", "rules_before").alias("kept_rules"),
        )
    )


def survival_curve(history: DataFrame) -> DataFrame:
    """Compute the per-vendor Kaplan-Meier estimate of the fraction of flags still open after each subsequent run.

    Observations in the vendor's latest run are censored because their outcome is not yet known.
    """
    cumulative_window = Window.partitionBy("vendor_id").orderBy("run_no")
    return (
        build_case_observations(history)
        .withColumn("streak", streak_position())
        .filter(F.col("next_run").isNotNull())
        .groupBy("vendor_id", F.col("streak").alias("run_no"))
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(~F.col("continues")).alias("cleared"),
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("cleared") / F.col("at_risk")).over(cumulative_window),
        )
    )


def late_restatements(
    history: DataFrame, report_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return cases that a run's report `missed`, or that must be `withdrawn`, due to late-arriving rows.

    Assumes each report is generated `report_delay` after its run, from the rows loaded by that time.
    """
    known_from = F.min(F.coalesce("loaded_at", "process_datetime")).alias("known_from")
    report_time = F.col("process_datetime") + F.lit(report_delay)
    known_in_previous_run = F.col("carried") & (
        F.lag("known_from").over(case_timeline_window()) <= report_time
    )
    was_reported = (F.col("known_from") <= report_time) & ~known_in_previous_run
    correction = F.when(was_reported & F.col("carried"), "withdrawn").when(
        ~was_reported & ~F.col("carried"), "missed"
    )
    return (
        build_case_observations(history, known_from)
        .withColumn("correction", correction)
        .filter(F.col("previous_run").isNotNull() & F.col("correction").isNotNull())
        .select(*RUN_KEY, "case_id", "correction")
    )


def exception_spikes(
    history: DataFrame,
    lookback: int = 8,
    min_runs: int = 4,
    factor: float = 3,
    margin: int = 5,
) -> DataFrame:
    """Detect runs in which a rule flags at least `factor * baseline + margin` cases.

    The baseline is the median case count over the previous `lookback` runs, counting runs without the rule as
    zero. Runs with fewer than `min_runs` prior runs are skipped.
    """
    lookback_window = (
        Window.partitionBy("vendor_id", "qc_rule_no")
        .orderBy("run_no")
        .rangeBetween(-lookback, -1)
    )
    prior_runs = F.least(F.col("run_no") - 1, F.lit(lookback))
    zero_padding = F.array_repeat(
        F.lit(0).cast("bigint"), prior_runs - F.size("nonzero")
    )
    counts = F.col("counts")
    median = (
        F.get(counts, F.shiftright(prior_runs - 1, 1))
        + F.get(counts, F.shiftright(prior_runs, 1))
    ) / 2
    return (
        history.filter(is_failed())
        .groupBy(*RUN_KEY, "qc_rule_no")
        .agg(F.count_distinct("case_id").alias("cases"))
        .join(run_calendar(history), RUN_KEY)
        .withColumn("nonzero", F.collect_list("cases").over(lookback_window))
        .withColumn("counts", F.concat(zero_padding, F.sort_array("nonzero")))
        .withColumn("baseline", median)
        .filter(
            (F.col("run_no") > min_runs)
            & (F.col("cases") >= factor * F.col("baseline") + margin)
        )
        .select(*RUN_KEY, "qc_rule_no", "cases", "baseline")
    )
