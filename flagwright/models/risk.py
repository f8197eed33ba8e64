"""Predict record failures and flag persistence. Both models score data held out from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwright.functions.text import normalize_text
from flagwright.models.logistic import with_probability
from flagwright.operators.episodes import (
    case_timeline_window,
    build_case_observations,
    streak_position,
)
from flagwright.operators.exceptions import is_failed
from flagwright.operators.runs import CASE_KEY, run_calendar
from flagwright.scaling import broadcast_if_small
from flagwright.workspace import materialize


def predict_record_failure(results: DataFrame, first_scored_batch: str) -> DataFrame:
    """Predict each record's failure `probability` from `first_scored_batch` onward, training on earlier batches.

    Features come only from the submitted record, never from QC output. `failed` holds the actual outcome.
    """
    features = {
        "vendor": F.col("vendor_id"),
        **{
            name: normalize_text(F.col(name))
            for name in ("product", "case_status", "payer_type", "intake_channel")
        },
        "copay": _signed_log_bucket(F.col("copay_amount"), steps_per_doubling=4),
        "referral_age": _signed_log_bucket(
            F.date_diff(F.col("checked_at").cast("date"), "referral_date"), 2
        ),
    }
    # Field values repeat across a record's rows. Hashing them preserves the categories and avoids a sort aggregate.
    records = materialize(
        results.filter(F.col("qc_rule_no").isNotNull() & F.col("batch_id").isNotNull())
        .groupBy("record_id")
        .agg(
            *(F.max(F.hash(expr)).alias(name) for name, expr in features.items()),
            F.bool_or(is_failed()).alias("failed"),
            F.bool_or(F.col("batch_id") >= first_scored_batch).alias("is_scored"),
        )
    )
    is_scored = F.col("is_scored")
    predictions = with_probability(
        records.filter(is_scored), records.filter(~is_scored), list(features), "failed"
    )
    return predictions.select("record_id", "probability", "failed")


def predict_flag_persistence(history: DataFrame, hidden_runs: int = 1) -> DataFrame:
    """Predict the `probability` that each case in a vendor's latest non-holdout run is flagged again in the next run.

    The latest `hidden_runs` runs are held out. With 1, `still_flagged` holds the actual outcome;
    with 0 it is null, and the probabilities are a forecast for the upcoming run.
    """
    runs_after = F.max("run_no").over(Window.partitionBy("vendor_id")) - F.col("run_no")
    calendar = broadcast_if_small(
        run_calendar(history).withColumn("runs_after", runs_after)
    )
    failed_rule = F.when(is_failed(), F.col("qc_rule_no"))
    features = {
        "vendor": F.col("vendor_id"),
        "low_rule": F.col("low_rule"),
        "high_rule": F.col("high_rule"),
        "streak": _signed_log_bucket(streak_position(), steps_per_doubling=3),
        "episodes": F.least(
            F.count_if(~F.col("carried")).over(case_timeline_window()), F.lit(4)
        ),
        "recent_runs": F.count("*").over(case_timeline_window().rangeBetween(-5, 0)),
    }
    examples = materialize(
        build_case_observations(
            history,
            F.min(failed_rule).alias("low_rule"),
            F.max(failed_rule).alias("high_rule"),
            calendar=calendar,
        ).select(
            *CASE_KEY,
            "runs_after",
            *(expr.alias(name) for name, expr in features.items()),
            F.when(F.col("runs_after") > 0, F.col("continues")).alias("still_flagged"),
        )
    )
    scoring_df = examples.filter(F.col("runs_after") == hidden_runs)
    training_df = examples.filter(F.col("runs_after") > hidden_runs)
    predictions = with_probability(
        scoring_df, training_df, list(features), "still_flagged"
    )
    return predictions.select(*CASE_KEY, "probability", "still_flagged")


def _signed_log_bucket(value: Column, steps_per_doubling: int) -> Column:
    """Bucket `value` on a signed log scale, so that a linear model can fit nonlinear effects."""
    return (
        F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * steps_per_doubling)
    ).cast("int")
