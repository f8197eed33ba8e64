"""Forecast weekly exception counts."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.operators.count_logs import SERIES_KEY

_WEEKS_PER_YEAR = 365.25 / 7
# Ridge penalties for the level, trend and two seasonal terms. They shrink a short series' forecast toward its level.
_PENALTY = np.diag([0.0, 1.0, 1.0, 1.0])


def forecast_weeks(
    series: DataFrame, first_week: date, weeks: int = 8, min_weeks: int = 8
) -> DataFrame:
    """Forecast each `weekly_series` for the Mondays starting at `first_week`, joining the `actual` value if known.

    Each series is fitted separately and needs at least `min_weeks` of history before `first_week`. The model has
    a level, a trend and yearly seasonality on a log scale, and uses robust regression to downweight one-week spikes.
    """

    def forecast_series(key: tuple[pa.Scalar, ...], history: pa.Table) -> pa.Table:
        future_weeks = np.arange(
            weeks if history.num_rows >= min_weeks else 0, dtype=np.int32
        )
        history = history.sort_by("week")
        log_counts = np.log1p(np.maximum(history["exceptions"].to_numpy(), 0))
        log_forecast = _design_matrix(future_weeks) @ _fit_huber_regression(
            _design_matrix(history["week"].to_numpy()), log_counts
        )
        key_cols = {
            name: pa.repeat(value, len(future_weeks))
            for name, value in zip(SERIES_KEY, key)
        }
        return pa.table(
            {
                **key_cols,
                "week": future_weeks,
                "forecast": np.expm1(np.maximum(log_forecast, 0)),
            }
        )

    start = F.lit(first_week)
    past_weeks = series.filter(F.col("week_start") < start)
    return (
        past_weeks.select(
            *SERIES_KEY,
            (F.date_diff("week_start", start) / 7).alias("week"),
            "exceptions",
        )
        .groupBy(*SERIES_KEY)
        .applyInArrow(
            forecast_series,
            "source_name string, qc_rule_no int, week int, forecast double",
        )
        .select(
            *SERIES_KEY,
            F.date_add(start, F.col("week") * 7).alias("week_start"),
            "forecast",
        )
        .join(
            series.withColumnRenamed("exceptions", "actual"),
            [*SERIES_KEY, "week_start"],
            "left",
        )
    )


def _design_matrix(weeks: np.ndarray) -> np.ndarray:
    years = weeks / _WEEKS_PER_YEAR
    return np.column_stack(
        [
            np.ones_like(years),
            years,
            np.sin(2 * np.pi * years),
            np.cos(2 * np.pi * years),
        ]
    )


def _fit_huber_regression(
    features: np.ndarray, targets: np.ndarray, num_iterations: int = 4
) -> np.ndarray:
    """Fit a Huber regression using iteratively reweighted least squares (IRLS)."""
    residuals = targets - np.median(targets)
    for _ in range(num_iterations):
        threshold = 2 * np.median(np.abs(residuals)) + 1e-9
        weighted = features.T * (threshold / np.maximum(np.abs(residuals), threshold))
        coefficients = np.linalg.solve(
            weighted @ features + _PENALTY, weighted @ targets
        )
        residuals = targets - features @ coefficients
    return coefficients
