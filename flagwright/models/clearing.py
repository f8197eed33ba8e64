"""Estimate how long flags take to clear, using a Markov chain of case transitions between rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.operators.episodes import case_timeline_window, build_case_observations
from flagwright.operators.exceptions import is_failed


def estimate_runs_to_clear(history: DataFrame) -> DataFrame:
    """Estimate `expected_runs` until a flagged case clears, per vendor and rule; null if it may never clear.

    A case's state in a run is its lowest failed rule number. Spark aggregates the transition counts, then each
    vendor's chain is solved exactly in one task. The transition matrix has at most one row and column per rule.
    """
    state = F.min(F.when(is_failed(), F.col("qc_rule_no"))).alias("state")
    return (
        build_case_observations(history, state)
        .withColumn(
            "next_state",
            F.when(F.col("continues"), F.lead("state").over(case_timeline_window())),
        )
        .where(F.col("state").isNotNull() & F.col("next_run").isNotNull())
        .groupBy("vendor_id", "state", "next_state")
        .agg(F.count("*").alias("moves"))
        .groupBy("vendor_id")
        .applyInPandas(
            _solve_markov_chain,
            "vendor_id string, qc_rule_no int, moves bigint, clear_share double, expected_runs double",
        )
    )


def _solve_markov_chain(moves: pd.DataFrame) -> pd.DataFrame:
    states, src_idx = np.unique(moves["state"], return_inverse=True)
    dst_idx = pd.Index(states).get_indexer(moves["next_state"])
    counts = moves["moves"].to_numpy()
    is_cleared = moves["next_state"].isna().to_numpy()
    is_absorbed = dst_idx < 0
    totals = np.bincount(src_idx, counts)
    transition_matrix = np.zeros((len(states), len(states)))
    transition_matrix[src_idx[~is_absorbed], dst_idx[~is_absorbed]] = (
        counts / totals[src_idx]
    )[~is_absorbed]

    # Expected time to absorption is infinite for any state that can reach a state with no path to absorption.
    is_finite = ~_can_reach(
        transition_matrix,
        ~_can_reach(transition_matrix, np.bincount(src_idx, is_absorbed) > 0),
    )
    # A transition to a state with no observed outgoing transitions costs one more run than clearing directly.
    cost = 1 + np.bincount(src_idx, counts * (is_absorbed & ~is_cleared)) / totals
    expected_runs = np.full(len(states), np.nan)
    expected_runs[is_finite] = np.linalg.solve(
        np.eye(is_finite.sum()) - transition_matrix[np.ix_(is_finite, is_finite)],
        cost[is_finite],
    )
    return pd.DataFrame(
        {
            "vendor_id": moves["vendor_id"].iloc[0],
            "qc_rule_no": states,
            "moves": totals.astype("int64"),
            "clear_share": np.bincount(src_idx, counts * is_cleared) / totals,
            "expected_runs": expected_runs,
        }
    )


def _can_reach(transition_matrix: np.ndarray, targets: np.ndarray) -> np.ndarray:
    while ((expanded := targets | (transition_matrix @ targets > 0)) != targets).any():
        targets = expanded
    return targets
