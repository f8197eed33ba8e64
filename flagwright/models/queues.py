"""Sorting failing cases into work queues by the mix of rules that they fail."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.operators.exceptions import filter_failed_rows
from flagwright.operators.runs import CASE_KEY
from flagwright.scaling import collect_bounded
from flagwright.workspace import materialize

_MAX_INIT_ATTEMPTS = 10


def cluster_failures(results: DataFrame, queues: int = 6, seed: int = 1) -> DataFrame:
    """Give each failing case a `cluster_no`, by k-means on each rule's share of the case's `failures`.

    The model is fitted on the distinct profiles, weighted by their cases.
    """
    cases = materialize(
        filter_failed_rows(results)
        .filter(F.col("case_id").isNotNull())
        .groupBy(*CASE_KEY, "qc_rule_no")
        .agg(F.count_distinct("record_id").alias("records"))
        .groupBy(*CASE_KEY)
        .agg(
            F.sum("records").alias("failures"),
            F.map_from_entries(F.collect_list(F.struct("qc_rule_no", "records"))).alias(
                "by_rule"
            ),
        )
    )
    failed_rules = cases.select(F.explode(F.map_keys("by_rule"))).distinct()
    rules = sorted(rule for (rule,) in collect_bounded(failed_rules, of="rules"))
    if len(rules) < 2 or queues < 2:
        return cases.select(*CASE_KEY, "failures", F.lit(0).alias("cluster_no"))

    shares = F.transform(
        F.lit(rules),
        lambda rule: F.coalesce(F.col("by_rule")[rule], F.lit(0)) / F.col("failures"),
    )
    profiles = materialize(cases.groupBy(shares.alias("shares")).count())
    model = _fit_without_empty_clusters(
        profiles.withColumn("features", array_to_vector("shares")), queues, seed
    )
    assigned = model.transform(cases.withColumn("features", array_to_vector(shares)))
    return assigned.select(
        *CASE_KEY, "failures", F.col("prediction").alias("cluster_no")
    )


def _fit_without_empty_clusters(
    profiles: DataFrame, queues: int, seed: int
) -> KMeansModel:
    """On very few profiles a quick start can leave a cluster unused; start again more carefully if so."""
    for attempt in range(_MAX_INIT_ATTEMPTS):
        init_steps = 2 * queues if attempt else 2
        learner = KMeans(
            k=queues,
            weightCol="count",
            seed=seed + attempt,
            initSteps=init_steps,
            maxIter=50,
            tol=5e-3,
        )
        model = learner.fit(profiles)
        used = sum(size > 0 for size in model.summary.clusterSizes)
        if used == min(queues, sum(model.summary.clusterSizes)):
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_INIT_ATTEMPTS} starts"
    )
