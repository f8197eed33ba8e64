"""Logistic regression on categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.workspace import materialize


def with_probability(
    scoring_df: DataFrame,
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Train on `training_df` to predict the boolean `label_col`, and add its `probability` to `scoring_df`.

    Identical examples are aggregated into one weighted row, so the solver iterates over distinct
    combinations instead of the full dataset. Null is treated as its own category, and categories
    not seen in training do not contribute to the score.
    """
    string_cols = {
        f"{name}_text": F.coalesce(F.col(name).cast("string"), F.lit("<null>"))
        for name in feature_cols
    }
    examples = materialize(
        training_df.groupBy(
            *feature_cols, F.col(label_col).cast("double").alias("label")
        ).count()
    )
    total, positives = examples.select(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if not total or positives in (0, total):
        return scoring_df.withColumn(
            "probability", F.lit(((positives or 0) + 1) / ((total or 0) + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(string_cols), outputCol="features", numFeatures=1 << 14
    )
    # L2 regularization acts as a standard normal prior on each coefficient, and weakens as the training set grows.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / total,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(examples.withColumns(string_cols)))
    predictions = model.transform(hasher.transform(scoring_df.withColumns(string_cols)))
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )
