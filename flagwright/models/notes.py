"""Classify free-text reviewer notes by QC rule."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.scaling import collect_bounded


def suggest_rules(
    results: DataFrame, first_scored_batch: str, num_buckets: int = 1 << 16
) -> DataFrame:
    """Predict `suggested_rule_no` for rows with a note but no rule number, using bag-of-words naive Bayes.

    The model is trained on batches before `first_scored_batch`. Later rows that already have a rule are also
    scored, so the model can be evaluated. Term counts are binary, so that one very long note does not outweigh
    the others. Words are hashed into `num_buckets` buckets, so none are dropped regardless of vocabulary size,
    and the model has one feature per non-empty bucket.
    """
    rule = F.col("qc_rule_no")
    batch = F.col("batch_id")
    notes_df = results.filter(F.trim("reviewer_note") != "")
    training_df = notes_df.filter((rule > 0) & (batch < first_scored_batch))
    scoring_df = notes_df.filter(
        rule.isNull() | ((rule > 0) & (batch >= first_scored_batch))
    )
    scoring_df = scoring_df.select(
        "record_id", "qc_rule_no", "reviewer_note"
    ).distinct()

    words = F.regexp_extract_all(
        F.lower("reviewer_note"), F.lit(r"[\p{L}\p{M}\p{N}]+|\S"), 0
    )
    words = F.transform(
        words, lambda word: F.pmod(F.xxhash64(word), F.lit(num_buckets)).cast("string")
    ).alias("words")
    rules = sorted(
        rule_no
        for (rule_no,) in collect_bounded(
            training_df.select(rule).distinct(), of="rules"
        )
    )
    if len(rules) < 2:
        return scoring_df.withColumn(
            "suggested_rule_no", F.lit(min(rules, default=None)).cast("int")
        )

    examples = training_df.select(
        words, (F.array_position(F.lit(rules), rule) - 1).alias("label")
    )
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=num_buckets, binary=True
    )
    model = Pipeline(stages=[vectorizer, NaiveBayes(smoothing=0.3)]).fit(examples)
    predictions = model.transform(scoring_df.select("*", words))
    return predictions.select(
        *scoring_df.columns,
        F.lit(rules)[F.col("prediction").cast("int")].alias("suggested_rule_no"),
    )
