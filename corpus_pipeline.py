"""Pipeline that builds a training data mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns, regardless of their names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwright.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    build_training_order,
)
from flagwright.llm.decontamination import drop_contaminated
from flagwright.llm.frames import unused_column_name
from flagwright.llm.languages import drop_unidentified, fit_languages
from flagwright.llm.queries import SCHEDULES, read_table
from flagwright.llm.secret_scan import redact_secrets
from flagwright.llm.simhash import drop_near_duplicates
from flagwright.session import build_session
from flagwright.workspace import materialize, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts it cannot identify with confidence.

    Null texts and texts with no letters are dropped. The filter ignores a row's own `lang` and id, even if null, and
    treats duplicate rows identically. If no row is labelled, all texts containing a letter are kept.
    """
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id (nulls last) per group.

    Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` on affected rows. Other rows, including nulls, pass through unchanged."""
    original_col = unused_column_name(docs, "original")
    redacted = redact_secrets(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in training, with its `epoch` and `words`, sorted by `position`.

    Null and empty texts are excluded. Null counts as a distinct source, and duplicate rows are separate documents.
    """
    return build_training_order(
        plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take `<sf_dir>/documents.parquet` through all stages, and return the mix in training order.

    Between two stages the documents are written as Parquet to the shared scratch folder and read back.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs


def main() -> None:
    """Write the mix as Parquet files whose names sort in training order, then clean up the scratch tables."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument(
        "input", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
