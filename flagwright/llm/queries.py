"""Predefined per-document reports over a directory containing the `documents`, `benchmark` and `labels` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwright.llm.backoff import fit_backoff, score_texts
from flagwright.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from flagwright.llm.decontamination import find_contamination
from flagwright.llm.languages import fit_languages, identify_languages
from flagwright.llm.license_templates import NAME_TEMPLATES
from flagwright.llm.licenses import scan_licenses
from flagwright.llm.quality import evaluate_quality
from flagwright.llm.repeats import remove_repeats
from flagwright.llm.secret_scan import PATTERN_KINDS, find_secrets
from flagwright.llm.simhash import near_duplicate_groups
from flagwright.llm.token_counts import count_tokens
from flagwright.scaling import broadcast_if_small

# Weights at the start, middle and end of training: decreasing, increasing and peaking, with means of 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.5, 1.5))
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses in each document. The `base` columns cover only name matches for the most common licenses."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    name_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in NAME_TEMPLATES]
        ),
    )
    return scanned_df.withColumn("named", name_matches).select(
        "doc_id",
        "n_words",
        _size("named").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and `positions` in the training mix, ordered by first position."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    positions = F.col("visits.position").alias("positions")
    report_df = plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", positions
    )
    return report_df.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a digest of the matched item IDs."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        _size("hit_words").alias("n_hit"),
        _size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts_df.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the deduplicated text."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _n_bytes(),
        removed_bytes.alias("n_removed"),
        _size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result.

    The trusted corpus consists of the documents labeled high quality and not labeled toxic.
    """
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    trusted_ids_df = labels_df.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    quality_df = evaluate_quality(
        docs, docs.join(broadcast_if_small(trusted_ids_df), "doc_id", "left_semi")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document. The counts and digest cover only the kinds detected by regex alone."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% `held_out` split.

    Documents with a null ID belong to neither split: they are excluded from training and their `held_out` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions_df = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out backoff language model fitted on the corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_texts(docs, fit_backoff(docs, leave_one_out=True))
    return scored_df.select("doc_id", "n_words", "log_score", "perplexity")


def _size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
