"""Exact substring deduplication using a sharded suffix array, sorted by bucket-pointer refinement.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* is its minimizer: the q-gram with the smallest
hash. Identical windows have the same anchor, so the suffix array can be sharded by anchor. Consecutive windows usually
share an anchor and are shuffled together as one *run*, which keeps the shuffles smaller than the input text.

1. Shuffle only the anchors. A run with a unique anchor is already in a singleton bucket. Exact duplicate texts count
   once here: in all but the earliest, every window is marked as a duplicate and skips the remaining steps.
2. Slice the remaining runs from their texts and deduplicate them. Runs whose anchor is too frequent for one shard are
   re-anchored using longer q-grams.
3. Sort each shard's suffixes by bucket-pointer refinement (Schürmann and Stoye, 2007), up to the window length.
   The earliest window in each final bucket is the first occurrence, and all others are duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwright.llm.batches import (
    is_run_start,
    build_list_array,
    make_text_udf,
    iter_text_batches,
    expand_ranges,
    records,
)
from flagwright.llm.frames import (
    prepare_lookup,
    document_identity,
    document_sort_key,
    join_lookup,
)
from flagwright.llm.suffixes import anchored_runs, bucket_pointers
from flagwright.skew import HotKeys
from flagwright.sources.tables import union_by_name
from flagwright.workspace import materialize

_RUNS_SCHEMA = "array<struct<anchor:long, start:int, windows:int, recurs:boolean>>"
_SPANS_SCHEMA = "array<struct<start:int, end:int>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Add `removed`, the maximal (`start`, `end`) byte spans of duplicate text, and `kept`, the remaining bytes.

    A byte is removed if it is part of a substring of `min_bytes` UTF-8 bytes that also starts earlier, either in a
    document with a smaller `doc_id` or in the same document. Substrings are matched against the original input and
    never span documents. `kept` is binary because a span may end mid-character. `shard_bytes` only affects partitioning.

    Null text is treated as empty. Null IDs sort last, and different texts with the same ID are ordered by hash. Rows
    with the same ID and text count as one document and get the same result. Empty input returns an empty DataFrame.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte")
    texts_df = docs.select(document_identity().alias("doc"), "text")
    window_count = (F.octet_length("text") - min_bytes + 1).alias("windows")
    digests_df = materialize(
        texts_df.select("doc", _digest(), window_count).filter(F.col("windows") > 0)
    )
    first_docs_df = digests_df.groupBy("digest").agg(
        F.min(document_sort_key(F.col("doc")))["doc"].alias("doc")
    )
    candidates_df = materialize(
        _find_candidate_runs(texts_df, min_bytes)
        .join(first_docs_df, "digest")
        .drop("digest")
    )
    first_runs_df = _first_occurrence_runs(
        _slice_distinct_runs(texts_df.join(candidates_df, "doc"), min_bytes),
        min_bytes,
        shard_bytes,
    )

    duplicates_df = (
        digests_df.join(first_docs_df, "doc", "left_anti")
        .select("doc", F.lit(0).alias("start"), "windows")
        .distinct()
    )
    runs_df = (
        candidates_df.select("doc", F.inline("runs"))
        .drop("anchor")
        .unionByName(duplicates_df)
    )
    runs_df = runs_df.withColumn("original", F.lit(False)).unionByName(
        first_runs_df.withColumn("original", F.lit(True))
    )
    doc_runs_df = runs_df.groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows", "original")).alias("runs")
    )

    def compute_spans(runs: pa.Array) -> pa.Array:
        return _repeated_spans(runs, min_bytes)

    removals_df = materialize(
        doc_runs_df.select(
            "doc", F.arrow_udf(compute_spans, _SPANS_SCHEMA)("runs").alias("removed")
        )
    )
    annotated_df = join_lookup(docs, document_identity(), removals_df)
    annotated_df = annotated_df.withColumn(
        "removed", F.coalesce("removed", F.array().cast(_SPANS_SCHEMA))
    )
    text = F.coalesce("text", F.lit(""))
    retained_slices = _slice_bytes(
        text,
        F.array_prepend("removed.end", 0),
        F.array_append("removed.start", F.octet_length(text)),
    )
    return annotated_df.withColumn(
        "kept", F.array_join(retained_slices.cast("array<string>"), "").cast("binary")
    )


def _anchor_lengths(min_bytes: int) -> list[int]:
    """Return anchor lengths from a third of a window to a full window, where only identical windows share an anchor."""
    lengths = [math.ceil(min_bytes / 3)]
    while lengths[-1] < min_bytes:
        lengths.append(min_bytes - (min_bytes - lengths[-1]) // 4)
    return lengths


def _extract_runs(column: str, min_bytes: int, gram_bytes: int) -> Column:
    return make_text_udf(
        partial(anchored_runs, window_bytes=min_bytes, gram_bytes=gram_bytes),
        _RUNS_SCHEMA,
    )(column)


def _digest() -> Column:
    """Return a 128-bit hash of the `text` column."""
    return F.struct(
        F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low")
    ).alias("digest")


def _find_candidate_runs(texts_df: DataFrame, min_bytes: int) -> DataFrame:
    """For each text `digest`, return the `runs` whose anchor also occurs elsewhere in that text or in another."""

    def explode_runs(df: DataFrame) -> DataFrame:
        runs = _extract_runs("text", min_bytes, _anchor_lengths(min_bytes)[0])
        doc_runs_df = df.select(
            _digest(), F.hash("doc").alias("salt"), runs.alias("runs")
        )
        return doc_runs_df.select("digest.*", "salt", F.inline("runs"))

    # Anchors that are hot in the sample are assumed to recur, so their runs can be salted across tasks.
    hot_keys = HotKeys.find(
        explode_runs(texts_df.sample(0.01, seed=0)), ["anchor"], sample_share=1.0
    )
    runs_df = explode_runs(texts_df).withColumn(
        "recurs", F.col("recurs") | hot_keys.holds_row()
    )
    runs_df = runs_df.withColumn("salt", F.when(hot_keys.holds_row(), F.col("salt")))
    window_spec = Window.partitionBy("anchor", "salt")
    position_hash = F.xxhash64("low", "start")
    return (
        runs_df.withColumn(
            "shared",
            F.min(position_hash).over(window_spec)
            != F.max(position_hash).over(window_spec),
        )
        .filter(F.col("shared") | F.col("recurs"))
        .groupBy(F.struct("high", "low").alias("digest"))
        .agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("runs"))
    )


def _slice_distinct_runs(
    df: DataFrame, min_bytes: int, offset: Column | int = 0
) -> DataFrame:
    """Slice `runs` from each `text`, which starts at `offset` in its `doc`. Deduplicate them, keeping the earliest."""
    ends = F.transform(
        "runs", lambda run: run["start"] + run["windows"] + min_bytes - 1
    )
    run_slices = F.arrays_zip(
        F.col("runs").alias("run"),
        _slice_bytes(F.col("text"), F.col("runs.start"), ends).alias("bytes"),
    )
    sort_key = F.struct(
        document_sort_key(F.col("doc")).alias("senior"),
        (F.col("run.start") + offset).alias("start"),
    )
    return (
        df.select("*", F.inline(run_slices))
        .groupBy(F.col("run.anchor").alias("anchor"), "bytes")
        .agg(F.min(sort_key).alias("origin"))
        .select(
            "anchor", F.col("bytes").alias("text"), "origin.senior.doc", "origin.start"
        )
    )


def _split_skewed_anchors(
    runs_df: DataFrame, min_bytes: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Re-anchor runs so no anchor exceeds the shard size, preserving windows and keeping identical ones together."""
    for gram_bytes in _anchor_lengths(min_bytes)[1:]:
        runs_df = materialize(runs_df)
        sizes_df = runs_df.groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
        skewed_anchors_df = prepare_lookup(sizes_df.filter(F.col("size") > shard_bytes))
        if skewed_anchors_df.isEmpty():
            yield runs_df
            return
        yield runs_df.join(skewed_anchors_df, "anchor", "left_anti")
        skewed_runs_df = runs_df.join(
            skewed_anchors_df, "anchor", "left_semi"
        ).withColumn("runs", _extract_runs("text", min_bytes, gram_bytes))
        runs_df = _slice_distinct_runs(skewed_runs_df, min_bytes, offset=F.col("start"))
    yield materialize(runs_df)


def _first_occurrence_runs(
    runs_df: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return (`doc`, `start`, `windows`) for each range of consecutive windows with no earlier occurrence."""
    runs_df = union_by_name(_split_skewed_anchors(runs_df, min_bytes, shard_bytes))
    num_shards = math.ceil(
        (runs_df.agg(F.sum(F.length("text"))).first()[0] or 1) / shard_bytes
    )

    def find_first_occurrences(shard: pa.Table) -> pa.Table:
        return _first_occurrences_in_shard(shard, min_bytes)

    sharded_df = runs_df.select(
        F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard"),
        "text",
        "doc.*",
        "start",
    )
    first_runs_df = sharded_df.groupBy("shard").applyInArrow(
        find_first_occurrences, "doc_id long, variant long, start int, windows int"
    )
    return first_runs_df.select(
        F.struct("doc_id", "variant").alias("doc"), "start", "windows"
    )


def _first_occurrences_in_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    shard = shard.sort_by(
        [("doc_id", "ascending"), ("variant", "ascending")]
    ).combine_chunks()
    (texts,) = iter_text_batches(shard["text"].chunk(0), shard["text"].nbytes)
    doc_columns = (
        shard["doc_id"].is_null(),
        shard["doc_id"].fill_null(0),
        shard["variant"],
    )
    doc_rank = np.logical_or.reduce(
        [is_run_start(column.to_numpy()) for column in doc_columns]
    ).cumsum()

    run_idx, suffix_offsets = expand_ranges(
        texts.offsets[:-1], texts.offsets[1:] - min_bytes + 1
    )
    positions = ((doc_rank << 32) + shard["start"].to_numpy() - texts.offsets[:-1])[
        run_idx
    ] + suffix_offsets
    buckets = bucket_pointers(texts.data, min_bytes)[suffix_offsets]
    min_positions = np.full(len(texts.data), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, buckets, positions)

    first_occurrences = np.flatnonzero(positions == min_positions[buckets])
    run_starts = np.flatnonzero(
        is_run_start(positions[first_occurrences] - np.arange(len(first_occurrences)))
    )
    starts = positions[first_occurrences[run_starts]] & 0xFFFFFFFF
    window_counts = np.diff(run_starts, append=len(first_occurrences))
    return (
        shard.select(["doc_id", "variant"])
        .take(run_idx[first_occurrences[run_starts]])
        .append_column("start", pa.array(starts, pa.int32()))
        .append_column("windows", pa.array(window_counts, pa.int32()))
    )


def _repeated_spans(runs: pa.Array, min_bytes: int) -> pa.Array:
    """Return each document's byte spans covered by candidate windows that are not first occurrences."""
    starts, window_counts, is_original = (
        field.to_numpy(zero_copy_only=False) for field in runs.flatten().flatten()
    )
    starts = starts + (runs.value_parent_indices().to_numpy().astype(np.int64) << 32)
    ends = starts + window_counts
    boundaries = np.sort(np.concatenate([starts, ends]))

    def is_covered(run_mask: np.ndarray) -> np.ndarray:
        num_started, num_ended = (
            np.searchsorted(np.sort(endpoints[run_mask]), boundaries, "right")
            for endpoints in (starts, ends)
        )
        return num_started > num_ended

    duplicate_idx = np.flatnonzero(is_covered(~is_original) & ~is_covered(is_original))
    span_starts = boundaries[duplicate_idx]
    span_ends = boundaries[duplicate_idx + 1] + min_bytes - 1
    is_new_span = np.ones(len(span_starts), bool)
    is_new_span[1:] = span_starts[1:] > span_ends[:-1]
    span_starts = span_starts[is_new_span]
    span_ends = span_ends[np.roll(is_new_span, -1)]
    return build_list_array(
        span_starts >> 32,
        records(start=span_starts & 0xFFFFFFFF, end=span_ends & 0xFFFFFFFF),
        len(runs),
    )


def _slice_bytes(text: Column, starts: Column, ends: Column) -> Column:
    """Slice byte ranges from a text. The bytes are bound to a lambda variable so Spark does not copy them per range."""

    def slice_ranges(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )

    return F.transform(F.array(text.cast("binary")), slice_ranges)[0]
