"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search (1994).

Each cursor hashes the block of words at the end of its current window. The shift table gives the distance the cursor
can skip before that block could be the suffix of a pattern. The patterns in the block's suffix bucket are compared
with the text only when the shift is zero.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwright.llm.batches import (
    TextBatch,
    build_list_array,
    find_segment_indices,
    make_text_udf,
    expand_ranges,
    records,
    broadcast_model,
)
from flagwright.llm.frames import unused_column_name, join_lookup, with_struct_fields
from flagwright.llm.words import ALPHANUMERIC, WordBatch
from flagwright.sources.tables import union_by_name
from flagwright.workspace import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEARCH_RESULT_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
# Words scanned per cursor. The search over a batch is vectorized across many cursors.
_LANE_WORDS = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    pattern_bytes: int = 32 << 20,
) -> DataFrame:
    """Add `n_words`, `hit_words` (sorted zero-based indices), `item_ids` (sorted matching IDs) and `contaminated`.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Each n-gram of `window_words` words in an item is a pattern; a shorter item is a
    single pattern. A word is a hit if it is part of a pattern match. Patterns are broadcast in shards of about
    `pattern_bytes`, based on their measured size; each shard requires one pass over the texts.

    Null and empty texts have no words in either input. Benchmark rows with the same ID form one item; an item with a
    null ID produces hits but is omitted from `item_ids`. Duplicate documents get the same result. An empty benchmark
    produces no hits, and an empty corpus produces empty output.
    """
    patterns = materialize(_build_patterns(benchmark, window_words))
    total_bytes = (
        patterns.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "pattern")))
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / pattern_bytes)
    first_shard, *other_shards = (
        patterns.filter(F.pmod(F.xxhash64("*"), F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    results = _search(docs, first_shard)
    if other_shards:
        results = _merge_hits(
            results, [_hits_by_text(docs, shard) for shard in other_shards]
        )
    return results.withColumn("contaminated", F.size("hit_words") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows flagged by `find_contamination`. Other rows, including null and empty texts, are kept unchanged."""
    packed_docs = docs.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(packed_docs, benchmark, window_words)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def _build_patterns(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct word n-grams of each benchmark item as space-separated strings."""
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0).alias("words")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), words)
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id",
            F.array_join(F.slice("words", "start", window_words), " ").alias("pattern"),
        )
        .distinct()
    )


def _search(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    searcher = broadcast_model(docs.sparkSession, _ShardSearcher(patterns.toArrow()))
    return with_struct_fields(
        docs,
        make_text_udf(
            lambda texts: searcher.value.search(texts), _SEARCH_RESULT_SCHEMA
        )("text"),
    )


def _digest() -> Column:
    return F.sha2("text", 256)


def _hits_by_text(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    hits = _search(docs.select("text"), patterns).filter(F.size("hit_words") > 0)
    return materialize(
        hits.select(_digest().alias("digest"), "hit_words", "item_ids").distinct()
    )


def _merge_hits(results: DataFrame, shard_hits: list[DataFrame]) -> DataFrame:
    """Merge the hits from the remaining shards into the first shard's results."""
    hits_col = unused_column_name(results, "more")
    columns = ("hit_words", "item_ids")
    hits_agg = F.struct(
        *(F.flatten(F.collect_list(column)).alias(column) for column in columns)
    )
    joined = join_lookup(
        results,
        _digest(),
        materialize(
            union_by_name(shard_hits).groupBy("digest").agg(hits_agg.alias(hits_col))
        ),
    )
    merged = {
        column: F.array_union(column, F.coalesce(F.col(hits_col)[column], column))
        for column in columns
    }
    return joined.withColumns(
        {column: F.sort_array(values) for column, values in merged.items()}
    ).drop(hits_col)


class WuManber:
    """Wu-Manber shift table and suffix buckets for equal-length patterns, given as rows of word IDs."""

    def __init__(self, patterns: np.ndarray):
        self.patterns, (num_patterns, self.length) = patterns, patterns.shape
        self.block = min(3, math.ceil(self.length / 2))
        self.bits = min(max((32 * num_patterns).bit_length(), 16), 24)
        word_ids = patterns.ravel()
        starts = self.length * np.arange(num_patterns)
        self.shifts = np.full(
            1 << self.bits,
            self.length - self.block + 1,
            np.min_scalar_type(self.length),
        )
        for end in range(self.block - 1, self.length):
            self.shifts[self._slots(word_ids, starts + end)] = self.length - 1 - end
        buckets = self._buckets(word_ids, starts)
        self.members = np.argsort(buckets)
        self.buckets = buckets[self.members]

    def occurrences(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and pattern indices of matches in `word_ids`, in the order they are found."""
        cursors = np.arange(self.length - 1, len(word_ids), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(word_ids))
        while len(cursors):
            shifts = self.shifts[self._slots(word_ids, cursors)]
            if not shifts.all():
                yield self._confirm(word_ids, cursors[shifts == 0] - self.length + 1)
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]

    def _confirm(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets = self._buckets(word_ids, starts)
        window_indices, member_indices = expand_ranges(
            np.searchsorted(self.buckets, buckets),
            np.searchsorted(self.buckets, buckets, "right"),
        )
        starts = starts[window_indices]
        pattern_rows = self.members[member_indices]
        is_match = (
            word_ids[starts[:, None] + np.arange(self.length)]
            == self.patterns[pattern_rows]
        ).all(axis=1)
        return starts[is_match], pattern_rows[is_match]

    def _buckets(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Key each window by its suffix hash and prefix hash. The prefix keeps buckets small for common suffixes."""
        return self._slots(
            word_ids, starts + self.length - 1
        ) << self.bits | self._slots(word_ids, starts + self.block - 1)

    def _slots(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + word_ids[ends - offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)


class _ShardSearcher:
    """Searcher for one pattern shard. Uses one matcher per length so that short patterns do not limit every shift."""

    def __init__(self, shard: pa.Table):
        patterns = shard.group_by("pattern").aggregate([("item_id", "distinct")])
        words = pc.split_pattern(patterns["pattern"].combine_chunks(), " ")
        encoded = words.flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy() + 1
        offsets = words.offsets.to_numpy()
        self.vocabulary = {
            word.encode(): word_id
            for word_id, word in enumerate(encoded.dictionary.to_pylist(), 1)
        }
        self.items = patterns["item_id_distinct"].combine_chunks()
        self.tables = []
        for length in np.unique(np.diff(offsets)):
            pattern_ids = np.flatnonzero(np.diff(offsets) == length)
            self.tables.append(
                (
                    pattern_ids,
                    WuManber(word_ids[offsets[pattern_ids, None] + np.arange(length)]),
                )
            )

    def search(self, texts: TextBatch) -> pa.Array:
        """Return the word count, matched word indices and matched item IDs for each text."""
        words = WordBatch.of(texts.lower(), ALPHANUMERIC)
        word_ids = words.ids(self.vocabulary)
        is_hit = np.zeros(len(word_ids), bool)
        patterns_by_text = defaultdict(set)
        for pattern_ids, matcher in self.tables:
            for starts, pattern_rows in matcher.occurrences(word_ids):
                text_indices = find_segment_indices(words.offsets, starts)
                in_bounds = starts + matcher.length <= words.offsets[text_indices + 1]
                is_hit[starts[in_bounds, None] + np.arange(matcher.length)] = True
                for text_idx, pattern_id in zip(
                    text_indices[in_bounds].tolist(),
                    pattern_ids[pattern_rows[in_bounds]].tolist(),
                ):
                    patterns_by_text[text_idx].add(pattern_id)
        item_ids: list[list[str]] = [[] for _ in range(len(texts))]
        for text_idx, matched_patterns in patterns_by_text.items():
            item_ids[text_idx] = sorted(
                self.items.take(list(matched_patterns)).flatten().unique().to_pylist()
            )
        hits = np.flatnonzero(is_hit)
        text_indices = find_segment_indices(words.offsets, hits)
        return records(
            n_words=words.counts(),
            hit_words=build_list_array(
                text_indices, hits - words.offsets[text_indices], len(texts)
            ),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )
