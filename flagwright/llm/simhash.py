"""SimHash near-duplicate detection using an inverted index of positional bytes with count filtering.

A fingerprint consists of eight (position, byte) terms. Fingerprints within Hamming distance `d` share at least `8 - d`
terms, so their first `k` shared terms fall within the first `k + d` positions. A posting list that is too long for
pairwise comparison is therefore intersected with the lists for subsequent positions until it is short enough. Within
each short list, pairs with fewer than `8 - d` shared terms are dropped and the rest are verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwright.llm.batches import TextBatch, make_text_udf
from flagwright.llm.frames import (
    prepare_lookup,
    document_identity,
    document_sort_key,
    unused_column_name,
)
from flagwright.operators.components import find_connected_components
from flagwright.skew import HotKeys, salted_join
from flagwright.sources.tables import union_by_name
from flagwright.workspace import materialize

_POSITIONS = 8
_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
# A posting list is keyed by a bitmask of its positions and the byte values at those positions.
_POSTING_LIST_KEY = ["mask", "bytes"]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A-Z is lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in the XXH64 hash of more than
    half of the shingles, including duplicates. Text with fewer than `shingle_words` words forms a single shingle.
    Null or blank text returns 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, its `fingerprint` and the `component_id` of its near-duplicate group.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is identified by its
    smallest document ID. Null and blank texts have fingerprint 0 and are linked as usual. Rows with a null ID are also
    linked, but a component containing only such rows has a null `component_id`. Duplicate rows are preserved, sharing
    an ID does not link rows, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints_df, members_df = _group_fingerprints(docs, shingle_words, max_distance)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("senior.doc.doc_id").alias("component_id")
    )
    lookup_df = salted_join(
        members_df.select("fingerprint", "root"),
        component_ids_df,
        HotKeys.find(members_df, ["root"]),
    )
    rows_df = fingerprints_df.select("doc.doc_id", "fingerprint")
    return salted_join(
        rows_df, lookup_df, HotKeys.find(rows_df, ["fingerprint"])
    ).select(*rows_df.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `near_duplicate_groups`.

    The row with the smallest ID is kept, with nulls last. Ties are broken by text hash and then by the other columns,
    so exact duplicate rows are also deduplicated. Null and blank texts belong to the same group.
    """
    _, members_df = _group_fingerprints(docs, shingle_words, max_distance)
    doc_col = unused_column_name(docs, "doc")
    row_number_col = unused_column_name(docs, "copy")
    representatives_df = (
        members_df.groupBy("root")
        .agg(F.min("senior")["doc"].alias(doc_col))
        .select(doc_col)
    )
    tiebreaker = F.to_json(F.struct(docs.drop("text")["*"]))
    ranked_df = docs.withColumn(doc_col, document_identity())
    ranked_df = ranked_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(doc_col).orderBy(tiebreaker)),
    )
    return (
        ranked_df.filter(F.col(row_number_col) == 1)
        .join(representatives_df, doc_col)
        .drop(doc_col, row_number_col)
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2, max_list_size: int = 128
) -> DataFrame:
    """Return all (`low`, `high`) pairs within Hamming distance `max_distance`, given distinct `fingerprint` values.

    `max_list_size` is the maximum posting list length for pairwise comparison. It only affects partitioning.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(f"The bit distance must be from 0 to {_POSITIONS - 1}")
    postings_df = union_by_name(
        _refine_posting_lists(fingerprints_df, max_distance, max_list_size)
    )
    assigned_tile = F.pmod(F.xxhash64("fingerprint"), "tiles")
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    left_df = postings_df.select(
        *_POSTING_LIST_KEY,
        assigned_tile.alias("tile"),
        F.col("fingerprint").alias("low"),
    )
    right_df = postings_df.select(
        *_POSTING_LIST_KEY,
        F.explode(all_tiles).alias("tile"),
        F.col("fingerprint").alias("high"),
    )
    differing_bits = F.col("low").bitwiseXOR(F.col("high"))
    shared_bytes = sum(
        (F.shiftright(differing_bits, 8 * pos).bitwiseAND(0xFF) == 0).cast("int")
        for pos in range(_POSITIONS)
    )
    return (
        left_df.join(right_df, [*_POSTING_LIST_KEY, "tile"])
        .filter(
            (F.col("low") < F.col("high")) & (shared_bytes >= _POSITIONS - max_distance)
        )
        .filter(F.bit_count(differing_bits) <= max_distance)
        .select("low", "high")
        .distinct()
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct fingerprints with their minimum sort key (`senior`) and component `root`."""
    fingerprints_df = materialize(
        docs.select(
            document_identity().alias("doc"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(document_sort_key(F.col("doc"))).alias("senior")
        )
    )
    roots_df = find_connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints_df, distinct_df.join(
        roots_df, "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))


def _refine_posting_lists(
    fingerprints_df: DataFrame, max_distance: int, max_list_size: int
) -> Iterator[DataFrame]:
    """Yield posting lists by intersection depth, such that every near-duplicate pair shares at least one list.

    A list that is still too long after intersecting on all guaranteed shared bytes is split into multiple `tiles`.
    """
    num_fingerprints = fingerprints_df.count()
    min_shared_bytes = _POSITIONS - max_distance
    postings_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("long").alias("mask"), F.lit(-1).alias("position")
    )
    for depth in range(1, min_shared_bytes + 1):
        next_positions = F.sequence(
            F.col("position") + 1, F.lit(depth + max_distance - 1)
        )
        postings_df = (
            postings_df.withColumn("position", F.explode(next_positions))
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", F.expr("fingerprint & mask"))
        )
        if num_fingerprints > max_list_size * 256**depth and depth < min_shared_bytes:
            # Skip computing list sizes at this depth, since even the average list exceeds the limit.
            continue
        num_tiles = F.ceil(F.count("*") / max_list_size).alias("tiles")
        long_lists_df = prepare_lookup(
            postings_df.groupBy(*_POSTING_LIST_KEY)
            .agg(num_tiles)
            .filter(F.col("tiles") > 1)
        )
        if depth == min_shared_bytes or long_lists_df.isEmpty():
            yield postings_df.join(long_lists_df, _POSTING_LIST_KEY, "left").fillna(
                {"tiles": 1}
            )
            return
        yield postings_df.join(
            long_lists_df, _POSTING_LIST_KEY, "left_anti"
        ).withColumn("tiles", F.lit(1).cast("long"))
        postings_df = materialize(
            postings_df.join(long_lists_df, _POSTING_LIST_KEY, "left_semi")
        )


def _compute_fingerprints(texts: TextBatch, shingle_words: int) -> list[int]:
    return [_compute_simhash(text.split(), shingle_words) for text in texts.lower()]


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        set_bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * set_bit_counts.astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), signed=True)
