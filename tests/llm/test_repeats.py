"""Test substring deduplication with a sharded suffix array against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagwright.llm.queries import repeated_passages
from flagwright.llm.repeats import remove_repeats
from flagwright.llm.suffixes import bucket_pointers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    make_corpus_with_ids,
)
from tests.support import assert_rows_equal, records


def reference_repeat_removal(texts, length):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], retained_bytes


@settings(max_examples=300)
@given(st.text("ab", max_size=200) | st.text("abcé", max_size=60), st.integers(1, 40))
def test_bucket_pointers_order_suffixes_by_their_leading_bytes(text, depth):
    data = text.encode()
    pointers = bucket_pointers(data, depth)
    buckets = sorted(
        {
            (data[start : start + depth], pointers[start])
            for start in range(len(data) - depth + 1)
        }
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1]
        for prev, curr in zip(buckets, buckets[1:])
    )


def test_report_matches_reference_repeat_removal(spark, tmp_path):
    passage = generate_text(1, 60, "ab cd ef gh ij")
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"<{passage[:99]}>",
        f"<{passage[5:105]}>",
        passage[:50],
        passage[50:100],
    ]
    texts += ["é" * 50, "é" * 51, "q" * 100, "r" * 101, "xy" * 200_000]
    texts.append(f"{generate_text(2, 230_000)} {passage} {generate_text(2, 99)}")
    texts += [row.text for row in records("sf0.001", "documents")]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = [len((text or "").encode()) for text in texts]
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in enumerate(
            reference_repeat_removal(texts, 100)
        )
    ]
    assert_rows_equal(repeated_passages(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(1, 1 << 18), (12, 1 << 18), (16, 200), (100, 2000)]
)
def test_handles_skewed_anchors_and_periodic_text(spark, length, shard_bytes):
    rng = random.Random(length)
    line = generate_text(1, 12)
    passage = generate_text(2, 40)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(60)]
    texts += [generate_text(seed, 2) * rng.randint(1, 40) for seed in range(40)]
    for seed in range(200):
        texts.append(
            generate_text(seed % 70, rng.randint(0, 12))
            + rng.choice([line, passage])
            + generate_text(seed % 30, 9)
        )
    rng.shuffle(texts)
    result = remove_repeats(make_corpus(spark, texts), length, shard_bytes).select(
        "doc_id", "removed", "kept"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, *row)
            for doc_id, row in enumerate(reference_repeat_removal(texts, length))
        ],
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "first"),
        (5, "first"),
        (5, "first"),
        (6, "second"),
        (-1, "second"),
        (None, "third"),
    ]
    expected_bytes = [b"", b"first", b"first", b"", b"second", b"third"]
    result = remove_repeats(make_corpus_with_ids(spark, rows), 5)
    assert_rows_equal(
        result.drop("removed"),
        [(*row, retained_bytes) for row, retained_bytes in zip(rows, expected_bytes)],
    )


def test_shared_substring_is_retained_once_across_texts_with_same_id(spark):
    result = remove_repeats(
        make_corpus_with_ids(spark, [(1, "shared1"), (1, "shared2")]), 6
    )
    assert sorted(len(row.kept) for row in result.collect()) == [1, 7]
