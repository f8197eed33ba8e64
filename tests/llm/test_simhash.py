"""Tests for SimHash grouping against a brute-force, all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from flagwright.llm.queries import simhash_groups
from flagwright.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from flagwright.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    generate_text,
    split_on_whitespace,
    make_corpus_with_ids,
)
from tests.support import assert_rows_equal, records


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(hashes)) << (63 - i)
        for i, bits in enumerate(zip(*hashes))
    )


def reference_groups(texts):
    fingerprints, component_ids = [reference_fingerprint(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2 and component_ids[
            i
        ] != component_ids[j]:
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def test_groups_match_brute_force_reference(spark, tmp_path):
    words = generate_text(1, 900).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "two  WORDS",
        "a tie of four",
        generate_text(2, 200_000),
        *(" ".join(words[start : start + 600]) for start in range(0, 300, 2)),
        *(row.text for row in records("sf0.001", "documents")),
    ]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(simhash_groups(spark, str(tmp_path)), reference_groups(texts))


@pytest.mark.parametrize(
    ("distance", "max_list"), [(0, 128), (2, 128), (2, 2), (3, 16)]
)
def test_finds_all_pairs_with_oversized_buckets(spark, distance, max_list):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    flippable_bits = [0, 1, 2, 3, 9, 10, 20, 31, 32, 47, 55, 63]
    values = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5)))
        for _ in range(500)
    }
    values |= {rng.getrandbits(64) for _ in range(300)}
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    expected = [
        pair
        for pair in combinations(signed_values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = local_table(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    assert_rows_equal(
        find_near_duplicate_pairs(fingerprints_df, distance, max_list), expected
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 30) for seed in range(3))
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = make_corpus_with_ids(spark, [*rows, (9, None), (8, " ")])
    expected_groups = [
        (None, 7),
        (7, 7),
        (7, 7),
        (7, 5),
        (5, 5),
        (None, None),
        (None, None),
        (9, 8),
        (8, 8),
    ]
    assert_rows_equal(
        near_duplicate_groups(docs_df).select("doc_id", "component_id"), expected_groups
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(7, text_a), (5, text_b), (None, text_c), (8, " ")],
    )


def test_handles_skew_from_large_duplicate_group(spark):
    docs_df = make_corpus(
        spark, [generate_text(0 if i % 3 == 1 else i + 1, 12) for i in range(6000)]
    )
    group_sizes_df = near_duplicate_groups(docs_df).groupBy("component_id").count()
    assert_rows_equal(group_sizes_df.filter("count > 1"), [(1, 2000)])
