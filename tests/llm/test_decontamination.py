"""Test multi-pattern contamination search against a brute-force n-gram lookup."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from flagwright.llm.decontamination import (
    WuManber,
    drop_contaminated,
    find_contamination,
)
from flagwright.llm.queries import benchmark_contamination
from flagwright.sources.tables import local_table
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, plain_words, generate_text
from tests.support import assert_rows_equal, data_dir, records


def make_benchmark(spark, items):
    return local_table(spark, items, "item_id long, text string")


def reference_search(texts, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(plain_words, texts):
        matched_positions, matched_item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def test_report_matches_reference_search(spark):
    docs = records("sf0.01", "documents")
    items = records("sf0.01", "benchmark")
    matches = reference_search(
        [doc.text for doc in docs], [(item.item_id, item.text) for item in items]
    )
    expected = [
        (
            doc.doc_id,
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc, (n_words, positions, ids) in zip(docs, matches)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize("pattern_bytes", [1 << 20, 600])
def test_finds_items_of_any_length_with_single_or_multiple_shards(spark, pattern_bytes):
    def generate_letter_words(seed, n_words):
        return " ".join(
            generate_text(seed, 3 * n_words, "a b é").replace(" ", "")[:n_words]
        )

    items = [(length, generate_letter_words(length, length)) for length in range(4, 24)]
    items += [
        (1, "Lone"),
        (2, "x, y"),
        (3, "ends here now"),
        (100, "x y"),
        (100, "lone"),
        (None, "unnamed item"),
    ]
    items += [(101, None), (102, "?!"), (103, "z " * 15)]
    texts = [
        *EDGE_CASE_TEXTS,
        "it ends here",
        "now",
        "X-Y LONE",
        "an unnamed item",
        "z " * 300,
        generate_letter_words(0, 450_000),
    ]
    texts += [
        f"{generate_letter_words(seed, seed)} {text} {generate_letter_words(seed + 1, 200)}"
        for seed, (_, text) in enumerate(items, 115)
    ]
    result = find_contamination(
        make_corpus(spark, texts),
        make_benchmark(spark, items),
        pattern_bytes=pattern_bytes,
    )
    expected = [
        (doc_id, *row, bool(row[1]))
        for doc_id, row in enumerate(reference_search(texts, items))
    ]
    assert_rows_equal(result.drop("text"), expected)


def test_shift_table_skips_words_absent_from_patterns():
    matcher = WuManber(np.arange(1, 11).reshape(1, 10))
    assert sorted(matcher.shifts)[:9] == list(range(9))


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_corpus(spark, [None, "", "the Answer is 42.", "the answer is 43"])
    clean_docs = drop_contaminated(docs, make_benchmark(spark, [(1, "answer is 42")]))
    assert_rows_equal(clean_docs, [(0, None), (1, ""), (3, "the answer is 43")])
    assert_rows_equal(drop_contaminated(docs, make_benchmark(spark, [])), docs)
