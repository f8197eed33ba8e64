"""Test quality metrics against a reference implementation, and filter decisions against held-out labels."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flagwright.llm.quality import QualityRules, evaluate_quality
from flagwright.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, data_dir, records

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_report_matches_reference_metrics(spark):
    report = quality_verdicts(spark, data_dir("sf0.01"))
    expected = [
        reference_metrics(row.doc_id, row.text)
        for row in records("sf0.01", "documents")
    ]
    assert_rows_equal(report.select(METRIC_COLUMNS), expected)
    assert report.filter("base_failed and kept").isEmpty()


def test_handles_edge_case_texts_and_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c A b c",
        "x y",
        "z x y z",
        "l\n \nl\n \nl\r\n\nl",
        "<é> #&|",
    ]
    texts.append(generate_text(1, 250_000))
    texts += [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words[:39] + unique_words[:13],
            unique_words * 2,
        )
    ]
    result = evaluate_quality(make_corpus(spark, texts), make_corpus(spark, []))
    assert_rows_equal(
        result.select(METRIC_COLUMNS),
        [reference_metrics(*row) for row in enumerate(texts)],
    )
    assert result.filter("kept = base_failed or log_ratio != 0").isEmpty()


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    raw_texts = ["a b", "a b", "A!", "b"]
    trusted_texts = ["a b"]
    counts = {"a": (3, 1), "b": (3, 1), "a b": (2, 1), "!": (1, 0), "a !": (1, 0)}
    log_ratios = {
        ngram: math.log((trusted_count * 10 / 3 + 2) / (raw_count + 2))
        for ngram, (raw_count, trusted_count) in counts.items()
    }
    first_mean = (log_ratios["a"] + log_ratios["b"] + log_ratios["a b"]) / 3
    third_mean = (log_ratios["a"] + log_ratios["!"] + log_ratios["a !"]) / 3
    rules = QualityRules(min_words=0, min_log_ratio=0.0, smoothing=2.0)
    rows = collect_sorted_by_id(
        evaluate_quality(
            make_corpus(spark, raw_texts), make_corpus(spark, trusted_texts), rules
        )
    )
    assert [row.log_ratio for row in rows] == pytest.approx(
        [first_mean, first_mean, third_mean, log_ratios["b"]]
    )
    assert [row.kept for row in rows] == [True, True, False, True]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_filter_decisions_match_held_out_labels(spark, size):
    docs, labels = (
        read_table(spark, data_dir(size), name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    trusted_docs = docs.join(
        labels.filter(~is_held_out & (F.col("quality") == 1)), "doc_id", "left_semi"
    )
    rows = (
        evaluate_quality(docs, trusted_docs)
        .join(labels.filter(is_held_out), "doc_id")
        .filter("n_words >= 50")
        .collect()
    )
    for quality in (0, 1):
        is_correct = [row.kept == quality for row in rows if row.quality == quality]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
