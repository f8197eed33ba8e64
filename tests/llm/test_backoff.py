"""Test DataFrame-based n-gram backoff scoring against a word-by-word reference implementation."""

import math
from collections import Counter

import pytest

from flagwright.llm import backoff
from flagwright.llm.backoff import fit_backoff, score_texts
from flagwright.llm.queries import backoff_scores
from flagwright.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    plain_words,
    generate_text,
    make_corpus_with_ids,
)
from tests.support import data_dir, get_final_plan, records


def reference_scores(training_texts, texts, order, own):
    counts = Counter()
    for words in map(plain_words, training_texts):
        counts[()] += len(words)
        for length in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(length))))

    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()] - own, 1)
        return (
            (counts[ngram] - own) / (counts[ngram[:-1]] - own)
            if counts[ngram] > own
            else 0.4 * score_ngram(ngram[1:])
        )

    return [
        sum(
            math.log(score_ngram(tuple(words[max(end - order, 0) : end])))
            for end in range(1, len(words) + 1)
        )
        for words in map(plain_words, texts)
    ]


def assert_scores(rows, expected):
    assert [row.log_score for row in rows] == pytest.approx(
        expected, rel=1e-6, abs=1e-5
    )


def test_report_uses_leave_one_out_scoring(spark):
    texts = [
        row.text
        for row in sorted(records("sf0.001", "documents"), key=lambda row: row.doc_id)
    ]
    rows = collect_sorted_by_id(backoff_scores(spark, data_dir("sf0.001")))
    assert_scores(rows, reference_scores(texts, texts, 2, own=1))
    assert [row.n_words for row in rows] == [len(plain_words(text)) for text in texts]
    assert rows[0].perplexity == pytest.approx(
        math.exp(-rows[0].log_score / rows[0].n_words)
    )


@pytest.mark.parametrize(
    ("order", "max_broadcast"), [(1, 0), (2, 500_000), (3, 50), (5, 0)]
)
def test_scores_unseen_texts_across_ngram_orders(spark, order, max_broadcast):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200, "a b c") for seed in range(30)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "new a b",
        "a b new",
        training_texts[-1],
        generate_text(99, 300, "a b c d"),
    ]
    scored = score_texts(
        make_corpus(spark, texts),
        fit_backoff(make_corpus(spark, training_texts), order),
        max_broadcast,
    )
    rows = collect_sorted_by_id(scored)
    assert_scores(rows, reference_scores(training_texts, texts, order, own=0))
    assert [row[2:] for row in rows[:3]] == [(0, 0.0, None)] * 3


def test_handles_null_ids_duplicate_rows_and_long_text(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "c a b d"),
        (None, "a b c"),
        (None, "b"),
        (2, generate_text(1, 250_000)),
    ]
    docs = make_corpus_with_ids(spark, rows)
    scored = score_texts(
        docs, fit_backoff(docs, order=3, leave_one_out=True), max_broadcast=100
    ).collect()
    assert len(scored) == len(rows)
    assert_scores(
        scored,
        reference_scores(
            [text for _, text in rows], [row.text for row in scored], 3, own=1
        ),
    )


def test_empty_model_treats_all_words_as_out_of_vocabulary(spark):
    scored = score_texts(
        make_corpus(spark, ["a b"]), fit_backoff(make_corpus(spark, []))
    )
    assert_scores(scored.collect(), [3 * math.log(0.4)])


def test_frequent_words_are_keyed_by_rank_in_bounded_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(backoff, "_RANKED_WORDS", 3)
    model = fit_backoff(make_corpus(spark, ["c b a b a a", "d"]), order=1)
    keys = [row.gram for row in model.grams.orderBy("count", ascending=False).collect()]
    assert (len(model.vocabulary), keys[:2], len(set(keys))) == (2, [1, 2], 4)


def test_scores_are_independent_of_ranked_vocabulary_size(spark, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 100, "a b c") for seed in (1, 1, 2, 3)),
    ]
    docs, results = make_corpus(spark, texts), []
    for max_ranked_words in (0, 10, 1000):
        monkeypatch.setattr(backoff, "_RANKED_WORDS", max_ranked_words)
        results.append(
            collect_sorted_by_id(
                score_texts(
                    docs,
                    fit_backoff(docs, order=3, leave_one_out=True),
                    max_broadcast=5,
                )
            )
        )
    assert results[0] == results[1] == results[2]
    assert_scores(results[0], reference_scores(texts, texts, 3, own=1))


def test_scores_join_on_unique_ids_without_rescanning_text(spark, tmp_path):
    make_corpus(spark, ["a b", "a b c", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert "text:string" not in get_final_plan(backoff_scores(spark, str(tmp_path)))


def test_each_row_is_scored_by_its_text_regardless_of_id(spark):
    texts = ["a b a", "b a b c", None]
    model = fit_backoff(make_corpus(spark, texts))
    for id_type, ids in (
        ("long", [2, 1, -1]),
        ("long", [None, 1, 2]),
        ("long", [1, 1, 1]),
        ("string", ["1", "01", "x"]),
    ):
        docs = local_table(spark, zip(ids, texts), f"doc_id {id_type}, text string")
        scored = score_texts(docs, model, max_broadcast=0).collect()
        assert Counter(row[:2] for row in scored) == Counter(zip(ids, texts))
        assert_scores(
            scored, reference_scores(texts, [row.text for row in scored], 2, own=0)
        )
