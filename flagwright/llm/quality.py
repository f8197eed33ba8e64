"""Quality filtering using count-based heuristics and similarity to trusted documents relative to the raw corpus.

Tokens (words and punctuation sequences) and their bigrams are hashed into buckets to fit one multinomial for the
trusted documents and one for the raw corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). A text's score is its log-likelihood ratio under the two models, divided by its n-gram count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.llm.batches import TextBatch, sum_corpus_counts, make_text_udf, records
from flagwright.llm.frames import with_struct_fields
from flagwright.llm.words import ALPHANUMERIC_OR_PUNCTUATION, NON_SPACE, WordBatch

BUCKET_BITS = 16

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes. Every other byte starts a word character.
_NON_WORD_CHAR_BYTES = b"\t\n\v\f\r " + bytes(range(0x80, 0xC0))
_BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    `min_log_ratio` is in nats per n-gram. `smoothing` is added to each raw corpus bucket, and proportionally to each
    trusted corpus bucket, so that rare n-grams have a neutral effect on the score.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5
    smoothing: float = 5.0


def evaluate_quality(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a `kept` flag for each text. Each multinomial is fitted on all rows of its input.

    Words are split on ASCII whitespace. Adds `n_words`, `word_chars` (code points in words), `n_symbols` (count of
    `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in trigrams
    that occur more than once) and `log_ratio`. `base_failed` is true if the text is too short or too repetitive.
    `kept` is true if the text passes those checks and its log ratio meets the threshold.

    Null or empty text gets 0 for every metric and fails. If the trusted corpus has no words, every log ratio is 0
    and the result depends only on the counts. Only `text` is read. Duplicate rows are all counted and get the same
    result. Empty input returns an empty DataFrame.
    """
    raw_counts, target_counts = (
        sum_corpus_counts(df, _bucket_counts, 1 << BUCKET_BITS)
        for df in (docs, trusted_docs)
    )
    scaled_counts = (
        target_counts * (raw_counts.sum() / target_counts.sum())
        if target_counts.any()
        else raw_counts
    )
    log_ratios = np.log(scaled_counts + rules.smoothing) - np.log(
        raw_counts + rules.smoothing
    )
    metrics_df = with_struct_fields(
        docs,
        make_text_udf(
            partial(_compute_metrics, log_ratios=log_ratios), _METRICS_SCHEMA
        )("text"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    flagged_df = metrics_df.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
    )


def _hash_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = WordBatch.of(texts.lower(), ALPHANUMERIC_OR_PUNCTUATION)
    hashes = tokens.hashes()
    text_idx = tokens.owners()
    is_same_text = text_idx[:-1] == text_idx[1:]
    ngram_hashes = np.concatenate(
        [hashes, (hashes[:-1] * _BIGRAM_HASH_MULTIPLIER + hashes[1:])[is_same_text]]
    )
    return np.concatenate([text_idx, text_idx[1:][is_same_text]]), (
        ngram_hashes >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)


def _bucket_counts(texts: TextBatch) -> np.ndarray:
    return np.bincount(_hash_ngrams(texts)[1], minlength=1 << BUCKET_BITS)


def _compute_metrics(texts: TextBatch, log_ratios: np.ndarray) -> pa.Array:
    words, (text_idx, buckets) = WordBatch.of(texts, NON_SPACE), _hash_ngrams(texts)
    ngram_counts = np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
    return records(
        n_words=words.counts(),
        word_chars=[len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in texts],
        n_symbols=[len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        n_dup_lines=[_count_duplicate_lines(text) for text in texts],
        n_repeat_words=_count_repeated_words(words),
        log_ratio=np.bincount(text_idx, log_ratios[buckets], len(texts)) / ngram_counts,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    text_idx = words.owners()
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    trigram_ids = text_idx[starts]
    for offset in range(3):
        trigram_ids, _ = pd.factorize(
            trigram_ids * len(words.spellings) + words.codes[starts + offset]
        )
    is_repeated = np.zeros(len(text_idx), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return np.bincount(text_idx[is_repeated], minlength=len(words.offsets) - 1)
