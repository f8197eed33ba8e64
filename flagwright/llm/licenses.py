"""License detection using a positional inverted index of rare words.

The first pass computes the document frequency of each license word. Each template is then indexed by its rarest
words only, along with their positions. In the second pass, each occurrence of an indexed word votes for a template
start offset. Offsets with enough votes are verified against the key phrases and scored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.llm.batches import (
    TextBatch,
    sum_corpus_counts,
    find_segment_indices,
    make_text_udf,
    expand_ranges,
)
from flagwright.llm.frames import with_struct_fields
from flagwright.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from flagwright.llm.words import ALPHANUMERIC, WordBatch

_SCAN_RESULT_SCHEMA = "n_words long, matches array<struct<template:string, label:string, start:long, end:long, score:double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    rare_words: int = 8,
    slack: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan each text for licenses, adding `n_words`, `matches`, sorted distinct `licenses` and the highest `score`.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A template matches
    when all its key phrases appear verbatim, at least half of its `rare_words` rarest words are present, and the
    matched words make up at least `min_score` of its IDF weight. That fraction is the match score. To tolerate small
    edits, a word may be up to `slack` words from its expected position. `start` and `end` are zero-based word offsets.

    Null or empty text has no words, no matches and a score of 0. Only `text` is read, so duplicate rows get the same
    result. Empty input returns an empty DataFrame. Matches with the same start are all listed, by template name.
    """
    vocabulary: dict[bytes, int] = {}
    parsed_templates = [_parse_template(template, vocabulary) for template in templates]
    idf = _inverse_document_frequencies(docs, vocabulary)
    patterns = [
        _TemplatePattern(template, ids, idf[ids], phrases, slack)
        for template, (ids, phrases) in zip(templates, parsed_templates)
    ]
    index = _InvertedIndex(patterns, vocabulary, rare_words, min_score)
    return with_struct_fields(
        docs, make_text_udf(index.scan, _SCAN_RESULT_SCHEMA)("text")
    ).withColumns(
        {
            "licenses": F.array_sort(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
        }
    )


def _parse_template(
    template: Template, vocabulary: dict[bytes, int]
) -> tuple[np.ndarray, list[slice]]:
    """Return a template's word IDs and key phrase slices, adding new words to `vocabulary` in place."""
    parts = re.split(rb"\[(.*?)\]", template.wording.encode().lower(), flags=re.DOTALL)
    words = WordBatch.of(
        TextBatch(b"".join(parts), np.array([0, *accumulate(map(len, parts))])),
        ALPHANUMERIC,
    )
    phrases = [
        slice(start, end)
        for start, end in words.offsets[1:-1].reshape(-1, 2).tolist()
        if start < end
    ]
    if not phrases:
        raise ValueError(f"Template {template.name} has no key phrase")
    for word in words.spellings:
        vocabulary.setdefault(word, len(vocabulary) + 1)
    return words.ids(vocabulary), phrases


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: dict[bytes, int]
) -> np.ndarray:
    """Compute the corpus-wide IDF of each license word, indexed by word ID."""
    vocab_size = len(vocabulary) + 1

    def count_document_frequencies(texts: TextBatch) -> np.ndarray:
        words = WordBatch.of(texts.lower(), ALPHANUMERIC)
        ids = words.ids(vocabulary)
        doc_counts = np.bincount(
            np.unique((words.owners() * vocab_size + ids)[ids > 0]) % vocab_size,
            minlength=vocab_size,
        )
        doc_counts[0] = len(texts)
        return doc_counts

    frequencies = sum_corpus_counts(docs, count_document_frequencies, vocab_size)
    return 1 + np.log((1 + frequencies[0]) / (1 + frequencies))


@dataclass(frozen=True)
class _TemplatePattern:
    """A template encoded as word IDs and their IDF weights."""

    template: Template
    ids: np.ndarray
    idf: np.ndarray
    phrases: list[slice]
    slack: int

    def lead(self) -> int:
        """Return the position of the rarest word in the first key phrase. Every match must contain this word."""
        return self.phrases[0].start + int(self.idf[self.phrases[0]].argmax())

    def score(self, text_ids: np.ndarray, start_offset: int) -> float:
        """Return the fraction of IDF weight matched at `start_offset`, or 0 if any key phrase does not match."""
        positions = (
            start_offset
            + np.arange(len(self.ids))[:, None]
            + np.arange(-self.slack, self.slack + 1)
        )
        is_match = (
            (text_ids.take(positions, mode="clip") == self.ids[:, None])
            & (positions >= 0)
            & (positions < len(text_ids))
        )
        phrase_matches = [is_match[phrase].all(axis=0) for phrase in self.phrases]
        if not phrase_matches[0][self.slack] or not all(
            shifts.any() for shifts in phrase_matches
        ):
            return 0.0
        return float(self.idf[is_match.any(axis=1)].sum() / self.idf.sum())


class _InvertedIndex:
    """An index of (template, position) postings for each template's rarest words, sorted by word ID."""

    def __init__(
        self,
        patterns: list[_TemplatePattern],
        vocabulary: dict[bytes, int],
        rare_words: int,
        min_score: float,
    ):
        self.patterns = patterns
        self.vocabulary = vocabulary
        self.min_score = min_score
        postings, min_votes = [], []
        for pattern_idx, pattern in enumerate(patterns):
            rare_positions = {
                pattern.lead(),
                *np.argsort(-pattern.idf, kind="stable")[:rare_words].tolist(),
            }
            postings += [
                (pattern.ids[pos], pattern_idx, pos, pos == pattern.lead())
                for pos in rare_positions
            ]
            min_votes.append(math.ceil(len(rare_positions) / 2))
        word_ids, self.pattern, self.position, self.leads = (
            np.array(sorted(postings), np.int64).reshape(-1, 4).T
        )
        self.first_posting = np.searchsorted(word_ids, np.arange(len(vocabulary) + 2))
        self.quorum = np.array(min_votes, np.int64)
        self.slack = np.array([pattern.slack for pattern in patterns], np.int64)

    def scan(self, texts: TextBatch) -> list[tuple]:
        """Return the word count and verified matches for each text."""
        words = WordBatch.of(texts.lower(), ALPHANUMERIC)
        ids = words.ids(self.vocabulary)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, pattern_idx, start_offset in self._candidates(
            ids, words.offsets
        ).tolist():
            text_ids = ids[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            pattern = self.patterns[pattern_idx]
            score = pattern.score(text_ids, start_offset)
            if score and score >= self.min_score:
                start = max(start_offset, 0)
                end = min(start_offset + len(pattern.ids), len(text_ids))
                matches[text_idx].append(
                    (pattern.template.name, pattern.template.label, start, end, score)
                )
        sorted_matches = (
            sorted(text_matches, key=lambda match: (match[2], match[0]))
            for text_matches in matches
        )
        return list(zip(words.counts().tolist(), sorted_matches))

    def _candidates(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the (text index, template index, start offset) rows that receive enough rare-word votes."""
        positions = np.flatnonzero(np.diff(self.first_posting)[ids])
        hit_idx, posting_idx = expand_ranges(
            self.first_posting[ids[positions]], self.first_posting[ids[positions] + 1]
        )
        text_idx = find_segment_indices(offsets, positions[hit_idx])
        pattern_idx = self.pattern[posting_idx]
        start_offsets = (
            positions[hit_idx] - offsets[text_idx] - self.position[posting_idx]
        )
        votes = ((text_idx * len(self.patterns) + pattern_idx) << 32) + start_offsets
        sorted_votes = np.sort(votes)
        slack = self.slack[pattern_idx]
        vote_counts = np.searchsorted(
            sorted_votes, votes + slack, "right"
        ) - np.searchsorted(sorted_votes, votes - slack)
        is_candidate = (self.leads[posting_idx] == 1) & (
            vote_counts >= self.quorum[pattern_idx]
        )
        return np.column_stack([text_idx, pattern_idx, start_offsets])[is_candidate]
