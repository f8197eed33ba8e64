"""Vectorized word splitting for batches of texts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import xxhash

from flagwright.llm.batches import TextBatch

# Lookup tables that map each byte value to a class for splitting. A word is a run of bytes in the same nonzero class.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
ALPHANUMERIC_OR_PUNCTUATION = bytes(
    non_space + alnum for non_space, alnum in zip(NON_SPACE, ALPHANUMERIC)
)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, flattened and dictionary-encoded.

    Word `j` is `spellings[codes[j]]`, and text `i` contains the words in the range `offsets[i]:offsets[i + 1]`.
    """

    codes: np.ndarray
    spellings: list[bytes]
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, byte_classes: bytes) -> WordBatch:
        """Split texts into words using a byte class lookup table."""
        bounds, is_word = _find_class_runs(texts, byte_classes)
        encoded = (
            TextBatch(texts.data, bounds).column().filter(is_word).dictionary_encode()
        )
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            encoded.indices.to_numpy(),
            unique_words,
            np.searchsorted(bounds[:-1][is_word], texts.offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def ids(self, vocabulary: Mapping[bytes, int]) -> np.ndarray:
        """Return each word's 1-based vocabulary ID, or 0 for out-of-vocabulary words."""
        return np.fromiter(map(vocabulary.get, self.spellings, repeat(0)), np.int32)[
            self.codes
        ]

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings), np.uint64)[
            self.codes
        ]


def count_words(texts: TextBatch) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    bounds, is_word = _find_class_runs(texts, NON_SPACE)
    return np.diff(np.searchsorted(bounds[:-1][is_word], texts.offsets))


def _find_class_runs(
    texts: TextBatch, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries of same-class byte runs within each text, and a mask of the runs that are words."""
    class_ids = np.frombuffer(texts.data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(class_ids) + 1, bool)
    np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return bounds, class_ids[bounds[:-1]] != 0
