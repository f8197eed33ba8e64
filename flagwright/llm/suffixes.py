"""Executor-side steps of the sharded suffix array: anchor selection and per-shard suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flagwright.llm.batches import (
    TextBatch,
    is_run_start,
    build_list_array,
    find_segment_indices,
    records,
)

_TILE_WINDOWS = 1 << 16
# Cap the anchor occurrences per run, since one anchor can repeat indefinitely in periodic text.
_MAX_OCCURRENCES = 64
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_JOINER = np.uint64(0xC2B2AE3D27D4EB4F)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted by the first `depth` bytes.

    Uses prefix doubling. Suffixes are first bucketed by their leading q-gram. A bucket with a common `k`-byte prefix
    is then sorted by the pointers of the suffixes `k` bytes later. The updated pointers are the next iteration's sort
    keys, so the sorted depth doubles each time. Singleton buckets are skipped in later iterations.
    """
    gram_bytes = min(8, depth)
    pointers = np.zeros(len(data) + depth, np.int64)
    unsorted = _refine_buckets(
        pointers, np.arange(len(data)), _leading_bytes(data, gram_bytes)
    )
    for offset in _doubling_steps(gram_bytes, depth):
        unsorted = _refine_buckets(
            pointers, unsorted, pointers[unsorted] << 32 | pointers[unsorted + offset]
        )
    return pointers[: len(data)]


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split the buckets of `suffixes` by `keys`, update `pointers` in place, and return the suffixes still tied."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    splits = is_run_start(keys[order])
    indices = np.arange(len(keys))
    old_pointers = pointers[suffixes]
    pointers[suffixes] = (
        old_pointers
        + np.maximum.accumulate(indices * splits)
        - np.maximum.accumulate(indices * is_run_start(old_pointers))
    )
    return suffixes[~(splits & np.roll(splits, -1))]


def anchored_runs(texts: TextBatch, window_bytes: int, gram_bytes: int) -> pa.Array:
    """Return each text's runs of consecutive windows that share an `anchor` (the minimizer q-gram hash).

    Each run has a `start` offset, a `windows` count, and a `recurs` flag set when the anchor repeats within the run.
    """
    num_windows = len(texts.data) - window_bytes + 1
    # Texts are scanned as one buffer, so also split runs where windows start or stop fitting within a single text.
    boundaries = np.concatenate([texts.offsets, texts.offsets - window_bytes + 1])
    tile_run_starts = [np.empty(0, np.int64)]
    tile_anchors = [np.empty(0, np.uint64)]
    for tile_start in range(0, num_windows, _TILE_WINDOWS):
        tile_end = min(tile_start + _TILE_WINDOWS, num_windows)
        hashes = _hash_qgrams(
            texts.data[tile_start : tile_end + window_bytes - 1], gram_bytes
        )
        minimizers = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, window_bytes - gram_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        is_boundary = is_run_start(minimizers)
        is_boundary[
            boundaries[(boundaries >= tile_start) & (boundaries < tile_end)]
            - tile_start
        ] = True
        run_offsets = np.flatnonzero(is_boundary)
        tile_run_starts.append(tile_start + run_offsets)
        tile_anchors.append(hashes[minimizers[run_offsets] & _LOW_32_BITS_MASK])

    starts = np.concatenate(tile_run_starts)
    anchors = np.concatenate(tile_anchors).view(np.int64)
    run_lengths = np.diff(starts, append=num_windows)
    text_idx = find_segment_indices(texts.offsets, starts)
    in_bounds = starts + window_bytes <= texts.offsets[text_idx + 1]
    starts = starts[in_bounds]
    anchors = anchors[in_bounds]
    run_lengths = run_lengths[in_bounds]
    text_idx = text_idx[in_bounds]
    run_offsets = np.flatnonzero(
        is_run_start(anchors)
        | is_run_start(text_idx)
        | (np.arange(len(text_idx)) % _MAX_OCCURRENCES == 0)
    )
    runs = records(
        anchor=anchors[run_offsets],
        start=(starts - texts.offsets[text_idx])[run_offsets],
        windows=np.add.reduceat(run_lengths, run_offsets),
        recurs=np.diff(run_offsets, append=len(text_idx)) > 1,
    )
    return build_list_array(text_idx[run_offsets], runs, len(texts))


def _hash_qgrams(data: bytes, gram_bytes: int) -> np.ndarray:
    """Return a 64-bit hash of each q-gram."""
    prefix_bytes = min(8, gram_bytes)
    hashes = _leading_bytes(data, prefix_bytes)[: len(data) - prefix_bytes + 1] * _MIXER
    for step in _doubling_steps(prefix_bytes, gram_bytes):
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * _JOINER + hashes[step:] * _MIXER
    return hashes


def _leading_bytes(data: bytes, num_bytes: int) -> np.ndarray:
    """Pack the first `num_bytes` bytes (at most 8) of each suffix into an integer that preserves their sort order."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,)) >> np.uint64(
        64 - 8 * num_bytes
    )


def _doubling_steps(length: int, target: int) -> Iterator[int]:
    """Yield the increments that grow `length` to `target`, at most doubling it each time."""
    while length < target:
        yield (step := min(length, target - length))
        length += step
