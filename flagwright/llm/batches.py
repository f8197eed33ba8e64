"""Vectorized text column processing: Spark partitions the rows, and each task processes them in small batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Batches of this size keep their working arrays in the CPU cache, regardless of the Arrow batch size.
MAX_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TextBatch:
    """Complete texts in a contiguous UTF-8 buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`; nulls are empty."""

    data: bytes
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def strings(self) -> Iterator[str]:
        """Iterate over the texts as decoded strings."""
        return (text.decode(errors="replace") for text in self)

    def column(self) -> pa.Array:
        """Return the texts as a zero-copy binary Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> TextBatch:
        """Return a new batch with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.offsets)


def iter_text_batches(
    column: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[TextBatch]:
    """Split a column into batches of complete texts, up to `max_bytes` each. An oversized text gets its own batch."""
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    start = 0
    while start < len(column):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield TextBatch(
            bytes(data[offsets[start] : offsets[end]]),
            offsets[start : end + 1] - offsets[start],
        )
        start = end


def make_text_udf(
    func: Callable[[TextBatch], pa.Array | np.ndarray | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which must return one value of the SQL type `return_type` per text."""
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def to_arrow(values: pa.Array | np.ndarray | list) -> pa.Array:
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    def apply_in_batches(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_arrow([]),
                *(to_arrow(func(texts)) for texts in iter_text_batches(column)),
            ]
        )

    return F.arrow_udf(apply_in_batches, sql_type)


def sum_corpus_counts(
    docs: DataFrame, count_batch: Callable[[TextBatch], np.ndarray], num_counters: int
) -> np.ndarray:
    """Sum counters over all texts, pre-aggregating per partition so at most `num_counters` totals are collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_counters, np.int64)
        for batch in batches:
            for texts in iter_text_batches(batch.column(0)):
                totals += count_batch(texts)
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch({"counter": nonzero_idx, "total": totals[nonzero_idx]})

    partial = docs.select("text").mapInArrow(
        count_partition, "counter long, total long"
    )
    aggregated = partial.groupBy("counter").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(num_counters, np.int64)
    result[aggregated["counter"].to_numpy()] = aggregated["total"].to_numpy()
    return result


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need the library installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def records(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    parent_idx: np.ndarray, values: np.ndarray | pa.Array, num_lists: int
) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `parent_idx`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_idx, np.arange(num_lists + 1)).astype(np.int32), values
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays holding each element's range index and value."""
    lengths = ends - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(lengths))[range_idx]


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each position, return the segment index `i` such that `offsets[i] <= position < offsets[i + 1]`."""
    return np.searchsorted(offsets, positions, "right") - 1


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
