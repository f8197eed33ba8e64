"""Distributed CSV reading, with large files split across multiple tasks.

A line either starts a record or continues a quoted cell, and only the preceding text determines which.
A large file is therefore split into line-aligned chunks, and a first pass computes each chunk's final quote
state for both possible initial states. Chaining these transitions gives each chunk's actual initial state,
so a second pass can read complete records. Only the transitions are shuffled. The approach is from Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019).

The first pass also validates the file before any of its records are emitted.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwright.scaling import estimate_task_count
from flagwright.sources.files import Folder, flat_map_rows

# A record must fit in a single task. Anything larger is assumed to be caused by a stray quote.
MAX_RECORD_BYTES = 128 << 20

_BYTES_PER_TASK = 128 << 20
# Opening a file costs about as much as reading this many bytes.
_INITIAL_READ_BYTES = 64 << 10

# A quote at the start of a cell opens quoted text; anywhere else it is a literal character.
_QUOTE_PATTERN = rb'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTE_PATTERN)
_RECORD = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _QUOTE_PATTERN)
_HEADER = re.compile(rb"(?:\r?\n)*+" + _RECORD.pattern)
_LINE = re.compile(rb"[^\n]*+\n")


class _RecordTooLongError(Exception):
    """Raised when no record terminator is found within `MAX_RECORD_BYTES`."""


def read_in_chunks(files_df: DataFrame, folder: Folder, chunk_bytes: int) -> DataFrame:
    """Split each file, given by `name` and `length`, into chunks whose `content` is a standalone CSV file.

    Every chunk starts with the file's header, and each data record appears in exactly one chunk. A file
    that cannot be read instead yields one row with null content and a `fault`: `unreadable`, `not_utf8`,
    `unclosed_quote` or `record_too_long`.
    """
    total_bytes, max_file_bytes = (
        files_df.select(F.sum(F.col("length") + _INITIAL_READ_BYTES), F.max("length"))
        .fillna(0)
        .first()
    )
    num_tasks = estimate_task_count(files_df.sparkSession, total_bytes, _BYTES_PER_TASK)
    is_large = F.col("length") > chunk_bytes
    schema = "name string, content string, fault string"
    small_files_df = files_df.filter(~is_large).select("name").repartition(num_tasks)
    chunks_df = flat_map_rows(small_files_df, partial(_read_whole_file, folder), schema)
    if max_file_bytes <= chunk_bytes:
        return chunks_df

    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(chunk_bytes))
    )
    transitions_df = flat_map_rows(
        files_df.filter(is_large).select("name", start_offsets).repartition(num_tasks),
        partial(_scan_quote_transitions, folder, chunk_bytes),
        "name string, start bigint, if_outside boolean, if_inside boolean, ends_record boolean, fault string",
    )
    ranges_df = _resolve_quote_states(transitions_df, chunk_bytes).repartition(
        num_tasks
    )
    return chunks_df.union(
        flat_map_rows(ranges_df, partial(_read_range, folder, chunk_bytes), schema)
    )


def read_headers(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Return each file's `name` and its header record as `content`, skipping files whose header is unreadable."""

    def read_header(name: str) -> Iterator[tuple]:
        with suppress(OSError, _RecordTooLongError, UnicodeError), folder.open(
            name
        ) as file:
            yield name, _read_bytes(file, 0, _find_header_end(file)).decode()

    return flat_map_rows(
        files_df.select("name"), read_header, "name string, content string"
    )


def _read_whole_file(folder: Folder, name: str) -> Iterator[tuple]:
    try:
        with folder.open(name) as file:
            content = file.read()
        text = content.decode()
    except (OSError, UnicodeError) as error:
        yield name, None, _classify_error(error)
    else:
        has_balanced_quotes = _BALANCED_QUOTES.fullmatch(
            content.removeprefix(codecs.BOM_UTF8)
        )
        yield (
            (name, text, None)
            if has_balanced_quotes
            else (name, None, "unclosed_quote")
        )


def _scan_quote_transitions(
    folder: Folder, chunk_bytes: int, name: str, start: int
) -> Iterator[tuple]:
    try:
        with folder.open(name) as file:
            chunk = _read_bytes(
                file,
                _find_line_start(file, start),
                _find_line_start(file, start + chunk_bytes),
            )
        chunk.decode()
    except (OSError, UnicodeError, _RecordTooLongError) as error:
        yield name, start, False, False, True, _classify_error(error)
    else:
        if_outside, if_inside = (
            not _BALANCED_QUOTES.fullmatch(opening + chunk) for opening in (b"", b'"')
        )
        yield name, start, if_outside, if_inside, bool(
            _RECORD.match(b'"' + chunk)
        ), None


def _resolve_quote_states(transitions_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Determine whether each chunk actually starts and ends inside quotes.

    `if_outside` and `if_inside` indicate whether a chunk ends inside quotes for each initial state. When they
    agree, the final state is known regardless of earlier chunks. Until the next such chunk, each chunk with
    `if_outside` set toggles the state. Only chunks in which a record begins are returned; for a file with a
    `fault`, only the first chunk is returned.
    """
    file_window = Window.partitionBy("name")
    ordered_window = file_window.orderBy("start")
    segment_window = Window.partitionBy("name", "settled").orderBy("start")
    start = F.col("start")
    has_record_start = ~F.col("starts_inside") | F.col("ends_record")
    is_unclosed = F.col("ends_inside") & (start == F.max(start).over(file_window))
    is_too_long = (
        start - F.max(F.when(has_record_start, start)).over(ordered_window)
        > MAX_RECORD_BYTES - 2 * chunk_bytes
    )
    quoting_fault = F.when(is_unclosed, "unclosed_quote").when(
        ~has_record_start & is_too_long, "record_too_long"
    )
    return (
        transitions_df.withColumn(
            "settled",
            F.count_if(F.col("if_outside") == F.col("if_inside")).over(ordered_window),
        )
        .withColumn(
            "ends_inside", F.count_if("if_outside").over(segment_window) % 2 == 1
        )
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(ordered_window)
        )
        .withColumn("quoting_fault", quoting_fault)
        .withColumn(
            "fault",
            F.coalesce(
                *(F.max(name).over(file_window) for name in ("fault", "quoting_fault"))
            ),
        )
        .filter(F.when(F.col("fault").isNull(), has_record_start).otherwise(start == 0))
        .select("name", "start", "starts_inside", "ends_inside", "fault")
    )


def _read_range(
    folder: Folder,
    chunk_bytes: int,
    name: str,
    start: int,
    starts_inside: bool,
    ends_inside: bool,
    fault: str | None,
) -> Iterator[tuple]:
    if fault:
        yield name, None, fault
        return
    with folder.open(name) as file:
        header_end = _find_header_end(file)
        data_start = max(_find_record_start(file, start, starts_inside), header_end)
        data_end = _find_record_start(file, start + chunk_bytes, ends_inside)
        yield name, _read_bytes(file, 0, header_end) + _read_bytes(
            file, data_start, data_end
        ), None


def _classify_error(error: Exception) -> str:
    if isinstance(error, _RecordTooLongError):
        return "record_too_long"
    return "not_utf8" if isinstance(error, UnicodeError) else "unreadable"


def _find_header_end(file: pa.NativeFile) -> int:
    return _find_match_end(_HEADER, file, _find_line_start(file, 0))


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the start of the chunk at `offset`: after the next line break or, at offset 0, after any BOM."""
    if offset:
        return _find_match_end(_LINE, file, offset)
    bom = codecs.BOM_UTF8
    return len(bom) if _read_bytes(file, 0, len(bom)) == bom else 0


def _find_record_start(file: pa.NativeFile, offset: int, inside_quotes: bool) -> int:
    start = _find_line_start(file, offset)
    return (
        _find_match_end(_RECORD, file, start, opening=b'"') if inside_quotes else start
    )


def _find_match_end(
    pattern: re.Pattern, file: pa.NativeFile, start: int, opening: bytes = b""
) -> int:
    """Return the end offset of the match beginning at `start`, or the file size if there is no match."""
    end = start
    while end < file.size():
        if end - start > MAX_RECORD_BYTES:
            raise _RecordTooLongError
        end += max(end - start, 4096)
        if match := pattern.match(opening + _read_bytes(file, start, end)):
            return start + match.end() - len(opening)
    return file.size()


def _read_bytes(file: pa.NativeFile, start: int, end: int) -> bytes:
    return file.read_at(end - start, start) if start < min(end, file.size()) else b""
