"""Lossless parsing and serialization of CSV records and cells.

Spark's CSV source requires a fixed column count and line terminator per file, and both its reader and
writer alter line breaks inside cells. Input files have ragged rows, mix LF with CRLF and must be preserved
exactly, so column expressions are used instead. Regex repetition is possessive to keep matching linear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL_IN_FILE = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n)'
_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_LINE_WITHOUT_QUOTES}|{_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+)"
_CELL_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_QUOTED_CELL = r'\A"((?:[^"]++|"")*+)"'


def split_records(content: Column) -> Column:
    """Split file content into raw records, dropping record terminators, empty lines and any byte-order mark."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 1)


def split_cells(record: Column) -> Column:
    """Split a raw record into exact cell values. A cell is treated as quoted only if it starts with a quote."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def normalize_header_names(cells: Column) -> Column:
    """Trim and lowercase header names for comparison."""
    return F.transform(cells, lambda cell: F.lower(F.trim(cell)))


def join_cells(cells: Sequence[Column]) -> Column:
    """Serialize string cells as a CSV record with minimal quoting. Nulls are written as empty strings."""
    record = F.concat_ws(
        ",", *(F.coalesce(_quote_if_needed(cell), F.lit("")) for cell in cells)
    )
    return record if len(cells) > 1 else F.when(record == "", '""').otherwise(record)


def _quote_if_needed(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quoting = (
        cell.contains(",")
        | cell.contains('"')
        | cell.contains("\n")
        | cell.contains("\r")
    )
    return F.when(needs_quoting, quoted).otherwise(cell)


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, _QUOTED_CELL, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
