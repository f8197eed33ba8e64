"""Normalization of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any Unicode whitespace, such as the narrow no-break space that some systems put before AM and PM.
WHITE_SPACE = r"\p{IsWhite_Space}"


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(f"[^{WHITE_SPACE}]")


def normalize_text(text: Column) -> Column:
    """Trim leading and trailing spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def normalize_id(identifier: Column) -> Column:
    """Trim and uppercase an identifier, returning null if the result is empty."""
    return F.when(F.trim(identifier) != "", normalize_text(identifier))


def split_lines(text: Column) -> Column:
    """Split text on Unicode line breaks, treating CRLF as a single break. Empty text returns an empty array."""
    return F.when(text != "", F.split(text, r"\R")).otherwise(F.array())
