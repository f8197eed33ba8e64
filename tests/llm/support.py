"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flagwright.sources.tables import local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É",
    "12 34",
    "🙂    漢字",
    "a\x00b\x1cc\x0bd\x0ce\rf",
    "ſecret İ K",
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_corpus_with_ids(spark, enumerate(texts))


def make_corpus_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs, with at most three partitions."""
    return local_table(spark, rows, "doc_id long, text string").coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by `doc_id`, which is assumed to be unique."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa té vo"
) -> str:
    """Generate a text of random words, each one to three syllables long."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def plain_words(text: str | None) -> list[str]:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
