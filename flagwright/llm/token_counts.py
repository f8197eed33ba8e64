"""Exact token counts, including for texts that are too long to encode in a single call.

Long texts are split into overlapping chunks, which are encoded with offsets in separate tasks. Adjacent chunks are
merged at a shared pre-token boundary. A pre-token is a unit that the tokenizer never merges across.

These boundaries are stable because pre-tokenization is a stateless left-to-right scan with a short lookahead. The
left chunk's boundaries match those of the full text, except within the lookahead of its end, where they are ignored.
Once the right chunk starts a pre-token at a true boundary, it is tokenized the same way as the full text.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat, takewhile
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flagwright.llm.batches import TextBatch, make_text_udf, broadcast_model
from flagwright.llm.frames import join_lookup, with_struct_fields
from flagwright.sources.tables import union_by_name
from flagwright.workspace import materialize

MAX_TOKENIZER_BYTES = 64 << 20

# `head` maps each boundary in a chunk's leading overlap to the token count before it. `tail` maps each boundary in
# the trailing overlap to the token count from there on. Keys are character offsets from the start of the overlap.
_ENCODED_CHUNK_SCHEMA = "n_tokens long, head map<int,int>, tail map<int,int>"
_CHUNK_GROWTH_FACTOR = 8
# Maximum pre-tokenizer lookahead past a boundary, in characters, excluding whitespace and special tokens.
_LOOKAHEAD = 8
_WORD_BATCH_SIZE = 256
# Entry and word-length limits for each worker's token count cache, which is cleared when it exceeds the entry limit.
_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_BYTES = 48
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))

BoundaryAt = Callable[[int], int | None]
"""Maps a token index to its starting character offset, or to None if the token does not start a pre-token."""


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Add `n_tokens`, the token count that the tokenizer's own library produces for the full text.

    `tokenizer_file` is a `tokenizers` .json or SentencePiece .model file of at most `MAX_TOKENIZER_BYTES`, and only
    needs to be readable on the driver. No BOS/EOS tokens, truncation or padding are applied, and special tokens in
    the text get the library's default handling. Chunks start every `chunk_chars` characters and extend `overlap`
    characters into the next chunk. Texts whose chunks share no stable boundary are retried with a larger overlap,
    so neither setting affects the result.

    Null and empty texts have 0 tokens. Only the `text` column is read. Duplicate rows are preserved, but identical
    long texts are encoded once. Empty input returns an empty DataFrame.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    encoder = broadcast_model(docs.sparkSession, _load_encoder(Path(tokenizer_file)))
    is_long = F.zeroifnull(F.octet_length("text")) > chunk_chars + overlap
    digest = F.sha2("text", 256)

    pending = docs.filter(is_long).select(digest.alias("digest"), "text")
    completed = []
    while True:
        counts = materialize(
            _merge_chunk_counts(
                _split_into_chunks(pending, chunk_chars, overlap),
                encoder,
                chunk_chars,
                overlap,
            )
        )
        completed.append(counts.filter(F.col("n_tokens").isNotNull()))
        unaligned = counts.filter(F.col("n_tokens").isNull())
        if unaligned.isEmpty():
            break
        pending = pending.join(unaligned, "digest", "left_semi")
        overlap *= _CHUNK_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap)

    count_udf = make_text_udf(lambda texts: encoder.value.count(texts), "long")
    short_docs = (
        docs.filter(~is_long).drop("n_tokens").withColumn("n_tokens", count_udf("text"))
    )
    return short_docs.union(
        join_lookup(docs.filter(is_long), digest, union_by_name(completed))
    )


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split each distinct text into numbered chunks, dropping a final chunk that the previous overlap fully covers."""
    segments = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)

    def append_overlap(segment: Column, next_segment: Column) -> Column:
        return F.concat_ws("", segment, F.left(next_segment, F.lit(overlap)))

    chunks = F.zip_with("cores", F.slice("cores", 2, F.size("cores")), append_overlap)
    return (
        texts.select("digest", segments.alias("cores"))
        .select("digest", F.posexplode(chunks).alias("number", "chunk"))
        .filter((F.col("number") == 0) | (F.length("chunk") > overlap))
        .distinct()
    )


def _merge_chunk_counts(
    chunks: DataFrame, encoder: Broadcast, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return `n_tokens` for each text, or null if any two adjacent chunks share no stable boundary."""
    encode_udf = make_text_udf(
        partial(
            _encode_chunks, encoder=encoder, chunk_chars=chunk_chars, overlap=overlap
        ),
        _ENCODED_CHUNK_SCHEMA,
    )
    encoded = with_struct_fields(chunks, encode_udf("chunk")).drop("chunk")
    chunk_pairs = encoded.withColumn(
        "next_head", F.lead("head").over(Window.partitionBy("digest").orderBy("number"))
    )
    boundary = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    overlap_tokens = F.when(F.col("next_head").isNull(), 0).otherwise(
        F.col("tail")[boundary] + F.col("next_head")[boundary]
    )
    total = F.when(
        F.bool_and(overlap_tokens.isNotNull()),
        F.sum(F.col("n_tokens") - overlap_tokens),
    )
    return chunk_pairs.groupBy("digest").agg(total.alias("n_tokens"))


def _encode_chunks(
    chunks: TextBatch, encoder: Broadcast, chunk_chars: int, overlap: int
) -> list[tuple]:
    encoded = []
    for chunk in chunks.strings():
        n_tokens, boundary_at = encoder.value.encode(chunk)
        stable_end = len(chunk[: -encoder.value.view_ahead].rstrip())
        head_bounds = takewhile(
            lambda bound: bound[0] < overlap,
            _pretoken_boundaries(boundary_at, range(1, n_tokens)),
        )
        tail_bounds = takewhile(
            lambda bound: bound[0] >= chunk_chars,
            _pretoken_boundaries(boundary_at, range(n_tokens - 1, 0, -1)),
        )
        head = {
            offset: token_idx
            for offset, token_idx in head_bounds
            if offset >= _LOOKAHEAD
        }
        tail = {
            offset - chunk_chars: n_tokens - token_idx
            for offset, token_idx in tail_bounds
            if offset < stable_end
        }
        encoded.append((n_tokens, list(head.items()), list(tail.items())))
    return encoded


def _pretoken_boundaries(
    boundary_at: BoundaryAt, token_indices: range
) -> Iterator[tuple[int, int]]:
    """Yield (character offset, token index) for each of the given tokens that starts a pre-token."""
    return (
        (offset, token_idx)
        for token_idx in token_indices
        if (offset := boundary_at(token_idx)) is not None
    )


def _load_encoder(path: Path) -> _JsonEncoder | _SentencePieceEncoder:
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return (_JsonEncoder if path.suffix == ".json" else _SentencePieceEncoder)(
        path.read_bytes()
    )


class _JsonEncoder:
    """Encoder backed by the Hugging Face `tokenizers` library."""

    SPACE = "Ġ"

    def __init__(self, content: bytes):
        # Disable the post-processor, which would only add special tokens and trim the offsets.
        spec = json.loads(content) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        self.remembered: dict[bytes, int] = {}
        self.view_ahead = _LOOKAHEAD + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        # The default ByteLevel regex always starts a pre-token at a space after a non-whitespace character, and at
        # punctuation after a letter or digit, unless an added token interferes.
        self.splits_words = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
            == ("ByteLevel", True)
            and not (pre_tokenizer["add_prefix_space"] or spec.get("normalizer"))
            and not any(
                token[option]
                for token in added_tokens
                for option in ("lstrip", "rstrip", "single_word")
            )
            and not any(" " in token["content"] for token in added_tokens)
        )
        safe_punctuation = set(string.punctuation).difference(
            *(token["content"] for token in added_tokens)
        )
        self.is_mark = bytes(chr(byte) in safe_punctuation for byte in range(256))
        tokens = (
            self.tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.tokenizer.get_vocab_size())
        )
        self.starts_with_space = np.array(
            [token.startswith(self.SPACE) for token in tokens]
        )

    def count(self, texts: TextBatch) -> np.ndarray | list[int]:
        """Count the tokens in each text. If words tokenize independently, each distinct word is encoded only once."""
        if not self.splits_words:
            return [self.encode(text)[0] for text in texts.strings()]
        data = np.frombuffer(texts.data, np.uint8)
        is_punct, is_alnum = (
            np.frombuffer(texts.data.translate(table), bool)
            for table in (self.is_mark, _IS_ALPHANUMERIC)
        )
        # Visible ASCII characters and code points from U+00C0 to U+07FF are never whitespace.
        ends_non_space = (data > ord(" ")) & (data <= ord("~"))
        ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == ord(" ")) & ends_non_space[:-1]) | (
            is_punct[1:] & is_alnum[:-1]
        )
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = TextBatch(texts.data, bounds).column().dictionary_encode()
        token_counts = self._word_lengths(
            words.dictionary.to_numpy(zero_copy_only=False)
        )[words.indices.to_numpy()]
        return np.diff(
            np.append(0, token_counts.cumsum())[np.searchsorted(bounds, texts.offsets)]
        )

    def encode(self, text: str) -> tuple[int, BoundaryAt]:
        """Return the token count and a lookup function for pre-token boundaries."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)

        def boundary_at(token_idx: int) -> int | None:
            start = encoding.token_to_chars(token_idx)[0]
            previous_end = encoding.token_to_chars(token_idx - 1)[1]
            is_word_start = encoding.token_to_word(token_idx) != encoding.token_to_word(
                token_idx - 1
            )
            return start if is_word_start and start >= previous_end else None

        return len(encoding), boundary_at

    def _word_lengths(self, words: np.ndarray) -> np.ndarray:
        if len(self.remembered) > _REMEMBERED_WORDS:
            self.remembered.clear()
        token_counts = np.fromiter(
            map(self.remembered.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(token_counts < 0)
        for batch_start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
            batch = cache_misses[batch_start : batch_start + _WORD_BATCH_SIZE]
            token_counts[batch] = self._encoded_lengths(
                [word.decode(errors="replace") for word in words[batch]]
            )
        new_entries = zip(words[cache_misses], token_counts[cache_misses].tolist())
        self.remembered.update(
            entry for entry in new_entries if len(entry[0]) <= _REMEMBERED_BYTES
        )
        return token_counts

    def _encoded_lengths(self, words: list[str]) -> list[int]:
        """Count the tokens in each word.

        Tokenizer calls are expensive, so space-prefixed alphanumeric words are concatenated and encoded as one text.
        """
        # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        alnum_words = [word for word in words if word[0] == " " and word[1:].isalnum()]
        other_words = list(set(words).difference(alnum_words))
        alnum_encoding, *other_encodings = self.tokenizer.encode_batch_fast(
            ["".join(alnum_words), *other_words], add_special_tokens=False
        )
        alnum_counts = np.diff(
            np.flatnonzero(self.starts_with_space[alnum_encoding.ids]),
            append=len(alnum_encoding),
        ).tolist()
        token_counts = dict(
            zip(
                alnum_words + other_words,
                [*alnum_counts, *map(len, other_encodings)],
                strict=True,
            )
        )
        return [token_counts[word] for word in words]


class _SentencePieceEncoder:
    """SentencePiece encoder. Pre-tokens are words with their leading spaces, unless any piece spans two words."""

    SPACE = "▁"
    view_ahead = _LOOKAHEAD

    def __init__(self, content: bytes):
        self.model = SentencePieceProcessor(model_proto=content)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits_at_spaces = not any(
            self.SPACE in piece.lstrip(self.SPACE) for piece in pieces
        )

    def count(self, texts: TextBatch) -> list[int]:
        """Count the tokens in each text."""
        return [len(self.model.encode(text)) for text in texts.strings()]

    def encode(self, text: str) -> tuple[int, BoundaryAt]:
        """Return the token count and a lookup function for pre-token boundaries."""
        encoding = self.model.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]

        def boundary_at(token_idx: int) -> int | None:
            is_word_start = (
                self.splits_at_spaces
                and pieces[token_idx][0] == self.SPACE != pieces[token_idx - 1][-1]
            )
            return encoding["offsets"][token_idx][0] if is_word_start else None

        return len(pieces), boundary_at
