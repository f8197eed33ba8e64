"""Secret detection and redaction.

Three kinds of secret are reported on a regex match alone. Other base64 and hex strings are too common to report by
format, so each candidate is decoded and reported only if it parses as a private key or a signed token.
"""

from __future__ import annotations

import base64
import binascii
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.llm.batches import TextBatch, make_text_udf
from flagwright.llm.key_formats import (
    is_encrypted_key,
    is_signed_token,
    private_key_kind,
)

PATTERN_KINDS = ("assign", "access", "hex")
REDACTION = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<kind:string, start:long, end:long>>"

_SECRET_ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_CHARS = 8
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{10,}+)\.[\w-]++\.([\w-]{40,})", re.ASCII)
_MIXED_CASE_HEX = re.compile(r"[0-9A-Fa-f]{72,}")

_KEY_LABEL = "PRIVATE KEY(?: BLOCK)?-----"
_ARMOURED = re.compile(
    rf"-----BEGIN [A-Z0-9 ]{{0,20}}{_KEY_LABEL}((?:[^-]++|-(?!----))*+)-----END [A-Z0-9 ]{{1,31}}-----"
)
_ARMOUR_HEADER = re.compile(
    r"(?:Proc-Type|DEK-Info): *[\w,-]+|(?:Version|Comment|Charset): .*"
)
_INITIALIZATION_VECTOR = re.compile(r"DEK-Info: *[A-Z0-9-]+-CBC,([0-9A-Fa-f]+)")

# Whitespace, including escape sequences in string literals. The letter in such an escape is not base64 data.
_GAP = r"(?:\s|\\[nrt])++"
_BASE64_CHAR = "[A-Za-z0-9+/]"
_FULL_LINE = rf"(?!(?<=\\)[nrt]){_BASE64_CHAR}{{48,}}+"
_BASE64_LINE = re.compile(rf"{_FULL_LINE}={{0,2}}")
_BASE64_BLOCK = re.compile(
    rf"({_FULL_LINE}(?:{_GAP}{_FULL_LINE})*+={{0,2}})(?:(?<!=){_GAP}{_BASE64_CHAR}++={{0,2}})?"
)
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/=]+")
# Comment markers and concatenation operators that consist of valid base64 characters.
_CODE_MARKS = ("//", "///", "+")

# Every text containing a secret matches this pattern, so a single regex pass can filter out the rest.
_PREFILTER_PATTERN = "|".join(
    [
        _SECRET_ASSIGNMENT.pattern,
        _AWS_ACCESS_KEY.pattern,
        _HEX.pattern,
        _KEY_LABEL,
        r"[\w+/-]{40}",
    ]
)

Span = tuple[str, int, int]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add `secrets`: the (`kind`, `start`, `end`) of each finding, sorted by start. Offsets are in code points.

    The regex-only kinds are `assign` (a password, secret, token or API key set to 8 or more characters), `access` (an
    AWS access key ID) and `hex` (32 or more lowercase hex digits). The validated kinds are `signed_token`, `rsa_key`,
    `dsa_key`, `ec_key`, `pkcs8_key`, `encrypted_key`, `openssh_key` and `openpgp_key`. A key may be hex, single-line
    or multiline base64, ASCII-armoured (including in comments or string literals), or a re-encoded armoured file.
    Findings of different kinds may overlap. At the same start offset, regex-only kinds come first.

    Null or empty text has no findings. Only `text` is read, so duplicate rows get the same result. Empty input
    returns an empty DataFrame.
    """

    def scan_batch(texts: TextBatch) -> list[list[Span]]:
        return [secret_spans(text) if text else [] for text in _prefilter_texts(texts)]

    return docs.withColumn("secrets", make_text_udf(scan_batch, _SPANS_SCHEMA)("text"))


def redact_secrets(docs: DataFrame, marker: str = REDACTION) -> DataFrame:
    """Replace each `find_secrets` finding, or group of overlapping findings, with a single `marker`.

    All rows and other columns are preserved. Texts without findings, including nulls, are unchanged.
    """

    def redact_batch(texts: TextBatch) -> list[str | None]:
        return [
            text and _redact_spans(text, secret_spans(text), marker)
            for text in _prefilter_texts(texts)
        ]

    return docs.withColumn(
        "text", F.coalesce(make_text_udf(redact_batch, "string")("text"), "text")
    )


def secret_spans(text: str) -> list[Span]:
    """Return the secret spans in a single text, sorted by start offset."""
    assignments = (
        match
        for match in _SECRET_ASSIGNMENT.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_CHARS
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _AWS_ACCESS_KEY.finditer(text), _HEX.finditer(text)),
    )
    spans = [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]
    return sorted(
        [
            *spans,
            *_find_signed_tokens(text),
            *_find_private_keys(text, _detect_raw_or_armoured_kind),
        ],
        key=lambda span: span[1],
    )


def _prefilter_texts(texts: TextBatch) -> Iterator[str | None]:
    """Yield the decoded text if it may contain a secret, otherwise None."""
    candidate_mask = pc.match_substring_regex(
        texts.column(), _PREFILTER_PATTERN
    ).to_pylist()
    return (
        text.decode(errors="replace") if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    )


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for match in _JWT.finditer(text):
        if is_signed_token(_decode_base64(match[1]), _decode_base64(match[2])):
            yield "signed_token", *match.span()


def _find_private_keys(
    text: str, detect_kind: Callable[[bytes], str | None]
) -> Iterator[Span]:
    """Yield the spans of armoured keys, and of unarmoured keys that `detect_kind` identifies in the remaining text."""
    offset = 0
    for match in _ARMOURED.finditer(text):
        if kind := _detect_armoured_kind(_unescape(match[1])):
            yield from _find_unarmoured_keys(text, offset, match.start(), detect_kind)
            yield kind, *match.span()
            offset = match.end()
    yield from _find_unarmoured_keys(text, offset, len(text), detect_kind)


def _detect_armoured_kind(body: str) -> str | None:
    data = _decode_base64_lines(_ARMOUR_HEADER.sub("", body))
    if iv_match := _INITIALIZATION_VECTOR.search(body):
        return (
            "encrypted_key"
            if is_encrypted_key(data, _decode_hex(iv_match[1]))
            else None
        )
    return private_key_kind(data)


def _detect_raw_or_armoured_kind(data: bytes) -> str | None:
    """Return the key kind if `data` is a raw key or contains an armoured key, otherwise None."""
    embedded_keys = (
        _find_private_keys(data.decode("latin-1"), private_key_kind)
        if b"-----BEGIN " in data
        else ()
    )
    return private_key_kind(data) or next((span[0] for span in embedded_keys), None)


def _find_unarmoured_keys(
    text: str, start: int, end: int, detect_kind: Callable[[bytes], str | None]
) -> Iterator[Span]:
    def validate_spans(
        candidates: Iterable[tuple[int, int]],
        decode: Callable[[str], bytes] = _decode_base64_lines,
    ) -> list[Span]:
        return [
            (kind, span_start, span_end)
            for span_start, span_end in candidates
            if (kind := detect_kind(decode(text[span_start:span_end])))
        ]

    for block in _BASE64_BLOCK.finditer(text, start, end):
        # The text after the full lines may be a short final line or an unrelated word. Each line may also be its own key.
        line_spans = (
            line.span() for line in _BASE64_LINE.finditer(text, *block.span(1))
        )
        yield from validate_spans([block.span(1)]) or validate_spans(
            [block.span()]
        ) or validate_spans(line_spans)
    yield from validate_spans(
        (match.span() for match in _MIXED_CASE_HEX.finditer(text, start, end)),
        _decode_hex,
    )


def _unescape(literal: str) -> str:
    return re.sub(r"\\[nrt]", "\n", literal.replace("\\/", "/"))


def _decode_base64_lines(lines: str) -> bytes:
    """Decode base64 lines, ignoring surrounding syntax. Stop at the first padding character, as a checksum may follow."""
    chunks = (
        chunk
        for chunk in _BASE64_RUN.findall(_unescape(lines))
        if chunk not in _CODE_MARKS
    )
    return _decode_base64("".join(chunks).partition("=")[0])


def _decode_base64(digits: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes if decoding fails."""
    try:
        return base64.urlsafe_b64decode(digits + "==")
    except binascii.Error:
        return b""


def _decode_hex(digits: str) -> bytes:
    return b"" if len(digits) % 2 else bytes.fromhex(digits)


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    segments, offset = [], 0
    for _, start, end in spans:
        if start >= offset:
            segments.append(text[offset:start])
        offset = max(offset, end)
    return marker.join([*segments, text[offset:]])
