"""Tests for secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

from hypothesis import given, settings
from hypothesis import strategies as st

from flagwright.llm.key_formats import private_key_kind
from flagwright.llm.queries import secret_findings
from flagwright.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    secret_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
)
from tests.support import assert_rows_equal, records


def make_filler_bytes(length):
    return b"\x41" + random.Random(length).randbytes(length - 1)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_base64_lines(data, width=64):
    return textwrap.wrap(base64.b64encode(data).decode(), width)


def armoured(data, line_break="\n", label="PRIVATE KEY", before=(), after=()):
    return line_break.join(
        [
            f"-----BEGIN {label}-----",
            *before,
            *encode_base64_lines(data),
            *after,
            f"-----END {label}-----",
        ]
    )


def make_encrypted_pem(data, iv, line_break="\n"):
    headers = [
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{iv.hex().upper()}",
        "",
    ]
    return armoured(data, line_break, "RSA PRIVATE KEY", headers)


def find_confirmed_spans(spark, texts):
    rows = collect_sorted_by_id(find_secrets(make_corpus(spark, texts)))
    return [
        [span for span in row.secrets if span.kind not in PATTERN_KINDS] for row in rows
    ]


def make_jwt(header, signature_length):
    parts = (header.encode(), b'{"sub":"nobody"}', make_filler_bytes(signature_length))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


DER_ALGORITHM_ID = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
OPENPGP_BODY = b"\4" + make_filler_bytes(4) + b"\x16" + make_filler_bytes(294)
OPENPGP_TRAILING_PACKETS = (
    b"\xcd\6nobody"
    + b"\xc2\xc0\x08"
    + make_filler_bytes(200)
    + b"\xc2\xff\0\0\0\x0a"
    + make_filler_bytes(10)
)
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, make_filler_bytes(64 + i)) for i in range(8)),
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, make_filler_bytes(20 + i)) for i in range(5)),
    ),
    "ec_key": encode_der(
        0x30, encode_der(2, b"\1"), encode_der(4, make_filler_bytes(32))
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        DER_ALGORITHM_ID,
        encode_der(4, encode_der(4, make_filler_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(
            0x30,
            encode_der(6, make_filler_bytes(9)),
            encode_der(0x30, DER_ALGORITHM_ID),
        ),
        encode_der(4, make_filler_bytes(64)),
    ),
    "openssh_key": OPENSSH_HEADER + encode_ssh_strings(b"p", make_filler_bytes(99)),
    "openpgp_key": b"\x95\x01\x2c" + OPENPGP_BODY + OPENPGP_TRAILING_PACKETS,
}
LOOKALIKES = [
    encode_der(0x30, DER_ALGORITHM_ID, encode_der(3, make_filler_bytes(33))),
    encode_der(
        0x30,
        encode_der(0x30, encode_der(6, make_filler_bytes(9)), encode_der(5)),
        encode_der(4, make_filler_bytes(32)),
    ),
    make_filler_bytes(300),
    b"\x99\x01\x2c" + OPENPGP_BODY + OPENPGP_TRAILING_PACKETS,
    b"\x95\x01\x2c" + make_filler_bytes(300),
    *(key[:-1] for key in KEYS.values()),
    KEYS["pkcs8_key"].replace(b"\x04\x20", b"\x04\x21"),
]


def reference_report(doc_id, text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(
                assignment_pattern, text or "", re.ASCII | re.IGNORECASE
            )
            if len(match[2]) >= 8
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 16
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_report_matches_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "=",
        ": ",
        " = '",
        '"',
        "🙂",
        " ",
        "\n",
    ]
    parts += ["abcdefg", "h", "AKIA", "MADEUP00000", "0", "0123456789abcde", "f"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: madeupvalue",
        f"{generate_text(1, 250_000)} secret=made-up-value",
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(2000)] + [
        "a" * 31,
        "a" * 32,
    ]
    texts += [row.text for row in records("sf0.01", "documents")]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        secret_findings(spark, str(tmp_path)),
        [reference_report(*row) for row in enumerate(texts)],
    )


def test_keys_are_confirmed_in_every_encoding(spark):
    cases = [
        (kind, encoded)
        for kind, key in KEYS.items()
        for encoded in (
            armoured(key),
            armoured(key, "\\n"),
            *(
                armoured(key, line_break)
                for line_break in (" ", "\r\n# ", "\n  // ", "\n> ", '\\n" +\n  "')
            ),
            json.dumps(armoured(key))[1:-1].replace("/", "\\/"),
            base64.b64encode(key).decode(),
            "\n    ".join(encode_base64_lines(key)),
            "\\n".join(encode_base64_lines(key, 76)),
            key.hex().upper(),
            base64.b64encode(armoured(key).encode()).decode(),
        )
    ]
    cases += [
        ("signed_token", make_jwt('{"alg":"HS256"}', 32)),
        ("signed_token", make_jwt('{\n"alg": "RS256"}', 256)),
    ]
    cases += [
        (
            "encrypted_key",
            make_encrypted_pem(
                make_filler_bytes(128), make_filler_bytes(16), line_break
            ),
        )
        for line_break in ("\n", "\\n", " ")
    ]
    pgp_block = armoured(
        KEYS["openpgp_key"],
        "\n",
        "PGP PRIVATE KEY BLOCK",
        ["Comment: a made-up key", ""],
        ["=AbCd"],
    )
    cases += [("openpgp_key", pgp_block)]
    confirmed_spans = find_confirmed_spans(
        spark, [f"🙂 {encoded}, and more" for _, encoded in cases]
    )
    assert confirmed_spans == [[(kind, 2, 2 + len(encoded))] for kind, encoded in cases]


def test_unarmoured_key_span_excludes_surrounding_text(spark):
    (pkcs8_base64,), rsa_base64 = encode_base64_lines(KEYS["pkcs8_key"]), "\n".join(
        encode_base64_lines(KEYS["rsa_key"])
    )
    expected = {
        f"{pkcs8_base64} word": [("pkcs8_key", 0, 64)],
        f"{pkcs8_base64}\n{pkcs8_base64}\nword": [
            ("pkcs8_key", 0, 64),
            ("pkcs8_key", 65, 129),
        ],
        f"\\n{pkcs8_base64}": [("pkcs8_key", 2, 66)],
        f"-----BEGIN PRIVATE KEY-----\n{rsa_base64}\nand no end": [
            ("rsa_key", 28, 28 + len(rsa_base64))
        ],
    }
    assert find_confirmed_spans(spark, expected) == list(expected.values())


def test_scan_completes_on_pathological_input():
    nested = b"x" * 48
    for _ in range(25):
        nested = base64.b64encode(b"-----BEGIN " + nested)
    texts = [
        nested.decode(),
        "-----BEGIN PRIVATE KEY-----\n" * 20_000,
        ("X" * 64 + "\n") * 10_000,
    ]
    assert not any(map(secret_spans, texts))


def test_no_false_positives_for_key_and_token_lookalikes():
    texts = [
        encode(data)
        for data in LOOKALIKES
        for encode in (armoured, lambda data: base64.b64encode(data).decode())
    ]
    texts += [base64.b64encode(key + b"\0").decode() for key in KEYS.values()]
    texts += [
        make_jwt('{"alg":"HS256"}', 33),
        make_jwt('{"alg":"none"}', 32),
        make_jwt('{"alg":"HS256"', 32),
    ]
    texts += [
        make_encrypted_pem(make_filler_bytes(data_size), make_filler_bytes(iv_size))
        for data_size, iv_size in ((127, 16), (120, 12), (16, 16))
    ]
    assert not any(map(secret_spans, texts))


@settings(max_examples=500)
@given(
    st.sampled_from(list(KEYS.values())),
    st.integers(0, 50),
    st.binary(max_size=3),
    st.integers(0, 3),
)
def test_corrupted_keys_do_not_raise(key, offset, inserted_bytes, num_removed):
    assert private_key_kind(
        key[:offset] + inserted_bytes + key[offset + num_removed :]
    ) in (None, *KEYS)


def test_redaction_removes_all_secrets(spark):
    texts = [
        None,
        "",
        "plain " + "X" * 60,
        f"é token = '{'ab' * 20}' and {'0' * 32}",
        armoured(KEYS["ec_key"]),
    ]
    redacted_df = redact_secrets(make_corpus(spark, texts))
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        *texts[:3],
        "é [REDACTED]' and [REDACTED]",
        "[REDACTED]",
    ]
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
