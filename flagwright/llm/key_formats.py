"""Structural checks that detect private keys and signed tokens in decoded bytes."""

from __future__ import annotations

import json

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Size of the shortest private key encoding (Ed25519).
_MIN_KEY_BYTES = 48

# Valid first bytes, versions and algorithm IDs for an OpenPGP secret-key packet.
_OPENPGP_SECRET_KEY = (b"\x94", b"\x95", b"\x96", b"\xc5")
_OPENPGP_VERSIONS = (4, 5, 6)
_OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Valid signature lengths in bytes for each JSON Web Signature (JWS) algorithm.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}


def private_key_kind(data: bytes) -> str | None:
    """Return the key format if `data` is a private key with no trailing bytes.

    Return None for anything else, including public keys and certificates.
    """
    try:
        if data.startswith(_OPENPGP_SECRET_KEY):
            return _detect_openpgp_kind(data)
        return (
            _detect_openssh_kind(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_kind(data)
        )
    except ValueError:
        return None


def is_encrypted_key(data: bytes, iv: bytes) -> bool:
    """Check whether the body of a traditional encrypted key file is a whole number of IV-sized cipher blocks."""
    return (
        len(iv) in (8, 16) and len(data) >= _MIN_KEY_BYTES and len(data) % len(iv) == 0
    )


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check whether the header is a JSON object whose `alg` is consistent with the signature length."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_BYTES.get(
        str(fields.get("alg")), ()
    )


def _detect_der_kind(data: bytes) -> str | None:
    ((outer_tag, body),) = _parse_der_elements(data)
    tags, contents = zip(*_parse_der_elements(body))
    if outer_tag != _SEQUENCE or not all(contents[:3]):
        return None
    version = contents[0]
    if tags[:9] == (_INTEGER,) * 9 and version in (b"\0", b"\1"):
        return "rsa_key"
    if tags == (_INTEGER,) * 6 and version == b"\0":
        return "dsa_key"
    if (
        tags[:2] == (_INTEGER, _OCTETS)
        and version == b"\1"
        and 20 <= len(contents[1]) <= 72
    ):
        return "ec_key"
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS) and version in (b"\0", b"\1"):
        return (
            "pkcs8_key"
            if _is_algorithm_identifier(contents[1])
            and len(_parse_der_elements(contents[2])) == 1
            else None
        )
    # A digest has the same layout, but its algorithm identifier has no parameter sequence.
    if tags == (_SEQUENCE, _OCTETS) and [
        tag for tag, _ in _parse_der_elements(contents[0])
    ] == [_OBJECT_ID, _SEQUENCE]:
        return "encrypted_key"
    return None


def _is_algorithm_identifier(data: bytes) -> bool:
    return _parse_der_elements(data)[0][0] == _OBJECT_ID


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse consecutive DER elements into (tag, contents) pairs. The elements must span `data` exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            num_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
        if offset + length > len(data):
            raise ValueError("An element is longer than what holds it")
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements


def _detect_openssh_kind(data: bytes) -> str | None:
    """Detect an OpenSSH key by its layout: cipher, KDF name, KDF options, key count, public keys, private section."""
    offset = len(_OPENSSH_MAGIC)
    for _ in range(3):
        offset = _skip_string(data, offset)
    num_keys = int.from_bytes(data[offset : offset + 4])
    offset = offset + 4
    for _ in range(num_keys + 1):
        offset = _skip_string(data, offset)
    return "openssh_key" if num_keys and offset == len(data) else None


def _skip_string(data: bytes, offset: int) -> int:
    end = offset + 4 + int.from_bytes(data[offset : offset + 4])
    if end > len(data):
        raise ValueError("A string is longer than what holds it")
    return end


def _detect_openpgp_kind(data: bytes) -> str | None:
    """Detect an OpenPGP key by its first packet (version, timestamp, algorithm). Packets must span `data` exactly."""
    start, offset = _packet_body_bounds(data, 0)
    version, _, _, _, _, algorithm = data[start:offset][:6]
    while offset < len(data):
        _, offset = _packet_body_bounds(data, offset)
    return (
        "openpgp_key"
        if version in _OPENPGP_VERSIONS and algorithm in _OPENPGP_ALGORITHMS
        else None
    )


def _packet_body_bounds(data: bytes, offset: int) -> tuple[int, int]:
    """Return the start and end offsets of an OpenPGP packet body. Bit 0x40 of the tag selects the header format."""
    tag, length_byte = data[offset : offset + 2]
    if not tag & 0x40:
        start = offset + 1 + (1 << (tag & 3))
        length = int.from_bytes(data[offset + 1 : start])
    elif length_byte < 192:
        start, length = offset + 2, length_byte
    elif length_byte < 224:
        start = offset + 3
        length = int.from_bytes(data[offset + 1 : offset + 3]) - (192 << 8) + 192
    else:
        start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    if not tag & 0x80 or not 0 <= length <= len(data) - start:
        raise ValueError("A packet is malformed, or longer than what holds it")
    return start, start + length
