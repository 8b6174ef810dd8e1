"""Structural validation of private keys and signed tokens."""

import base64
import binascii
import json
import re

# ASN.1 tags used in DER keys, mapped to letters so that layouts can be matched as strings.
_DER_SEQUENCE_TAG = 0x30
_TAG_LETTERS = {
    0x02: "I",  # INTEGER
    0x04: "O",  # OCTET STRING
    0x06: "D",  # OBJECT IDENTIFIER
    _DER_SEQUENCE_TAG: "S",
    0x81: "X",  # optional, context-specific fields
    0xA0: "X",
    0xA1: "X",
}
# RSA (PKCS #1), DSA, elliptic curve (SEC 1) and PKCS #8, all of which start with a version field.
_UNENCRYPTED_KEY_LAYOUT = re.compile("I{9}S?|I{6}|IOX{0,2}|ISOX{0,2}")
_ENCRYPTED_KEY_LAYOUT = "SO"
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature sizes for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 2049, 64)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid base64."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except binascii.Error:
        return b""


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one private key in DER, OpenSSH or JSON Web Key format."""
    return _is_der_key(data) or _is_openssh_key(data) or _is_private_jwk(data)


def is_signed_token(token: str) -> bool:
    """Return whether a JWT has a payload and a signature of the right size for its ``alg``."""
    header, payload, signature = map(from_base64, token.split("."))
    algorithm = str(_parse_json_object(header).get("alg"))
    return bool(payload) and len(signature) in _SIGNATURE_BYTES.get(algorithm, ())


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER (tag, value) pairs. Return an empty list unless they span ``data`` exactly."""
    fields, offset = [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset += num_length_bytes
            if length < 0x80:
                return []
        fields.append((tag, data[offset : offset + length]))
        offset += length
    return fields if offset == len(data) else []


def _tag_layout(fields: list[tuple[int, bytes]]) -> str:
    return "".join(_TAG_LETTERS.get(tag, "?") for tag, _ in fields)


def _is_der_key(data: bytes) -> bool:
    if (
        not data.startswith(bytes([_DER_SEQUENCE_TAG]))
        or _tag_layout(outer := _parse_der_fields(data)) != "S"
    ):
        return False
    fields = _parse_der_fields(outer[0][1])
    layout = _tag_layout(fields)
    if "SO" in layout and not _tag_layout(
        _parse_der_fields(fields[layout.index("S")][1])
    ).startswith("D"):
        return False
    if _UNENCRYPTED_KEY_LAYOUT.fullmatch(layout):
        return fields[0][1] in (b"\x00", b"\x01")
    # A signature digest has the same layout as an encrypted key, but no cipher parameters.
    return (
        layout == _ENCRYPTED_KEY_LAYOUT
        and _tag_layout(_parse_der_fields(fields[0][1])) == "DS"
    )


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count 1, public and private key."""
    if not data.startswith(_OPENSSH_MAGIC):
        return False

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return int.from_bytes(data[offset : offset + 4]) == 1 and skip_strings(
        offset + 4, 2
    ) == len(data)


def _is_private_jwk(data: bytes) -> bool:
    key = _parse_json_object(data)
    return "kty" in key and isinstance(
        key.get("k" if key["kty"] == "oct" else "d"), str
    )


def _parse_json_object(data: bytes) -> dict:
    if not data.startswith(b"{"):
        return {}
    try:
        return json.loads(data)
    except (ValueError, RecursionError):
        return {}
