"""Test secret detection and redaction. All credentials are fake; keys contain filler bytes."""

import base64
import json
import random
import textwrap

import pytest

from tests.llm.corpora import COLLIDING_COLUMNS, make_docs_df
from tickloom.llm.secret_scan import (
    VALIDATED_KINDS,
    find_secrets,
    redact_secrets,
    with_secrets,
)

FILLER = random.Random(4).randbytes(300)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    size = len(content).to_bytes(1 + (len(content) > 255))
    return (
        bytes([tag, *([0x80 + len(size)] if len(content) > 127 else [])])
        + size
        + content
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY", headers: str = "") -> str:
    body = headers + textwrap.fill(b64(data), 64)
    return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"


def make_jwt(algorithm: str, signature_bytes: int) -> str:
    parts = (
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"test"}',
        FILLER[:signature_bytes],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70"))
RSA_KEY = encode_der(
    0x30, encode_der(0x02, b"\0"), *[encode_der(0x02, FILLER[:130])] * 8
)
EC_KEY = encode_der(
    0x30,
    encode_der(0x02, b"\1"),
    encode_der(0x04, FILLER[:32]),
    encode_der(0xA0, encode_der(0x06, b"\x2b")),
)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(0x02, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(0x04, encode_der(0x04, FILLER[:32])),
)
ENCRYPTED_PKCS8_KEY = encode_der(
    0x30,
    encode_der(0x30, encode_der(0x06, b"\x2a"), ALGORITHM_IDENTIFIER),
    encode_der(0x04, FILLER),
)
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(0x03, FILLER[:33]))
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(FILLER[:51], FILLER[:136])
)
PEM_ENCRYPTION_HEADERS = (
    "Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-EDE3-CBC,00112233AABBCCDD\n\n"
)


def find_confirmed_secrets(text: str) -> list[tuple]:
    return [span for span in find_secrets(text) if span[0] in VALIDATED_KINDS]


@pytest.mark.parametrize(
    "kind, secret",
    [
        *(
            ("private_key", encode_pem(key))
            for key in (RSA_KEY, EC_KEY, PKCS8_KEY, ENCRYPTED_PKCS8_KEY, OPENSSH_KEY)
        ),
        ("private_key", encode_pem(RSA_KEY, "CERTIFICATE")),
        ("private_key", encode_pem(RSA_KEY).replace("\n", "\\n")),
        ("private_key", encode_pem(FILLER[:128], headers=PEM_ENCRYPTION_HEADERS)),
        ("private_key", b64(PKCS8_KEY)),
        ("private_key", EC_KEY.hex().upper()),
        ("private_key", b64(b'{"kty": "EC", "d": "made-up"}')),
        ("signed_token", make_jwt("HS256", 32)),
        ("signed_token", make_jwt("RS256", 256)),
        ("encoded", b64(b"password=made-up")),
        ("encoded", b64(b64(encode_pem(EC_KEY).encode()).encode())),
        ("encoded", make_jwt("ES256", 64).encode().hex()),
    ],
    ids=lambda value: value[:16],
)
def test_well_formed_secrets_are_reported_with_full_span(kind, secret):
    assert find_confirmed_secrets(f"é\U0001f600 {secret} end") == [
        (kind, 3, 3 + len(secret))
    ]


@pytest.mark.parametrize(
    "lookalike",
    [
        encode_pem(PUBLIC_KEY),
        encode_pem(FILLER),
        encode_pem(RSA_KEY[:-1]),
        encode_pem(RSA_KEY + b"\0"),
        encode_pem(RSA_KEY.replace(b"\x02\x81\x82", b"\x02\x81\x83", 1)),
        encode_pem(OPENSSH_KEY[:-1]),
        b64(b'{"kty": "EC", "x": "public"}'),
        b64(b"an ordinary sentence, encoded"),
        b64(b'{"a":' * 5000),
        make_jwt("HS256", 31),
        make_jwt("none", 32),
        "-----BEGIN X-----" * 5000,
    ],
    ids=lambda value: value[:16],
)
def test_lookalikes_fail_validation(lookalike):
    assert find_confirmed_secrets(lookalike) == []


def test_pattern_edge_cases():
    hex_key = "0123456789abcdef01234567"
    assert find_secrets(f'API_key\': "{hex_key}"') == [
        ("assign", 11, 35),
        ("hex", 11, 35),
    ]
    assert (
        find_secrets(f"token=abcde {hex_key[1:]} AKIA{'X' * 15} paſsword=abcdef") == []
    )
    assert find_secrets(f"secret=token=a AKIA{'X' * 16}") == [
        ("assign", 7, 14),
        ("access", 15, 35),
    ]
    assert find_secrets("token=token :abcdef") == []


def test_every_row_is_scanned_and_redacted(spark):
    filler = "word " * 200_000
    cases = [
        (
            1,
            f"token = {'ab' * 20}; {encode_pem(PKCS8_KEY)}!",
            3,
            "token = [SECRET]; [SECRET]!",
        ),
        (2, f"{filler}passwd:made-up", 1, f"{filler}passwd:[SECRET]"),
        (None, f"é {make_jwt('HS512', 64)}", 1, "é [SECRET]"),
        *[(3, "nothing incomprehensibilities", 0, "nothing incomprehensibilities")] * 2,
        (4, "", 0, ""),
        (5, None, 0, None),
    ]
    docs = make_docs_df(spark, [case[:2] for case in cases]).coalesce(2)
    assert [len(row.secrets) for row in with_secrets(docs).collect()] == [
        c[2] for c in cases
    ]
    assert redact_secrets(docs).collect() == [
        (c[0], c[3], *COLLIDING_COLUMNS) for c in cases
    ]
    assert with_secrets(make_docs_df(spark, [])).collect() == []
