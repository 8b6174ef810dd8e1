"""Credential detection and redaction.

Three patterns are reported without validation: a value assigned to a key such as ``password``, an
AWS access key id, and a long hex string. Base64 is too common to report on a match alone, so each
candidate is decoded and reported only if it parses as a private key or a signed token, or encodes
text containing a credential. Certificates, public keys, images and random strings fail this check.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.key_formats import from_base64, is_private_key, is_signed_token
from tickloom.session import register_pickle_by_value

PATTERN_KINDS = ("assign", "access", "hex")
VALIDATED_KINDS = ("private_key", "signed_token", "encoded")
KINDS = PATTERN_KINDS + VALIDATED_KINDS

_MIN_ASSIGNED_LENGTH = 6
_ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# A PEM block may be on one line or have escaped line breaks, as in a JSON string.
_PEM_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----((?:[^-]++|-[^-])++)-----END [A-Z0-9 ]+-----"
)
_LINE_BREAKS = re.compile(r"\s|\\[nr]")
_CIPHER_HEADER = re.compile(
    r"Proc-Type: 4,ENCRYPTED\W+[nr\\]*DEK-Info: [A-Z0-9-]+,([0-9A-F]{16})+"
)
_JWT = re.compile(r"(?<![\w-])e[wy][\w-]++\.[\w-]++\.[\w-]++", re.ASCII)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_HEX_BYTES = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})++)")

# Every finding contains a match of this pattern, so Arrow can use it as a vectorised prefilter.
_ANY_CANDIDATE = f"{_ASSIGNMENT.pattern}|{_BASE64.pattern}|-----BEGIN"
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def find_secrets(
    text: str, *, whole_assignments: bool = False
) -> list[tuple[str, int, int]]:
    """Return a (kind, start, end) span for each secret, sorted by start, then by ``KINDS`` order.

    Offsets are in code points and the end is exclusive. An ``assign`` span covers only the value,
    which is the part to redact. With ``whole_assignments`` it starts at the key name instead.
    """
    spans = [
        *_find_pattern_spans(text, whole_assignments),
        *_find_validated_spans(text),
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_pattern_spans(
    text: str, whole_assignments: bool
) -> Iterator[tuple[str, int, int]]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span(0 if whole_assignments else 1)
    yield from (("access", *match.span()) for match in _AWS_ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield non-overlapping validated spans, preferring the largest enclosing structure."""
    reported = bytearray(len(text))
    for pattern, classify in (
        (_PEM_BLOCK, _classify_pem_block),
        (_JWT, _classify_token),
        (_BASE64, _classify_encoded),
    ):
        for match in pattern.finditer(text):
            start, end = match.span()
            if reported.find(1, start, end) < 0 and (kind := classify(match)):
                reported[start:end] = b"\1" * (end - start)
                yield kind, start, end


def _classify_pem_block(match: re.Match) -> str | None:
    """Classify a PEM block by its body, ignoring the label.

    An encrypted body must be a whole number of cipher blocks.
    """
    body, encrypted = _CIPHER_HEADER.subn("", match[1])
    body = _LINE_BREAKS.sub("", body)
    data = from_base64(body) if body.isascii() else b""
    is_valid = data and len(data) % 8 == 0 if encrypted else is_private_key(data)
    return "private_key" if is_valid else None


def _classify_token(match: re.Match) -> str | None:
    return "signed_token" if is_signed_token(match[0]) else None


def _classify_encoded(match: re.Match) -> str | None:
    """Decode a hex or base64 candidate and scan it recursively for secrets.

    Each decoding shrinks the text by at least a quarter, so no depth limit is needed.
    """
    hex_match = _HEX_BYTES.fullmatch(match[0])
    data = bytes.fromhex(hex_match[1]) if hex_match else from_base64(match[0])
    if is_private_key(data):
        return "private_key"
    try:
        nested_spans = find_secrets(data.decode())
    except UnicodeDecodeError:
        return None
    return "encoded" if any(kind != "hex" for kind, _, _ in nested_spans) else None


def _scan(
    text: Column, batch_fn, result_type: str, whole_assignments: bool = False
) -> Column:
    """Apply ``batch_fn(texts, spans)`` per batch. Only prefiltered texts are scanned in Python."""
    register_pickle_by_value()
    find_spans = partial(find_secrets, whole_assignments=whole_assignments)

    def scan(texts: pa.Array) -> pa.Array:
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, _ANY_CANDIDATE)
        ).to_pylist()
        return batch_fn(
            texts, {row: find_spans(texts[row].as_py()) for row in candidate_rows}
        )

    return F.arrow_udf(scan, result_type)(F.make_valid_utf8(text))


def with_secrets(docs: DataFrame, *, whole_assignments: bool = False) -> DataFrame:
    """Add a ``secrets`` column with the spans that ``find_secrets`` detects in the full ``text``.

    Spans of different kinds may overlap. Every row gets an array regardless of its id, and a null
    text gets an empty one. See ``find_secrets`` for ``whole_assignments``.
    """

    def to_span_lists(texts: pa.Array, spans_by_row: dict[int, list]) -> pa.Array:
        return pa.array(
            [spans_by_row.get(row, ()) for row in range(len(texts))], pa.list_(_SPAN)
        )

    result_type = "array<struct<kind: string, start: int, end: int>>"
    secrets = _scan(F.col("text"), to_span_lists, result_type, whole_assignments)
    return docs.withColumn("secrets", secrets)


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and all other text are preserved. A null text stays null.
    """

    def redact_text(text: str, spans: list[tuple[str, int, int]]) -> str:
        segments, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*segments, text[cursor:]])

    def redact_batch(texts: pa.Array, spans_by_row: dict[int, list]) -> pa.Array:
        candidate_mask = pa.array(
            [row in spans_by_row for row in range(len(texts))], pa.bool_()
        )
        redacted_texts = [
            redact_text(texts[row].as_py(), spans)
            for row, spans in spans_by_row.items()
        ]
        return pc.replace_with_mask(
            texts, candidate_mask, pa.array(redacted_texts, texts.type)
        )

    return docs.withColumn("text", _scan(F.col("text"), redact_batch, "string"))
