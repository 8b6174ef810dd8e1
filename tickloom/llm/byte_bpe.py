"""Byte-level BPE from a file of merge ranks, backed by SentencePiece.

SentencePiece merges the adjacent pair with the highest score, while byte-level BPE merges the one
with the lowest rank. A model that uses the tokens as pieces, with one character per byte and the
negated rank as score, therefore produces the same ids. It is serialised directly, without training.
"""

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickloom.llm import arrays
from tickloom.llm.pre_tokens import pre_tokenize
from tickloom.session import register_pickle_by_value

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Map bytes to code points starting at U+0100, none of which SentencePiece treats specially.
_BYTE_TO_CODE_POINT = {byte: 0x100 + byte for byte in range(256)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}
_CHUNK_BYTES = 4 << 20
# Batch pre-tokens, since SentencePiece's call overhead exceeds the cost of encoding one.
_CHARS_PER_CALL = 512


def read_ranks(path: str | None = None) -> list[bytes]:
    """Read tokens in rank order from ``<base64> <rank>`` lines, by default in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        .read_text()
        .splitlines()
    )
    tokens = {
        int(rank): base64.b64decode(token) for token, rank in map(str.split, lines)
    }
    if sorted(tokens) != list(range(len(lines))):
        raise ValueError("the ranks must count from 0 without gaps or repeats")
    return [tokens[rank] for rank in range(len(tokens))]


def build_sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialise a ``ModelProto`` whose ids index into ``tokens``, plus an unused unknown piece."""
    if not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError("every single byte must be a token")
    # Field numbers and enum values come from sentencepiece_model.proto.
    pieces = [
        _encode_proto_field(1, _bytes_to_chars(token).encode())
        + _encode_proto_field(2, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    unknown_piece = _encode_proto_field(1, b"<unk>") + _encode_proto_field(3, 2)
    bpe_type = _encode_proto_field(3, 2)
    # Disable the dummy prefix, whitespace collapsing and whitespace escaping.
    normalizer_spec = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    encoded_pieces = b"".join(
        _encode_proto_field(1, piece) for piece in [*pieces, unknown_piece]
    )
    return (
        encoded_pieces
        + _encode_proto_field(2, bpe_type)
        + _encode_proto_field(3, normalizer_spec)
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


class BytePairCodec:
    """Column functions that convert between text and token ids, with no shuffle or row loss."""

    def __init__(self, spark: SparkSession, tokens: list[bytes]):
        register_pickle_by_value()
        self._model = spark.sparkContext.broadcast(build_sentencepiece_model(tokens))

    def encode(self, text: Column | str) -> Column:
        """Encode a full text as token ids, handling each ``pre_tokenize`` match independently.

        Null text yields an empty array. Special tokens are not recognised and are encoded as
        ordinary text. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        model = self._model

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model.value)
            for texts in batches:
                chunks = arrays.chunk_slices(
                    pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
                )
                yield pa.concat_arrays(
                    [_encode_texts(texts[chunk], processor) for chunk in chunks]
                )

        return F.arrow_udf(encode, "array<int>")(
            F.make_valid_utf8(F.coalesce(text, F.lit("")))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or null if the array is null or has a null or unknown id."""
        model = self._model

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model.value)
            pieces = processor.id_to_piece(list(range(processor.unk_id())))
            tokens = pa.array(
                [
                    piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                    for piece in pieces
                ]
            )
            for id_lists in batches:
                yield pa.concat_arrays(
                    [
                        _decode_token_ids(id_lists[chunk], tokens)
                        for chunk in arrays.chunk_slices(
                            arrays.list_lengths(id_lists), 1 << 20
                        )
                    ]
                )

        return F.arrow_udf(decode, "binary")(ids)


def _encode_texts(texts: pa.Array, processor: SentencePieceProcessor) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct pre-token only once."""
    pre_tokens, offsets = pre_tokenize(texts)
    codes, distinct = arrays.factorize(pre_tokens)
    ids = _encode_pre_tokens(distinct, processor).take(codes)
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _encode_pre_tokens(
    pre_tokens: pa.BinaryArray, processor: SentencePieceProcessor
) -> pa.ListArray:
    """Return the token ids of each pre-token.

    Pre-tokens are encoded in batches, each followed by a space as a delimiter. No piece contains
    that character, so merges never cross it and it is encoded as the unknown id.
    """
    data, offsets = arrays.concat_bytes(pre_tokens)
    code_points = np.insert(
        data.astype("<u2") + _BYTE_TO_CODE_POINT[0], offsets[1:], ord(" ")
    )
    text, offsets = code_points.tobytes().decode("utf-16-le"), offsets + np.arange(
        len(offsets)
    )
    batches = (
        text[offsets[chunk.start] : offsets[chunk.stop]]
        for chunk in arrays.chunk_slices(np.diff(offsets), _CHARS_PER_CALL)
    )
    ids = np.fromiter(chain.from_iterable(map(processor.encode, batches)), np.int32)
    ends = np.flatnonzero(ids == processor.unk_id())
    return arrays.to_list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    joined = pc.binary_join(
        arrays.to_list_array(token_bytes, arrays.list_lengths(id_lists)), b""
    )
    return pc.if_else(id_lists.is_valid(), joined, None)
