"""Word tokenisation and shingling. Words are delimited by ASCII whitespace."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.session import register_pickle_by_value

# Hash texts in batches of about this size so that intermediate arrays fit in the CPU cache.
_BATCH_BYTES = 1 << 19


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def bulk_word_count(text: Column) -> Column:
    """Compute ``word_count`` for full documents in a Python UDF that avoids per-word strings."""
    register_pickle_by_value()

    def count(texts: pa.Array) -> pa.Array:
        counts = [_count_words(batch) for batch in _split_batches(texts)]
        return pa.array(np.concatenate(counts), pa.int32())

    return F.arrow_udf(count, "int")(F.coalesce(text, F.lit("")).cast("binary"))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's text index and word id, in order, and the vocabulary indexed by id."""
    token_lists = pc.ascii_split_whitespace(texts)
    word_ids, vocabulary = arrays.factorize(token_lists.flatten())
    non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[word_ids]
    return (
        arrays.parent_indices(arrays.list_lengths(token_lists))[non_empty],
        word_ids[non_empty],
        vocabulary,
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    A shingle is ``width`` consecutive ASCII-lowercased words. A shorter text yields one shingle,
    and a text with no words yields none.
    """
    shingles, sizes = zip(
        *(_shingle_batch(batch, width) for batch in _split_batches(texts))
    )
    return np.concatenate(shingles), np.concatenate(sizes)


def _split_batches(texts: pa.Array) -> list[pa.Array]:
    """Split the array into consecutive batches of whole texts, always returning at least one."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return [texts[rows] for rows in arrays.chunk_slices(sizes, _BATCH_BYTES)] or [texts]


def _shingle_batch(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_counts = _hash_words(pc.ascii_lower(texts))

    # Zero-pad each text to complete short shingles and stop shingles from crossing text boundaries.
    padded = np.zeros(len(hashes) + width * len(texts), np.uint64)
    padded[_prefix_mask(word_counts, word_counts + width)] = hashes
    window_hashes = padded.copy()
    for shift in range(1, width):
        window_hashes *= arrays.GOLDEN_GAMMA
        window_hashes[:-shift] += padded[shift:]

    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes[_prefix_mask(counts, word_counts + width)]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    duplicate_counts = np.diff(np.searchsorted(np.flatnonzero(is_duplicate), offsets))
    return shingles[~is_duplicate[:-1]], counts - duplicate_counts


def _prefix_mask(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a flat mask selecting the first ``counts`` items of lists of the given ``lengths``."""
    run_lengths = np.column_stack([counts, lengths - counts]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), run_lengths)


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data >= 0x09) & (data <= 0x0D)


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.concat_bytes(texts)
    is_space = _is_whitespace(data)
    after_boundary = np.append(True, is_space)
    after_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(after_boundary[:-1] & ~is_space), offsets)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words in 8-byte chunks. Return the 64-bit hashes in order and each text's word count."""
    data, offsets = arrays.concat_bytes(texts)
    padded = np.insert(data, [*offsets, *[len(data)] * 7], ord(" "))
    boundaries = np.flatnonzero(np.diff(_is_whitespace(padded)))
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    chunks = np.lib.stride_tricks.sliding_window_view(padded, 8).view("<u8")[:, 0]

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        word_bytes = chunks[positions] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        ).view(np.uint64)
        return arrays.mix64(word_bytes + arrays.mix64(remaining_bytes))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * arrays.concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
