"""Index arithmetic on flat NumPy arrays, and conversions to and from Arrow."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with evenly mixed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
RLE_LIST_TYPE = "struct<runs binary, ends binary>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of each ``width``-byte window. Use the hashes' high bits."""
    hashes = (data.astype(np.uint64) + 1) * GOLDEN_GAMMA
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hashes[:-step] * pow(GOLDEN_GAMMA, covered, 1 << 64) + hashes[step:]
        covered += step
    return hashes


def ceil_div(dividend, divisor):
    """Divide integers, rounding up."""
    return -(-dividend // divisor)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's integer code and the distinct values, in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize``, but for mostly distinct integers, where sorting beats a hash table."""
    candidate_idx, first_idx = _find_candidate_duplicates(keys)
    # Resolve hash collisions: regroup keys that differ from the first key with the same hash.
    collisions = np.flatnonzero(keys[candidate_idx] != keys[first_idx])
    _, unique_idx, inverse = np.unique(
        keys[candidate_idx[collisions]], return_index=True, return_inverse=True
    )
    first_idx[collisions] = candidate_idx[collisions[unique_idx[inverse]]]

    is_first = np.ones(len(keys), bool)
    is_first[candidate_idx] = candidate_idx == first_idx
    codes = np.cumsum(is_first, dtype=np.int32) - 1
    codes[candidate_idx] = codes[first_idx]
    return codes, keys[is_first]


def _find_candidate_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys whose short hash occurred earlier, and of its first occurrence.

    The hash and index are packed into one integer because a plain sort is several times faster
    than an argsort. Indices with the same hash are returned in ascending order.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys.astype(np.uint64)
    packed *= GOLDEN_GAMMA
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    prev_idx = np.flatnonzero(packed[1:] ^ packed[:-1] <= index_mask)
    starts, lengths = find_runs(prev_idx - np.arange(len(prev_idx)))
    candidates = packed[prev_idx + 1]
    first_seen = np.repeat(packed[prev_idx[starts]], lengths)
    return (candidates & index_mask).view(np.int64), (first_seen & index_mask).view(
        np.int64
    )


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value for each group id."""
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten Arrow lists into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets; the inverse of ``concat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def encode_binary_lists(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode each list as a binary value, which Spark copies in bulk instead of per element."""
    return to_binary_array(
        values.view(np.uint8), lengths_to_offsets(lengths) * values.itemsize
    )


def decode_binary_lists(
    lists: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_binary_lists`` into flat values and list lengths."""
    data, offsets = concat_bytes(lists)
    values = data.view(dtype)
    return values, np.diff(offsets) // values.itemsize


def encode_rle_lists(values: np.ndarray, lengths: np.ndarray) -> pa.StructArray:
    """Run-length encode lists as ``RLE_LIST_TYPE``: one value per run and a bitmap of run ends."""
    offsets = lengths_to_offsets(lengths)
    bitmap_sizes = ceil_div(lengths, 8)
    changed = np.ones(len(values) + 1, bool)
    changed[1:-1] = values[1:] != values[:-1]
    changed[offsets] = True
    ends = np.flatnonzero(changed[1:])
    counts = np.diff(np.searchsorted(ends, offsets))
    bits = np.zeros(8 * bitmap_sizes.sum(), bool)
    bits[
        ends + np.repeat((8 * lengths_to_offsets(bitmap_sizes) - offsets)[:-1], counts)
    ] = True
    fields = [
        encode_binary_lists(values[ends], counts),
        encode_binary_lists(np.packbits(bits), bitmap_sizes),
    ]
    return pa.StructArray.from_arrays(fields, ["runs", "ends"])


def decode_rle_lists(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode the output of ``encode_rle_lists`` into flat values."""
    values, counts = decode_binary_lists(pc.struct_field(lists, "runs"), dtype)
    bitmaps, offsets = concat_bytes(pc.struct_field(lists, "ends"))
    ends = np.flatnonzero(np.unpackbits(bitmaps).view(bool)) + 1
    starts = np.maximum(np.append(0, ends)[:-1], np.repeat(8 * offsets[:-1], counts))
    return np.repeat(values, ends - starts)
