"""Exact substring deduplication: remove byte strings that occur in an earlier document.

Equal substrings are adjacent in a suffix array. A single corpus-wide array would shuffle every byte
many times, so the corpus is partitioned by content into groups that can be sorted independently:

1. A substring's anchor (minimizer) is its window with the smallest rolling hash, so equal substrings
   have equal anchors. A frequency count finds repeated anchors. No other text can be a duplicate.
2. Passages around those anchors are shuffled by the anchors' partition keys to co-locate all copies.
3. Each group is highly repetitive, so its suffix array is built with prefix-free parsing. Adjacent
   entries are then compared byte for byte.
4. The passages of a hot anchor are split across several groups. The earliest occurrences in each of
   those groups are shuffled again, this time by a hash of the full substring, and compared.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm import arrays
from tickloom.llm.buckets import (
    BUCKET_BYTES,
    KeyOccurrences,
    TextBuckets,
    compute_key_frequencies,
    pack_by_bucket,
    read_key_frequencies,
    unpack_entries,
)
from tickloom.llm.prefix_free import suffix_array

MAX_GROUP_COPIES = 1024
# Size of a page of text, whose anchors share a partition key.
_PAGE_BYTES = 1024
# Text is hashed in slices of this size, which also limits passage length.
_SLICE_BYTES = 1 << 16
# Target amount of text per suffix array.
_SORT_BYTES = 1 << 19
# Bucket count multiplier for individual substrings, which take more space than passages.
_STRING_SALTS = 8

_PASSAGES_SCHEMA = (
    "bucket int, group array<bigint>, split array<boolean>, doc_id array<bigint>,"
    " origin array<bigint>, start array<bigint>, text array<binary>"
)
_MATCHES_SCHEMA = (
    "bucket int, doc_id array<bigint>, origin array<bigint>, start array<bigint>,"
    " end array<bigint>, undecided array<binary>"
)
_REPEATS_SCHEMA = "bucket int, start array<bigint>, end array<bigint>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 50,
    *,
    group_copies: int = MAX_GROUP_COPIES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    Text is processed as UTF-8 bytes. A byte is removed if it lies in a ``length``-byte substring
    that also occurs in a document with a smaller id. Substrings never cross document boundaries and
    are matched against the original input. Spans are maximal, sorted and end-exclusive. They may
    split a character, so ``kept`` is binary. Hashes only affect partitioning, never the result.

    Null text is treated as empty, and long texts are never truncated. Rows that share an id each
    get a result and are not deduplicated against each other. Rows with a null id are left intact
    and excluded from matching. Other columns are ignored, and empty input gives empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    buckets = TextBuckets(docs, bucket_bytes)
    num_buckets = buckets.count

    def get_anchor_occurrences(docs: pa.Table) -> KeyOccurrences:
        anchors = _find_anchors(docs, length)
        weights = arrays.ceil_div(anchors.strings, length)
        return KeyOccurrences(anchors.keys, anchors.starts // _PAGE_BYTES, weights)

    def partition_passages(bucket: int, docs: pa.Table, mail: pa.Table) -> pa.Table:
        anchors = _find_anchors(docs, length)
        log_frequencies, partition_keys = read_key_frequencies(
            anchors.keys, mail, num_buckets
        )
        passages = _extract_passages(
            bucket, docs, anchors, log_frequencies, partition_keys, length, group_copies
        )
        return pack_by_bucket(passages["group"].to_numpy() % num_buckets, passages)

    def match_passages(mail: pa.Table) -> pa.Table:
        matches = pa.concat_tables(
            _find_repeats(batch, length)
            for batch in _batch_passages_by_group(unpack_entries(mail))
        )
        target_buckets = matches["hash"].to_numpy() % (num_buckets * _STRING_SALTS)
        return pack_by_bucket(target_buckets, matches.drop_columns("hash"))

    passages = buckets.apply_with(
        compute_key_frequencies(buckets, get_anchor_occurrences),
        partition_passages,
        _PASSAGES_SCHEMA,
    )
    matches = buckets.deliver(passages).applyInArrow(match_passages, _MATCHES_SCHEMA)
    repeats = buckets.deliver(matches).applyInArrow(_resolve_repeats, _REPEATS_SCHEMA)
    return buckets.apply_with(repeats, _remove_repeats, _RESULT_SCHEMA)


class _Anchors(NamedTuple):
    """Runs of consecutive substrings sharing an anchor. ``starts`` are byte offsets in the bucket."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    strings: np.ndarray


def _find_anchors(docs: pa.Table, length: int) -> _Anchors:
    data, offsets = arrays.concat_bytes(docs["text"])
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[offsets] = boundaries[start_limits] = boundaries[::_SLICE_BYTES] = True

    anchor_width = arrays.ceil_div(5 * length, 8)
    num_substrings = max(len(data) - length + 1, 0)
    keys = [np.zeros(0, np.uint64)]
    for start in range(0, num_substrings, _SLICE_BYTES):
        hashes = arrays.rolling_hashes(
            data[start : start + _SLICE_BYTES + length - 1], anchor_width
        )
        min_hashes = _sliding_minimum(hashes, length - anchor_width + 1)
        slice_boundaries = boundaries[start : start + len(min_hashes)]
        slice_boundaries[1:] |= min_hashes[1:] != min_hashes[:-1]
        keys.append(min_hashes[slice_boundaries])

    starts = np.flatnonzero(boundaries[:num_substrings])
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (starts < start_limits[rows]) & docs["doc_id"].is_valid().to_numpy()[
        rows
    ]
    columns = np.concatenate(keys), rows, starts, np.diff(starts, append=num_substrings)
    return _Anchors(*(column[is_valid] for column in columns))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_passages(
    bucket: int,
    docs: pa.Table,
    anchors: _Anchors,
    log_frequencies: np.ndarray,
    partition_keys: np.ndarray,
    length: int,
    group_copies: int,
) -> pa.Table:
    """Extract the maximal spans of a bucket whose substrings all belong to the same group."""
    _, rows, starts, substring_counts, partition_keys, log_frequencies = (
        c[log_frequencies > 0] for c in (*anchors, partition_keys, log_frequencies)
    )
    slice_ids = starts // _SLICE_BYTES
    num_salts = arrays.ceil_div(
        1 << log_frequencies.astype(np.int64), group_copies
    ).astype(np.uint64)
    groups = arrays.mix64(
        arrays.mix64(partition_keys)
        + arrays.mix64(bucket << 32 | slice_ids) % num_salts
    )

    gaps = starts - arrays.lengths_to_offsets(substring_counts)[:-1]
    run_starts, run_lengths = arrays.find_runs(
        groups, num_salts > 1, rows, slice_ids, gaps
    )
    ends = (starts + substring_counts)[run_starts + run_lengths - 1] + length - 1
    data, _ = arrays.concat_bytes(docs["text"])
    return pa.table(
        {
            "group": groups[run_starts].astype(np.int64),
            "split": num_salts[run_starts] > 1,
            "doc_id": docs["doc_id"].take(rows[run_starts]),
            "origin": np.full(len(run_starts), bucket),
            "start": starts[run_starts],
            "text": _slice_bytes(data, starts[run_starts], ends),
        }
    )


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _batch_passages_by_group(passages: pa.Table) -> list[pa.Table]:
    """Split passages into batches sized for one suffix array, keeping each group together."""
    passages = passages.sort_by("group")
    group_offsets = np.append(
        arrays.find_runs(passages["group"].to_numpy())[0], len(passages)
    )
    group_sizes = np.diff(arrays.concat_bytes(passages["text"])[1][group_offsets])
    return [
        passages[group_offsets[batch.start] : group_offsets[batch.stop]]
        for batch in arrays.chunk_slices(group_sizes, _SORT_BYTES)
    ]


def _find_repeats(passages: pa.Table, length: int) -> pa.Table:
    """Return repeated spans in these passages, plus substrings that may occur in another group."""
    data, offsets = arrays.concat_bytes(passages["text"])
    passage_ids = arrays.parent_indices(np.diff(offsets))
    is_valid_start = np.arange(len(data)) + length <= offsets[1:][passage_ids]

    order = suffix_array(data)
    order = order[is_valid_start[order]]
    substrings = np.lib.stride_tricks.sliding_window_view(data, length).view(
        f"S{length}"
    )[:, 0]
    run_starts, run_lengths = arrays.find_runs(substrings[order])
    doc_ids = passages["doc_id"].to_numpy()[passage_ids[order]]
    is_repeat = np.zeros(len(data), bool)
    is_repeat[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_starts), run_lengths
    )

    def build_matches(
        starts: np.ndarray, counts, unresolved: pa.Array, hashes: np.ndarray
    ) -> pa.Table:
        metadata = passages.select(["doc_id", "origin", "start"]).take(
            passage_ids[starts]
        )
        bucket_offsets = (
            metadata["start"].to_numpy() + starts - offsets[passage_ids[starts]]
        )
        return pa.table(
            {
                "doc_id": metadata["doc_id"],
                "origin": metadata["origin"],
                "start": bucket_offsets,
                "end": bucket_offsets + counts + length - 1,
                "undecided": unresolved,
                "hash": arrays.mix64(hashes),
            }
        )

    starts, counts = arrays.find_runs(is_repeat, passage_ids)
    starts, counts = starts[is_repeat[starts]], counts[is_repeat[starts]]
    groups = passages["group"].to_numpy()
    confirmed = build_matches(
        starts, counts, pa.nulls(len(starts), pa.binary()), groups[passage_ids[starts]]
    )
    starts = np.flatnonzero(
        is_valid_start & ~is_repeat & passages["split"].to_numpy()[passage_ids]
    )
    if not len(starts):
        return confirmed
    hashes = arrays.rolling_hashes(data, length)[starts]
    unresolved = build_matches(
        starts, 1, _slice_bytes(data, starts, starts + length), hashes
    )
    return pa.concat_tables([confirmed, unresolved])


def _resolve_repeats(mail: pa.Table) -> pa.Table:
    """Check unresolved substrings for duplicates and route all repeats to their source buckets."""
    matches = unpack_entries(mail)
    unresolved = matches.filter(matches["undecided"].is_valid())
    codes, _ = arrays.factorize(unresolved["undecided"].combine_chunks())
    doc_ids = unresolved["doc_id"].to_numpy()
    cross_group_repeats = unresolved.filter(
        doc_ids > arrays.min_by_group(codes, doc_ids)[codes]
    )
    repeats = pa.concat_tables(
        [matches.filter(matches["undecided"].is_null()), cross_group_repeats]
    )
    return pack_by_bucket(
        repeats["origin"].to_numpy(), repeats.select(["start", "end"])
    )


def _remove_repeats(_: int, docs: pa.Table, mail: pa.Table) -> pa.Table:
    """Merge each document's repeated spans and remove them from its text."""
    data, offsets = arrays.concat_bytes(docs["text"])
    repeats = unpack_entries(mail).sort_by("start")
    starts = repeats["start"].to_numpy()
    ends = np.maximum.accumulate(repeats["end"].to_numpy())
    rows = np.searchsorted(offsets, starts, "right") - 1
    run_starts, run_lengths = arrays.find_runs(
        rows, np.cumsum(starts > np.roll(ends, 1))
    )
    rows = rows[run_starts]
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_counts = np.bincount(rows, minlength=len(docs))
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
        arrays.lengths_to_offsets(span_counts)
    ]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.to_list_array(spans, span_counts),
            "kept": arrays.to_binary_array(
                retained_bytes, offsets - cumulative_removed
            ),
        }
    )
