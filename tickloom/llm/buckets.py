"""Partition documents into task-sized buckets and count key frequencies across buckets.

A corpus has nearly as many shingles as bytes, too many to shuffle as individual rows. Buckets
therefore exchange batched messages: one row of lists per source and destination bucket.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.session import register_pickle_by_value, get_parallelism

BUCKET_BYTES = 8 << 20
_ROW_BYTES = 128


class TextBuckets:
    """``doc_id`` and ``text``, hash-partitioned into buckets of about ``bucket_bytes``.

    Null text is treated as empty, and duplicate texts are distributed like any other rows. Row
    order within a bucket is deterministic across passes and retries, so a position in a bucket is
    a stable identifier. Passes in the same query reuse a single shuffle of the text.
    """

    def __init__(self, docs: DataFrame, bucket_bytes: int = BUCKET_BYTES):
        register_pickle_by_value()
        df = docs.select(
            F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
        )
        total_bytes = df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        self.count = max(
            get_parallelism(docs.sparkSession),
            arrays.ceil_div(total_bytes, bucket_bytes),
        )
        bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count))
        self._rows = self.deliver(df.withColumn("bucket", bucket.cast("int")))

    def deliver(self, df: DataFrame) -> GroupedData:
        """Group rows by ``bucket``, one bucket per task; hashing would give some tasks several."""
        return df.repartitionById(self.count, "bucket").groupBy("bucket")

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func(bucket, docs)`` to each bucket and return the combined rows."""

        def apply_to_bucket(key, docs):
            return func(key[0].as_py(), _sort_docs(docs))

        return self._rows.applyInArrow(apply_to_bucket, schema)

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup documents and messages by bucket and apply ``func(bucket, docs, messages)``."""

        def apply_to_bucket(key, docs, bucket_messages):
            return func(key[0].as_py(), _sort_docs(docs), bucket_messages)

        return self._rows.cogroup(self.deliver(messages)).applyInArrow(
            apply_to_bucket, schema
        )


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def pack_by_bucket(bucket_ids: np.ndarray, entries: pa.Table) -> pa.Table:
    """Pack entries into one row of lists per destination ``bucket``, preserving their order."""
    order = _argsort_by_bucket(bucket_ids)
    starts, lengths = arrays.find_runs(bucket_ids[order])
    lists = {
        name: arrays.to_list_array(entries[name].combine_chunks().take(order), lengths)
        for name in entries.column_names
    }
    return pa.table({"bucket": bucket_ids[order[starts]].astype(np.int32), **lists})


def unpack_entries(packed: pa.Table) -> pa.Table:
    """Flatten the list columns of packed rows into one row per entry."""
    names = [field.name for field in packed.schema if pa.types.is_list(field.type)]
    return pa.table({name: pc.list_flatten(packed[name]) for name in names})


def _argsort_by_bucket(bucket_ids: np.ndarray) -> np.ndarray:
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    return np.argsort(downcast_ids, kind="stable")


class KeyOccurrences(NamedTuple):
    """A bucket's 64-bit keys, with the position and weight of each occurrence."""

    keys: np.ndarray
    places: np.ndarray
    weights: np.ndarray | None = None


def compute_key_frequencies(
    buckets: TextBuckets, get_occurrences: Callable[[pa.Table], KeyOccurrences]
) -> DataFrame:
    """Return corpus-wide key frequencies as messages to each bucket; see ``read_key_frequencies``.

    Keys are pre-aggregated within each bucket, so even the hottest key costs one entry per bucket.
    A key is identified by its reducer (``teller``, the bucket that counts it) and a 32-bit hash.
    Keys that collide on both are counted together, which overestimates their frequency but never
    separates equal keys.
    """
    num_reducers = buckets.count

    def count_bucket_keys(bucket: int, docs: pa.Table) -> pa.Table:
        occurrences = get_occurrences(docs)
        codes, reducer_ids, short_keys = _partition_distinct_keys(
            occurrences.keys, num_reducers
        )
        positions = arrays.min_by_group(codes, occurrences.places).astype(np.uint16)
        weights = np.bincount(codes, occurrences.weights).astype(np.int32)
        order = _argsort_by_bucket(reducer_ids)
        starts, lengths = arrays.find_runs(reducer_ids[order])
        return pa.table(
            {
                "bucket": reducer_ids[order[starts]].astype(np.int32),
                "key": arrays.encode_binary_lists(short_keys[order], lengths),
                "place": arrays.encode_rle_lists(positions[order], lengths),
                "weight": arrays.encode_binary_lists(weights[order], lengths),
                "sender": pa.repeat(bucket, len(starts)),
            }
        )

    reports = buckets.apply(
        count_bucket_keys,
        f"bucket int, key binary, place {arrays.RLE_LIST_TYPE}, weight binary, sender long",
    )
    return buckets.deliver(reports).applyInArrow(
        _reduce_key_counts,
        f"bucket int, teller int, level binary, home {arrays.RLE_LIST_TYPE}",
    )


def read_key_frequencies(
    keys: np.ndarray, messages: pa.Table, num_reducers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``level`` and ``home`` of each key a bucket reported, consistent across buckets.

    ``level`` is ``ceil(log2(total weight))``, so 0 means that the key occurs nowhere else. For any
    other key, ``home`` encodes the bucket and position of its first occurrence. Keys that were
    copied together therefore share a ``home``, which makes it a good partition key for co-locating
    the documents that contain them.
    """
    codes, reducer_ids, _ = _partition_distinct_keys(keys, num_reducers)
    messages = messages.sort_by("teller")
    order = _argsort_by_bucket(reducer_ids)
    levels = np.zeros(len(order), np.int8)
    homes = np.zeros(len(order), np.int64)
    received_levels, _ = arrays.decode_binary_lists(messages["level"], np.int8)
    shared = np.flatnonzero(received_levels)
    levels[order[shared]] = received_levels[shared]
    homes[order[shared]] = arrays.decode_rle_lists(messages["home"], np.int64)
    return levels[codes], homes[codes]


def _partition_distinct_keys(
    keys: np.ndarray, num_reducers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, distinct_keys = arrays.factorize_keys(keys)
    hashes = arrays.mix64(distinct_keys)
    reducer_ids = (hashes >> 32) * num_reducers >> 32
    return (
        codes,
        reducer_ids.astype(np.min_scalar_type(num_reducers)),
        hashes.astype(np.int32),
    )


def _reduce_key_counts(reports: pa.Table) -> pa.Table:
    """Sum partial counts and return each entry's ``level`` and, above level 0, its ``home``."""
    keys, lengths = arrays.decode_binary_lists(reports["key"], np.int32)
    positions = arrays.decode_rle_lists(reports["place"], np.uint16)
    weights, _ = arrays.decode_binary_lists(reports["weight"], np.int32)
    codes, _ = arrays.factorize_keys(keys)
    totals = np.bincount(codes, weights)
    levels = np.ceil(np.log2(totals)).astype(np.int8)[codes]

    shared = np.flatnonzero(levels)
    row_idx = arrays.parent_indices(lengths)[shared]
    homes = arrays.min_by_group(
        codes[shared], reports["sender"].to_numpy()[row_idx] << 16 | positions[shared]
    )
    return pa.table(
        {
            "bucket": reports["sender"].cast(pa.int32()),
            "teller": reports["bucket"],
            "level": arrays.encode_binary_lists(levels, lengths),
            "home": arrays.encode_rle_lists(
                homes[codes[shared]], np.bincount(row_idx, minlength=len(lengths))
            ),
        }
    )
