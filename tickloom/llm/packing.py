"""Best-fit bin packing of documents into training sequences, keeping related documents apart.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve
Language Modeling" (2024). The pieces are hash-partitioned into pools of bounded size, so each pool
reflects the corpus's source distribution and large clusters are spread across pools. Each piece is
assigned to the fullest bin in its pool that has enough capacity and no conflict.

Pieces are prioritised by length and by the number of pieces they conflict with. If sorted by length
alone, the short pieces of a dominant source would come last, after every bin had already reached
its limit for that source.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import ceil_div
from tickloom.session import register_pickle_by_value, get_parallelism
from tickloom.sources.scratch import materialise

POOL_PIECES = 4096


def pack_best_fit(
    docs: DataFrame,
    capacity: int,
    *,
    length: Column,
    source: Column,
    cluster: Column,
    max_per_source: int = 1,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Return one row per document piece, with its assigned ``bin_id`` and ``bin_offset``.

    Piece number ``piece`` of ``doc_id`` covers ``n_tokens`` of the document's ``length`` tokens,
    beginning at ``start``. A bin holds at most ``capacity`` tokens, one piece per duplicate
    ``cluster``, and ``max_per_source`` pieces per ``source``. Bin ids are unique but have gaps.

    A null source or cluster never conflicts. A document with a null length or no tokens yields one
    empty, unassigned piece. Duplicate rows and rows with a null id are packed normally. Ties go to
    the smaller id and to the bin that reached its fill level first, regardless of partitioning.
    """
    if min(capacity, max_per_source, pool_pieces) < 1:
        raise ValueError("capacity, max_per_source and pool_pieces must be positive")
    register_pickle_by_value()
    start = F.col("piece") * capacity
    last_piece = F.greatest(F.ceil(F.col("length") / capacity) - 1, F.lit(0))
    pieces = materialise(
        docs.select(
            "doc_id",
            source.alias("source"),
            cluster.alias("cluster"),
            F.greatest(length, F.lit(0)).cast("bigint").alias("length"),
        )
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
        .withColumn("start", start)
        .withColumn("n_tokens", F.least(F.col("length") - start, F.lit(capacity)))
        .drop("length")
    )
    num_pools = max(ceil_div(pieces.count(), pool_pieces), 1)
    null_bigint = F.lit(None).cast("bigint")
    output_schema = pieces.withColumns(
        {"bin_id": null_bigint, "bin_offset": null_bigint}
    ).schema

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, num_pools, capacity, max_per_source)

    return (
        pieces.withColumn("pool", F.pmod(F.xxhash64(*pieces.columns), F.lit(num_pools)))
        .repartition(get_parallelism(docs.sparkSession), "pool")
        .groupBy("pool")
        .applyInArrow(pack, output_schema)
    )


def build_packed_sequences(
    pieces: DataFrame, docs: DataFrame, tokens: Column
) -> DataFrame:
    """Assemble the ``tokens`` and ``doc_ids`` of each ``bin_id``. Document ids must be unique."""
    doc_tokens = docs.select("doc_id", tokens.alias("tokens"))
    piece_tokens = F.slice(
        "tokens", (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", piece_tokens.alias("tokens")))
    )
    return (
        pieces.filter(F.col("bin_id").isNotNull())
        .join(doc_tokens, "doc_id")
        .groupBy("bin_id")
        .agg(
            F.flatten(sorted_pieces["tokens"]).alias("tokens"),
            sorted_pieces["doc_id"].alias("doc_ids"),
        )
    )


@dataclass
class _Bin:
    """State of one bin. ``sources[n]`` is a bitmask of the sources with more than ``n`` pieces."""

    number: int
    room: int
    sources: list[int]
    clusters: int = 0

    def add(self, size: int, source: int, cluster: int) -> None:
        self.room -= size
        self.clusters |= cluster
        for level, previous_mask in enumerate(self.sources):
            self.sources[level] |= source
            source &= previous_mask


def _pack_pool(
    pool: pa.Table, num_pools: int, capacity: int, max_per_source: int
) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    conflict_counts = _value_frequencies(pool["source"]) + _value_frequencies(
        pool["cluster"]
    )
    priority = pool["n_tokens"].to_numpy() * len(pool) + conflict_counts * capacity
    pool = pool.append_column("hardness", [priority]).sort_by(
        [("hardness", "descending"), *tiebreakers]
    )
    pieces = zip(
        pool["n_tokens"].to_pylist(),
        _to_bitmasks(pool["source"]),
        _to_bitmasks(pool["cluster"]),
    )
    get_free_capacity = attrgetter("room")
    next_bin_id = pool["pool"][0].as_py()
    sorted_bins: list[_Bin] = []
    bin_ids = [None] * len(pool)
    offsets = [None] * len(pool)
    for row, (size, source, cluster) in enumerate(pieces):
        if size == 0:
            continue
        for index in range(
            bisect_left(sorted_bins, size, key=get_free_capacity), len(sorted_bins)
        ):
            target_bin = sorted_bins[index]
            if not (target_bin.sources[-1] & source or target_bin.clusters & cluster):
                del sorted_bins[index]
                break
        else:
            target_bin = _Bin(next_bin_id, capacity, [0] * max_per_source)
            next_bin_id += num_pools
        bin_ids[row], offsets[row] = target_bin.number, capacity - target_bin.room
        target_bin.add(size, source, cluster)
        insort(sorted_bins, target_bin, key=get_free_capacity)
    return (
        pool.drop_columns(["pool", "hardness"])
        .append_column("bin_id", pa.array(bin_ids, pa.int64()))
        .append_column("bin_offset", pa.array(offsets, pa.int64()))
    )


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct value as an integer starting from 1, and null as 0."""
    return (
        pc.dictionary_encode(values.combine_chunks()).indices.fill_null(-1).to_numpy()
        + 1
    )


def _value_frequencies(values: pa.ChunkedArray) -> np.ndarray:
    codes = _dictionary_encode(values)
    return np.bincount(codes)[codes] * (codes > 0)


def _to_bitmasks(values: pa.ChunkedArray) -> list[int]:
    return [1 << code if code else 0 for code in _dictionary_encode(values).tolist()]
