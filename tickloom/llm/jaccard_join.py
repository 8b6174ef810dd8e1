"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Prefix filtering: order shingles by ascending corpus frequency. Similar sets share a shingle in
   their prefixes, so a document is routed only to its cells: the candidate groups keyed by the
   ``home`` (first occurrence) of its prefix shingles. Most prefixes contain only unique shingles,
   so those documents are pruned regardless of how much boilerplate they contain.
2. Deduplicate identical sets, keeping a count.
3. Split large cells into blocks. Each pair of blocks in a cell forms a tile of bounded size.
4. Join each tile with set-relation skipping, emitting one row per set rather than per pair.
5. Merge connected components across tiles.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.buckets import (
    BUCKET_BYTES,
    KeyOccurrences,
    TextBuckets,
    compute_key_frequencies,
    read_key_frequencies,
)
from tickloom.llm.set_skipping import get_prefix_length, find_similar_sets
from tickloom.llm.skew import Salting
from tickloom.llm.words import build_shingle_sets
from tickloom.operators.components import connected_components
from tickloom.session import get_parallelism
from tickloom.sources.scratch import materialise

BLOCK_SETS = 512
# When sizing blocks, a set has a weight of ceil(n_shingles / _SET_SHINGLES).
_SET_SHINGLES = 1024
_TILE_KEY = ["cell", "low_block", "high_block"]


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_sets: int = BLOCK_SETS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two documents are linked if the similarity of their shingle sets is at least ``threshold``,
    compared using integer arithmetic. ``component_id`` is the minimum id in the document's
    connected component, including its own, and ``n_links`` counts its direct neighbours. Shingles
    come from ``build_shingle_sets`` and are compared by 64-bit hash. No candidate is ever dropped.

    Null or blank text has no shingles and no links. Texts are never truncated. Duplicate rows are
    treated as exact copies, and linked rows that share an id share a component. Rows with a null
    id have no links and no component. Other columns are ignored; empty input yields empty output.

    Exact duplicates need no comparisons. Counting links within a group of distinct near-duplicates
    is quadratic in the group size; the work is distributed over tiles of ``2 * block_sets`` sets.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive and threshold in (0, 1]")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    routed = materialise(
        _with_cells(TextBuckets(docs, bucket_bytes), shingle_words, ratio), "zstd"
    )
    by_digest = routed.filter(F.col("digest").isNotNull()).groupBy("digest")
    salting = Salting(docs.sparkSession, "doc_id")
    distinct_sets = materialise(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.any_value(name, True).alias(name) for name in ("n_shingles", "cells")),
            salting.salts(),
        )
    )
    texts = routed.filter(F.col("text").isNotNull()).select("digest", "text")
    tile_links = materialise(
        _assign_tiles(distinct_sets, texts.dropDuplicates(["digest"]), block_sets)
        .repartition(get_parallelism(docs.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(
            lambda batches: (
                _join_tile(t, shingle_words, ratio) for t in _rebatch_by_tile(batches)
            ),
            "digest binary, doc_id long, root long, links long",
        )
    )

    roots = connected_components(tile_links.select("doc_id", "root"))
    duplicate_links = distinct_sets.select(
        "digest", "doc_id", "salts", (F.col("copies") - 1).alias("links")
    )
    set_results = (
        duplicate_links.unionByName(tile_links.drop("root"), allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy("doc_id", "digest")
        .agg(F.sum("links").alias("links"), F.max("salts").alias("salts"))
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("digest", "salts", "links", F.coalesce("root", "doc_id").alias("root"))
    )
    return salting.join(routed, set_results, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.zeroifnull("links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows of ``docs`` that have the minimum id in their component, or a null id.

    Rows with the same id and text are deduplicated.
    """
    components = jaccard_join(docs, shingle_words, threshold)
    duplicates = components.filter(F.col("component_id") < F.col("doc_id")).select(
        "doc_id"
    )
    canonical_docs = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return canonical_docs.dropDuplicates(["doc_id", "text"])


def _with_cells(buckets: TextBuckets, width: int, threshold: Fraction) -> DataFrame:
    """Compute each row's shingle count and cells.

    Rows with cells and an id get a digest. Each bucket keeps the text of one row per digest.
    """
    num_reducers = buckets.count

    def get_occurrences(docs: pa.Table) -> KeyOccurrences:
        shingles, sizes = build_shingle_sets(docs["text"].combine_chunks(), width)
        return KeyOccurrences(shingles, arrays.parent_indices(sizes))

    def assign_cells(_: int, docs: pa.Table, messages: pa.Table) -> pa.Table:
        shingles, sizes = build_shingle_sets(docs["text"].combine_chunks(), width)
        cells = _prefix_homes(
            sizes, *read_key_frequencies(shingles, messages, num_reducers), threshold
        )
        candidate_mask = (arrays.list_lengths(cells) > 0) & docs[
            "doc_id"
        ].is_valid().to_numpy()
        digests = [
            xxhash.xxh3_128_digest(doc_shingles) if is_candidate else None
            for doc_shingles, is_candidate in zip(
                np.split(shingles, np.cumsum(sizes)), candidate_mask
            )
        ]
        row_by_digest = {digest: row for row, digest in enumerate(digests) if digest}
        keeps_text = np.isin(np.arange(len(docs)), list(row_by_digest.values()))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "cells": cells,
                "digest": pa.array(digests, pa.binary()),
                "text": pc.if_else(keeps_text, docs["text"], None),
            }
        )

    schema = (
        "doc_id long, n_shingles long, cells array<bigint>, digest binary, text string"
    )
    return buckets.apply_with(
        compute_key_frequencies(buckets, get_occurrences), assign_cells, schema
    )


def _prefix_homes(
    sizes: np.ndarray, levels: np.ndarray, homes: np.ndarray, threshold: Fraction
) -> pa.ListArray:
    """Return the distinct ``homes`` in each set's prefix, ordering shingles by (level, home)."""
    set_ids = arrays.parent_indices(sizes)
    unique_counts = np.bincount(set_ids[levels == 0], minlength=len(sizes))
    remaining_slots = get_prefix_length(sizes, threshold) - unique_counts
    shared = np.flatnonzero((levels > 0) & (remaining_slots > 0)[set_ids])
    shared = shared[np.lexsort((homes[shared], levels[shared], set_ids[shared]))]
    _, counts = arrays.find_runs(set_ids[shared])
    prefix = shared[arrays.concat_ranges(0, counts) < remaining_slots[set_ids[shared]]]
    prefix = prefix[np.lexsort((homes[prefix], set_ids[prefix]))]
    prefix = prefix[arrays.find_runs(set_ids[prefix], homes[prefix])[0]]
    return arrays.to_list_array(
        homes[prefix], np.bincount(set_ids[prefix], minlength=len(sizes))
    )


def _assign_tiles(sets: DataFrame, texts: DataFrame, block_sets: int) -> DataFrame:
    """Return one row per set and tile it belongs to. Cells with a single set produce no tiles.

    The texts, one per digest, are joined last so that they are replicated only for tiles.
    """
    members = sets.drop("salts").withColumn("cell", F.explode("cells"))
    salting = Salting(sets.sparkSession, "digest")
    weight = F.sum(F.ceil(F.col("n_shingles") / _SET_SHINGLES))
    num_blocks = F.least(F.ceil(weight / block_sets), F.count("*"))
    cells = (
        members.groupBy("cell")
        .agg(F.count("*").alias("sets"), num_blocks.alias("blocks"), salting.salts())
        .filter(F.col("sets") > 1)
    )
    return (
        salting.join(members, cells, "cell")
        .join(texts.hint("merge"), "digest")
        .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "cell",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
            "block",
            "partner",
            "digest",
            "doc_id",
            "copies",
            "text",
            F.filter("cells", lambda other: other < F.col("cell")).alias("lower_cells"),
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by tile into one batch per tile."""

    def iter_tile_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in _TILE_KEY]
            for start, length in zip(*arrays.find_runs(*keys)):
                yield [key[start] for key in keys], batch.slice(start, length)

    for _, tile in groupby(iter_tile_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in tile])


def _join_tile(tile: pa.RecordBatch, width: int, threshold: Fraction) -> pa.RecordBatch:
    """Return each linked set's minimum connected id in the tile and its tile-owned link count."""
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    owned_mask = _owned_pair_mask(tile)
    roots = np.full(len(tile), -1)
    links = np.zeros(len(tile), np.int64)
    for set_id, root, matches in find_similar_sets(
        *build_shingle_sets(tile["text"], width), threshold
    ):
        roots[set_id] = root
        links[set_id] = copies[matches] @ owned_mask[set_id, matches]
    linked_idx = np.flatnonzero(roots >= 0)
    return pa.record_batch(
        {
            "digest": tile["digest"].take(linked_idx),
            "doc_id": ids[linked_idx],
            "root": arrays.min_by_group(roots[linked_idx], ids[linked_idx])[
                roots[linked_idx]
            ],
            "links": links[linked_idx],
        }
    )


def _owned_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs this tile counts, so that no pair is double-counted.

    A pair is counted in its lowest common cell, by the tile formed from exactly its blocks.
    """
    owned_mask = tile["partner"].to_numpy()[:, None] == tile["block"].to_numpy()
    sets_by_cell = defaultdict(list)
    for set_id, cells in enumerate(tile["lower_cells"].to_pylist()):
        for cell in cells:
            sets_by_cell[cell].append(set_id)
    for set_ids in sets_by_cell.values():
        owned_mask[np.ix_(set_ids, set_ids)] = False
    return owned_mask
