"""Near-duplicate removal for documents shortened by an upstream step.

Exact line deduplication strips a near duplicate down to its slightly edited lines. The remaining
text is too short to match its source document, so the original text is compared as well.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.jaccard_join import jaccard_join
from tickloom.llm.skew import Salting
from tickloom.llm.words import build_shingle_sets
from tickloom.sources.scratch import materialise

_BITMAP_SLOTS = 1 << 20


def drop_near_duplicates_across_versions(
    docs: DataFrame,
    original_docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop documents whose current or original text is a near duplicate of an earlier document.

    Current and original texts are clustered with ``jaccard_join``. An id is dropped if its current
    text is in a cluster with a smaller id. If only its original text is, it is dropped only when
    its current text still shares a shingle with the first text of that cluster.

    Rows of ``original_docs`` whose id is not in ``docs`` are ignored. Rows with a null id are kept,
    and the result is deduplicated on id and text.
    """

    @F.udf("boolean", useArrow=True)
    def shares_shingle(text: str, other_text: str) -> bool:
        shingles, _ = build_shingle_sets(
            pa.array([text or "", other_text or ""]), shingle_words
        )
        return len(np.unique(shingles)) < len(shingles)

    current = _versions(docs, True)
    original = _versions(original_docs, False)
    changed_ids = materialise(
        current.join(original, "key", "left_anti").select("doc_id").distinct()
    )
    versions = current.unionByName(
        materialise(_prefiltered_join(original, changed_ids, "doc_id"))
    )
    keyed = versions.select(F.col("key").alias("doc_id"), "text")
    clusters = materialise(
        jaccard_join(keyed, shingle_words, threshold)
        .filter(F.col("n_links") > 0)
        .select(F.col("doc_id").alias("key"), "component_id")
        .distinct()
    )
    members = materialise(_prefiltered_join(versions, clusters, "key"))
    salting = Salting(docs.sparkSession, "key")
    canonical = members.groupBy("component_id").agg(
        F.min(F.struct("doc_id", "present", "text")).alias("first"), salting.salts()
    )
    candidates = salting.join(members, canonical, "component_id").filter(
        "doc_id > first.doc_id"
    )
    original_matches = materialise(
        candidates.filter("not present").select("doc_id", "first")
    )
    overlapping = _prefiltered_join(current, original_matches, "doc_id").filter(
        shares_shingle("text", "first.text")
    )
    duplicate_ids = materialise(
        candidates.filter("present")
        .select("doc_id")
        .union(overlapping.select("doc_id"))
    )
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _versions(docs: DataFrame, is_current: bool) -> DataFrame:
    """Key rows by id and text so that two versions of a document do not merge their clusters."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        "text",
        F.xxhash64("doc_id", "text").alias("key"),
        F.lit(is_current).alias("present"),
    )


def _prefiltered_join(
    large_df: DataFrame, small_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join, using a bounded broadcast hash filter to avoid shuffling most unmatched rows."""
    slot = F.pmod(F.xxhash64(join_key), F.lit(_BITMAP_SLOTS))
    hash_filter = F.broadcast(small_df.select(slot.alias("slot")).distinct())
    return large_df.join(hash_filter, slot == F.col("slot"), "left_semi").join(
        small_df, join_key
    )
