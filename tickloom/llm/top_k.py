"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004).
Vector dimensions are split into slices. Each slice produces a list of partial scores per query, and
a row's total score is the sum of its entries in those lists.

1. Fetch the top entries of every list. The k-th highest total score among those rows is a lower
   bound (``floor``) on the top-k scores.
2. A row that reaches the lower bound must score at least ``floor / slices`` in some list. Use that
   as a uniform threshold and fetch the entries that meet it from every list.
3. Rows returned by every list have exact scores, which tighten the lower bound. Prune any other row
   that falls short even with its missing entries at the threshold, and score the rest exactly.

The lists are never materialised: a task handles one slice of one tile (query block and row block).
Queries and thresholds are shuffled to the blocks, so there is no limit on the number of queries.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import floor_div
from tickloom.llm import arrays
from tickloom.session import register_pickle_by_value, get_parallelism
from tickloom.sources.scratch import materialise

BLOCK_ROWS = 4096
_SCORES_PER_BATCH = 1 << 21
# Below this squared norm, all inner products and their bounds fit in a 64-bit integer.
_MAX_SQUARED_NORM = 2.0**60
_SCORE_SCHEMA = "query_id long, vec_id long, score long"
_TILE_KEYS = ["query_block", "row_block"]


def quantise(vector: Column | str, scale: int) -> Column:
    """Map components to ``floor(scale * x)``. Null, non-finite or out-of-range ones become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_k_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    slices: int = 2,
    head: int = 64,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches the row with its own id. Ties go to the smaller id, and if there are fewer than ``k``
    rows, all are returned. A larger ``head`` tightens the lower bound; tuning never changes results.

    Rows are skipped if the id, vector or any component is null, or if the norm is 2**30 or more,
    as scores could overflow. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically greatest vector.
    """
    if min(k, slices, block_rows) < 1:
        raise ValueError("k, slices and block_rows must be positive")
    # Only the first k duplicates of a vector can rank, plus one in case the query is among them.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = (
        _clean_vectors(rows)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    valid_queries = materialise(
        _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    score_lists = _ScoreLists(
        materialise(candidates), valid_queries.count(), slices, block_rows
    )

    initial_scores = score_lists.look_up(
        valid_queries, score_lists.heads(valid_queries, head, k), k
    )
    bound_aggs = F.min("score").alias("floor"), F.max_by("vec_id", "rank").alias(
        "floor_id"
    )
    lower_bounds = (
        _top_k_per_query(initial_scores, k).groupBy("query_id").agg(*bound_aggs)
    )

    partial_scores = score_lists.entries_from(
        valid_queries.join(lower_bounds, "query_id")
    )
    missing_slices = slices - F.count("*")
    score = F.sum("score")
    pair_scores = materialise(
        partial_scores.groupBy("query_id", "vec_id").agg(
            score.alias("score"),
            (missing_slices == 0).alias("complete"),
            (score + missing_slices * floor_div(F.max("floor"), slices)).alias(
                "at_most"
            ),
        )
    )

    complete_scores = pair_scores.filter("complete").select(
        "query_id", "vec_id", "score"
    )
    refined_bounds = (
        _top_k_per_query(complete_scores, k)
        .filter(F.col("rank") == k)
        .selectExpr("query_id", "score as floor")
    )
    incomplete_pairs = pair_scores.filter("not complete")
    rescored = score_lists.look_up(
        valid_queries.join(refined_bounds, "query_id", "left"), incomplete_pairs, k
    )
    return _top_k_per_query(complete_scores.union(rescored), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = typed.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


class _ScoreLists:
    """Provides access to each query's partial score lists by rank, by threshold or by id."""

    def __init__(self, rows: DataFrame, query_count: int, slices: int, block_rows: int):
        register_pickle_by_value()
        row_count, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        self._slices = slices
        self._width = arrays.ceil_div(dimensions or 1, slices)
        self._blocks = {
            "query_block": query_count // block_rows + 1,
            "row_block": row_count // block_rows + 1,
            "slice": slices,
        }
        self._rows = rows.select(
            "*", self._block("row_block"), self._every("query_block")
        )

    def heads(
        self, queries: DataFrame, num_entries: int, min_per_block: int
    ) -> DataFrame:
        """Return about ``num_entries`` top entries per list, at least ``min_per_block`` per block."""
        # Fetch one extra entry, since the query's own row may be among them.
        block_limit = max(num_entries // self._blocks["row_block"], min_per_block) + 1

        def mask_top_scores(scores: np.ndarray, *_) -> np.ndarray:
            num_excluded = max(scores.shape[1] - block_limit, 0)
            mask = np.zeros(scores.shape, bool)
            np.put_along_axis(
                mask,
                np.argpartition(scores, num_excluded)[:, num_excluded:],
                True,
                axis=1,
            )
            return mask

        return self._scan(queries, mask_top_scores)

    def entries_from(self, queries: DataFrame) -> DataFrame:
        """Return entries above ``floor / slices``, plus equal ones that could win the tie-break."""
        slices = self._slices

        def meets_threshold(
            scores: np.ndarray, queries: pa.Table, vec_ids: np.ndarray
        ) -> np.ndarray:
            threshold, remainder = np.divmod(
                queries["floor"].to_numpy()[:, None], slices
            )
            can_win_tie = (remainder == 0) & (
                vec_ids <= queries["floor_id"].to_numpy()[:, None]
            )
            return scores + can_win_tie > threshold

        return self._scan(queries, meets_threshold)

    def look_up(self, queries: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
        """Compute exact scores for the distinct pairs, keeping each query's top ``k`` per block.

        Pairs whose upper bound (``at_most``) is below the query's lower bound (``floor``) are pruned.
        """
        width = self._width * self._slices
        has_upper_bound = "at_most" in pairs.columns

        def score_pairs(requests: pa.Table, rows: pa.Table) -> pa.Table:
            queries = requests.filter(requests["vec_id"].is_null()).sort_by("query_id")
            pairs = requests.filter(requests["vec_id"].is_valid())
            rows = rows.sort_by("vec_id")
            query_idx = np.searchsorted(
                queries["query_id"].to_numpy(), pairs["query_id"].to_numpy()
            )
            pair_keys = query_idx << 32 | np.searchsorted(
                rows["vec_id"], pairs["vec_id"].to_numpy()
            )
            if has_upper_bound:
                is_pruned = pc.less(pairs["at_most"], queries["floor"].take(query_idx))
                pair_keys = pair_keys[~is_pruned.fill_null(False).to_numpy()]
            query_idx, row_idx = np.divmod(np.unique(pair_keys), 1 << 32)
            query_matrix = _to_matrix(queries, width)
            row_matrix = _to_matrix(rows, width)
            scores = np.zeros(len(row_idx), np.int64)
            for batch in arrays.chunk_slices(
                np.full(len(row_idx), width), _SCORES_PER_BATCH
            ):
                scores[batch] = np.einsum(
                    "ij,ij->i",
                    query_matrix[query_idx[batch]],
                    row_matrix[row_idx[batch]],
                )
            order = np.lexsort((-scores, query_idx))
            top_idx = order[arrays.concat_ranges(0, arrays.find_runs(query_idx)[1]) < k]
            ids = queries["query_id"].take(query_idx[top_idx]), rows["vec_id"].take(
                row_idx[top_idx]
            )
            return pa.table([*ids, scores[top_idx]], ["query_id", "vec_id", "score"])

        # Use empty arrays: Spark takes quadratic time to convert a long run of null lists to Arrow.
        empty_vector = F.array().cast("array<bigint>").alias("vector")
        tiled_pairs = pairs.select("*", empty_vector, *map(self._block, _TILE_KEYS))
        requests = self._tiled(queries).unionByName(
            tiled_pairs, allowMissingColumns=True
        )
        return _apply_per_tile(
            requests.drop("score", "complete"),
            self._rows,
            _TILE_KEYS,
            score_pairs,
            _SCORE_SCHEMA,
        )

    def _scan(
        self, queries: DataFrame, mask_fn: Callable[..., np.ndarray]
    ) -> DataFrame:
        """Scan each list by block for entries selected by ``mask_fn(scores, queries, vec_ids)``."""
        width = self._width
        passthrough_schema = queries.drop("vector").schema

        def scan_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
            vec_ids = rows["vec_id"].to_numpy()
            row_matrix = _to_matrix(rows, width)
            results = []
            batch_size = _SCORES_PER_BATCH // (len(rows) + 1) + 1
            for start in range(0, len(queries) + 1, batch_size):
                batch = queries[start : start + batch_size]
                scores = _inner_products(_to_matrix(batch, width), row_matrix)
                is_not_self = batch["query_id"].to_numpy()[:, None] != vec_ids
                query_idx, row_idx = np.nonzero(
                    mask_fn(scores, batch, vec_ids) & is_not_self
                )
                results.append(
                    batch.select(passthrough_schema.names)
                    .take(query_idx)
                    .append_column("vec_id", pa.array(vec_ids[row_idx]))
                    .append_column("score", pa.array(scores[query_idx, row_idx]))
                )
            return pa.concat_tables(results)

        def explode_slices(vectors: DataFrame) -> DataFrame:
            vector_slice = F.slice("vector", F.col("slice") * width + 1, width)
            return vectors.select("*", self._every("slice")).withColumn(
                "vector", vector_slice
            )

        inputs = explode_slices(self._tiled(queries)), explode_slices(self._rows)
        schema = f"{passthrough_schema.toDDL()}, vec_id long, score long"
        return _apply_per_tile(*inputs, [*_TILE_KEYS, "slice"], scan_tile, schema)

    def _tiled(self, queries: DataFrame) -> DataFrame:
        return queries.select("*", self._block("query_block"), self._every("row_block"))

    def _block(self, name: str) -> Column:
        id_col = "query_id" if name == "query_block" else "vec_id"
        return (
            F.pmod(F.xxhash64(id_col), F.lit(self._blocks[name]))
            .cast("int")
            .alias(name)
        )

    def _every(self, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(self._blocks[name] - 1))).alias(
            name
        )


def _apply_per_tile(
    queries: DataFrame,
    rows: DataFrame,
    tile_keys: list[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` per tile at full parallelism, since even small tiles are compute-heavy."""
    num_partitions = get_parallelism(rows.sparkSession)
    left, right = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (queries, rows)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _to_matrix(vectors: pa.Table, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width``."""
    lengths = arrays.list_lengths(vectors["vector"])
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = arrays.flatten_lists(
        vectors["vector"]
    )
    return matrix[:, :width]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 when no precision is lost."""
    upper_bound = int(np.abs(left).sum(axis=1).max(initial=0)) * int(
        np.abs(right).max(initial=0)
    )
    dtype = np.float64 if upper_bound < 2**53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)
