"""Pairwise return correlations and groups of correlated symbols.

A self-join of returns on timestamp would emit one row per symbol pair per second. Instead, each
time block is pivoted into a matrix, and matrix products compute the partial sums for all pairs at
once. Symbols are hash-partitioned into tiles, so matrix size does not grow with the universe.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import clamp
from tickloom.operators.components import connected_components
from tickloom.operators.joins import Lookup, explode_salts
from tickloom.operators.recurrences import pack_blocks
from tickloom.session import register_pickle_by_value, get_parallelism
from tickloom.sources.scratch import materialise

MIN_SHARED_SECONDS = 30
CORRELATION_THRESHOLD = 0.6
SYMBOLS_PER_TILE = 256

_BLOCK_SECONDS = 4096
_SUM_COLUMNS = [
    "shared_seconds",
    "sum_a",
    "sum_b",
    "squares_a",
    "squares_b",
    "products",
]
_MIN_MAX_AGGREGATES = {"low_a": F.min, "high_a": F.max, "low_b": F.min, "high_b": F.max}
_MOMENTS_SCHEMA = "symbol_a string, symbol_b string, " + ", ".join(
    f"{name} double" for name in [*_SUM_COLUMNS, *_MIN_MAX_AGGREGATES]
)


def return_correlations(
    returns_df: DataFrame,
    min_shared_seconds: int = MIN_SHARED_SECONDS,
    tile_size: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair over seconds where both have a return.

    The correlation is null if either symbol's returns are constant over those seconds.
    """
    return _correlate(_build_return_blocks(returns_df), min_shared_seconds, tile_size)


def correlated_groups(
    returns_df: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    min_shared_seconds: int = MIN_SHARED_SECONDS,
) -> DataFrame:
    """Assign each symbol to its connected component in the correlation graph.

    Two symbols share an edge if their correlation is at least ``threshold``.
    """
    blocks_df = _build_return_blocks(returns_df)
    correlations_df = _correlate(blocks_df, min_shared_seconds, SYMBOLS_PER_TILE)
    edges_df = materialise(
        correlations_df.filter(F.col("correlation") >= threshold).select(
            "symbol_a", "symbol_b"
        )
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("symbol_a", "symbol_b")).alias("symbol")
    )
    non_root_nodes_df = connected_components(edges_df).toDF("symbol", "group_symbol")
    non_root_counts_df = non_root_nodes_df.groupBy("group_symbol").agg(
        F.count("*").alias("followers")
    )
    return (
        blocks_df.select("symbol")
        .distinct()
        .join(
            endpoints_df.groupBy("symbol").agg(F.count("*").alias("links")),
            "symbol",
            "left",
        )
        .join(non_root_nodes_df, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
        .join(non_root_counts_df, "group_symbol", "left")
        .select(
            "symbol",
            F.zeroifnull("links").alias("links"),
            "group_symbol",
            (F.zeroifnull("followers") + 1).alias("group_size"),
        )
    )


def _build_return_blocks(returns_df: DataFrame) -> DataFrame:
    blocks_df = pack_blocks(returns_df, "log_return", _BLOCK_SECONDS)
    total = F.aggregate("points.value", F.lit(0.0), lambda acc, value: acc + value)
    return materialise(
        blocks_df.withColumns({"count": F.size("points"), "total": total})
    )


def _correlate(
    blocks_df: DataFrame, min_shared_seconds: int, tile_size: int
) -> DataFrame:
    register_pickle_by_value()
    # Centre returns on each symbol's mean to keep the sums of squares numerically stable.
    eligible_symbols = Lookup(
        blocks_df.groupBy("symbol")
        .agg(
            F.sum("count").alias("count"),
            (F.sum("total") / F.sum("count")).alias("mean"),
        )
        .filter(F.col("count") >= min_shared_seconds)
        .select("symbol", "mean")
    )
    num_tiles = max(1, math.ceil(eligible_symbols.count / tile_size))
    group_keys = ["block", "first_tile", "second_tile"]
    moments_df = (
        eligible_symbols.join(blocks_df.select("symbol", "block", "points"), ["symbol"])
        .withColumn("tile", F.pmod(F.hash("symbol"), F.lit(num_tiles)))
        .withColumn("other", explode_salts(num_tiles))
        .withColumn("first_tile", F.least("tile", "other"))
        .withColumn("second_tile", F.greatest("tile", "other"))
        .repartition(get_parallelism(blocks_df.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(_block_moments, _MOMENTS_SCHEMA)
    )
    totals_df = moments_df.groupBy("symbol_a", "symbol_b").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        *[agg_func(name).alias(name) for name, agg_func in _MIN_MAX_AGGREGATES.items()],
    )

    n, sum_a, sum_b, squares_a, squares_b, products = map(F.col, _SUM_COLUMNS)
    denominator_squared = (squares_a - sum_a * sum_a / n) * (
        squares_b - sum_b * sum_b / n
    )
    has_variance = F.expr("low_a < high_a and low_b < high_b") & (
        denominator_squared > 0
    )
    pearson = F.try_divide(products - sum_a * sum_b / n, F.sqrt(denominator_squared))
    return totals_df.filter(n >= min_shared_seconds).select(
        "symbol_a",
        "symbol_b",
        n.cast("bigint"),
        F.when(has_variance, clamp(pearson, -1.0, 1.0)).alias("correlation"),
    )


def _block_moments(block: pa.Table) -> pa.Table:
    """Compute pairwise sums and min/max returns over shared seconds for one block and tile pair."""
    block = block.sort_by("symbol")
    points = block["points"].combine_chunks()
    row_indices = points.value_parent_indices().to_numpy()
    times, values = (field.to_numpy() for field in points.flatten().flatten())
    seconds, column_indices = np.unique(times, return_inverse=True)

    returns = np.full((len(block), len(seconds)), np.nan)
    returns[row_indices, column_indices] = values
    valid_mask = ~np.isnan(returns)
    centred = np.nan_to_num(returns - block["mean"].to_numpy()[:, None])
    weights = valid_mask.astype(float)
    shared_counts = weights @ weights.T
    sums = centred @ weights.T
    squares = centred**2 @ weights.T
    minima, maxima = _pairwise_min_max(returns, valid_mask)

    tile_ids = block["tile"].to_numpy()
    is_same_tile = block["first_tile"][0] == block["second_tile"][0]
    a, b = np.nonzero(
        np.triu(shared_counts > 0, 1) & (is_same_tile | (tile_ids != tile_ids[:, None]))
    )
    matrices = [shared_counts, sums, sums.T, squares, squares.T, centred @ centred.T]
    matrices += [minima, maxima, minima.T, maxima.T]
    return pa.table(
        [
            block["symbol"].take(a),
            block["symbol"].take(b),
            *(matrix[a, b] for matrix in matrices),
        ],
        ["symbol_a", "symbol_b", *_SUM_COLUMNS, *_MIN_MAX_AGGREGATES],
    )


def _pairwise_min_max(
    returns: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair (i, j), compute row i's min and max return over the seconds shared with row j.

    These detect constant returns exactly. Sums cannot distinguish constant from nearly constant
    returns because of floating-point rounding.
    """
    minima, maxima = np.empty((2, len(returns), len(returns)))
    mask_by_second = np.ascontiguousarray(valid_mask.T)
    for row, values in enumerate(returns):
        sort_indices = np.argsort(values)[: valid_mask[row].sum()]
        overlap_mask = mask_by_second[sort_indices]
        sorted_values = values[sort_indices]
        minima[row] = sorted_values[overlap_mask.argmax(axis=0)]
        maxima[row] = sorted_values[::-1][overlap_mask[::-1].argmax(axis=0)]
    return minima, maxima
