"""Top-N rows, row numbers and exact percentiles for groups too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import clamp, floor_div
from tickloom.operators.joins import Lookup, partition_salt
from tickloom.session import get_parallelism
from tickloom.sources.scratch import IterationCheckpoint, materialise

HISTOGRAM_CELLS = 4096
MAX_SORT_ROWS = 100_000
BLOCK_ROWS = 2_000_000
# Just under half the maximum double, so the difference of two clamped values cannot overflow.
_HALF_RANGE = 8e307


def prefilter_top_rows(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_func: Callable[[], Column] = F.row_number,
) -> DataFrame:
    """Rank within salted partitions to drop rows that cannot be in their group's top ``limit``."""
    salted_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        df.withColumn("_slice", partition_salt(get_parallelism(df.sparkSession)))
        .withColumn("_rank", rank_func().over(salted_window))
        .filter(F.col("_rank") <= limit)
        .drop("_slice", "_rank")
    )


def top_rows(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = prefilter_top_rows(df, keys, order_by, limit).withColumn(
        rank_col, F.row_number().over(group_window)
    )
    return ranked.filter(F.col(rank_col) <= limit)


def number_rows(
    df: DataFrame, keys: list[str], order_by: list[str], rank_col: str
) -> DataFrame:
    """Compute ``row_number()`` within each group, distributing large groups across tasks.

    Rows are range-partitioned, numbered within each partition, then offset by their group's row
    count in preceding partitions. Keys must not be null.
    """
    # The source partition id breaks ties so that even identical rows can be split. Range boundaries
    # are sampled and vary between runs, so materialise the result before anything depends on it.
    partitioned = materialise(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            get_parallelism(df.sparkSession), *keys, *order_by, "_source"
        )
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
        .drop("_source")
    )
    range_sizes = partitioned.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("_rows")
    offsets = range_sizes.select(
        *keys, "_range", (preceding_count + 1 - F.col("_first_id")).alias("_shift")
    )
    return (
        Lookup(materialise(offsets))
        .join(partitioned, [*keys, "_range"])
        .select(*df.columns, (F.col("_id") + F.col("_shift")).alias(rank_col))
    )


def number_in_blocks(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    rank_col: str,
    block_length: int,
    max_block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute ``number_rows`` in a single shuffle when the first sort column is an integer.

    That column is bucketed into blocks. Rows are numbered within their block, then offset by the
    row count of preceding blocks. Only blocks over ``max_block_rows`` fall back to ``number_rows``.
    """
    block_keys = [*keys, "_block"]
    bucketed = df.withColumn("_block", floor_div(F.col(order_by[0]), block_length))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_block")
    ) - F.col("count")
    block_sizes = materialise(
        bucketed.groupBy(*block_keys).count().withColumn("_earlier", preceding_count)
    )
    is_hot = F.col("count") > max_block_rows

    def add_block_row_numbers(block_rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*block_keys).orderBy(*order_by)
        )
        return block_rows.withColumn("_inner", row_number).join(block_sizes, block_keys)

    hot_blocks = Lookup(block_sizes.filter(is_hot))
    if hot_blocks.count:
        hot_rows = number_rows(
            hot_blocks.join(bucketed, block_keys), block_keys, order_by, "_inner"
        )
        numbered = add_block_row_numbers(
            hot_blocks.join(bucketed, block_keys, "left_anti")
        ).unionByName(hot_rows)
    else:
        numbered = add_block_row_numbers(bucketed)
    return numbered.select(
        *df.columns, (F.col("_earlier") + F.col("_inner")).alias(rank_col)
    )


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    quantiles: Sequence[int],
    out_of: int = 100,
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute exact quantiles per group: the values at ascending rank ``ceil(part * total / out_of)``.

    Returns ``keys``, ``part`` (an entry of ``quantiles``), ``total`` and ``value``. Instead of a
    full sort, each pass builds a histogram of the interval containing a target rank and narrows it
    to one bin, until the remaining rows fit in one task. ``df`` is scanned once per pass, so it
    should be materialised. Null values are ignored; NaN values and null keys are not supported.
    """
    quantile_keys = [*keys, "part"]
    values = df.select(*keys, F.col(value_col).alias("value")).filter(
        F.col("value").isNotNull()
    )
    exploded_quantiles = F.explode(F.lit(list(quantiles)))
    total = F.count("*")
    intervals = (
        values.groupBy(*keys)
        .agg(total.alias("total"), total.alias("size"), *_value_bounds())
        .withColumn("part", exploded_quantiles)
        .withColumn(
            "place", floor_div(F.col("part") * F.col("total") + out_of - 1, out_of)
        )
    )
    candidates = values.withColumn("part", exploded_quantiles)
    needs_narrowing = (F.col("size") > sortable_rows) & (F.col("low") < F.col("high"))
    checkpoint = IterationCheckpoint()
    while True:
        intervals = checkpoint.advance(intervals)
        interval_rows = (
            Lookup(intervals)
            .join(candidates, quantile_keys)
            .filter("value between low and high")
        )
        if intervals.filter(needs_narrowing).isEmpty():
            result = _narrow_intervals(interval_rows, quantile_keys, F.col("value"))
            return result.select(*quantile_keys, "total", F.col("low").alias("value"))
        intervals = _narrow_intervals(interval_rows, quantile_keys, _histogram_cell())


def _value_bounds() -> list[Column]:
    return [F.min("value").alias("low"), F.max("value").alias("high")]


def _histogram_cell() -> Column:
    """Assign equal-width bins. The maximum value gets its own bin, so every pass makes progress."""
    value, low, high = (
        clamp(F.col(name), -_HALF_RANGE, _HALF_RANGE)
        for name in ("value", "low", "high")
    )
    fraction = F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0))
    is_max = F.col("value") == F.col("high")
    return F.when(is_max, HISTOGRAM_CELLS + 1).otherwise(
        F.floor(fraction * HISTOGRAM_CELLS)
    )


def _narrow_intervals(
    interval_rows: DataFrame, quantile_keys: list[str], bin_expr: Column
) -> DataFrame:
    """Narrow each interval to the bin containing its target rank, and compute the rank within it."""
    histogram = interval_rows.groupBy(
        *quantile_keys, "total", "place", bin_expr.alias("cell")
    ).agg(F.count("*").alias("size"), *_value_bounds())
    preceding_count = F.sum("size").over(
        Window.partitionBy(*quantile_keys).orderBy("cell")
    ) - F.col("size")
    bin_ranks = histogram.withColumn("place", F.col("place") - preceding_count)
    return bin_ranks.filter("place between 1 and size").drop("cell")
