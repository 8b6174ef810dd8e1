"""Window functions that scale to series of any length.

``Window.partitionBy("symbol")`` would sort a symbol's whole history in one task. These scans also
partition the ordering column into fixed-length blocks. Each position has at most one row, so
partition size is bounded by the block length regardless of data skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import floor_div
from tickloom.functions.times import bar_index

BLOCK_SLOTS = 2048

# Block lengths for running_max by position type, innermost first.
SECOND_BLOCKS = (BLOCK_SLOTS,)
MICROSECOND_BLOCKS = (1 << 26,)
ID_BLOCKS = (1 << 16, 1 << 24)


def block_index(position: Column, block_length: int = BLOCK_SLOTS) -> Column:
    """Return the index of the block containing ``position``, which must not be null.

    The result is non-nullable. Otherwise a join on it would push a null filter down only one
    side, preventing the two sides from reusing the same scan and shuffle.
    """
    return F.coalesce(floor_div(position, block_length), F.lit(0))


def with_bounded_windows(
    series: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    behind: int,
    ahead: int = 0,
    bar_seconds: int = 1,
) -> DataFrame:
    """Add window columns that span at most ``behind`` preceding and ``ahead`` following periods.

    ``series`` has at most one row per ``symbol`` and period, identified by ``event_ts``.
    ``build_columns`` receives a window ordered by period index, so range frames count periods. Rows
    near a block boundary are replicated to the adjacent block, so only one shuffle is needed.
    """
    length = max(BLOCK_SLOTS, 8 * (behind + ahead))
    slot = F.col("_slot")
    target_blocks = F.sequence(
        floor_div(slot - ahead, length), floor_div(slot + behind, length)
    )
    return (
        series.withColumn("_slot", bar_index(bar_seconds))
        .withColumn("_block", F.explode(target_blocks))
        .withColumns(
            build_columns(Window.partitionBy("symbol", "_block").orderBy("_slot"))
        )
        .filter(F.col("_block") == floor_div(slot, length))
        .drop("_slot", "_block")
    )


def lag_periods(column: Column | str, periods: int, window: WindowSpec) -> Column:
    """Lag ``column`` by ``periods`` (lead if negative), for use within ``with_bounded_windows``.

    The result is null unless the target period and every period in between have a row.
    """
    is_contiguous = F.lag("_slot", periods).over(window) == F.col("_slot") - periods
    return F.when(is_contiguous, F.lag(column, periods).over(window))


def running_max(
    df: DataFrame,
    keys: list[str],
    position: Column,
    values: dict[str, Column],
    block_lengths: tuple[int, ...],
) -> DataFrame:
    """Add the maximum of each of ``values`` over the group's preceding rows, or null if none.

    ``position`` is an integer, unique within its group; neither it nor a key may be null. For a
    struct whose first field is the position, the maximum is the previous row, however far back.

    Each block is scanned independently and then joined with the maximum of all preceding blocks,
    which is computed recursively on one row per block.
    """
    if not block_lengths:
        return _with_preceding_max(df, keys, position, values)

    block_keys = [*keys, "_block"]
    with_block = df.withColumn("_block", block_index(position, block_lengths[0]))
    maxima = with_block.groupBy(*keys, F.col("_block").alias("_inner")).agg(
        *[F.max(value).alias(name) for name, value in values.items()]
    )
    prefix_max = running_max(
        maxima, keys, F.col("_inner"), {n: F.col(n) for n in values}, block_lengths[1:]
    )
    prefix_max = prefix_max.select(
        *keys, F.col("_inner").alias("_block"), F.struct(*values).alias("_carried")
    )
    # Repartition first to avoid shuffling the value columns, which only duplicate other columns.
    return (
        _with_preceding_max(
            with_block.repartition(*block_keys), block_keys, position, values
        )
        .join(prefix_max, block_keys)
        .withColumns(
            {name: F.greatest(name, F.col("_carried")[name]) for name in values}
        )
        .drop("_block", "_carried")
    )


def _with_preceding_max(
    df: DataFrame,
    partition_keys: list[str],
    position: Column,
    values: dict[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy(position)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: F.max(value).over(preceding) for name, value in values.items()}
    )
