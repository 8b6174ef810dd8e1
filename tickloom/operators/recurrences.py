"""Exact, parallel evaluation of recurrences in which each bar depends on the previous one.

Each recurrence runs in three steps:

1. Summarise each block of a symbol's series independently, as its effect on any incoming state.
2. Scan the summaries, one small row per block, with ``compute_block_start_states``.
3. Replay each block independently from its start state.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickloom.functions.times import bar_index
from tickloom.operators.scans import BLOCK_SLOTS, block_index
from tickloom.session import register_pickle_by_value


def pack_blocks(
    series: DataFrame, value_col: str, block_seconds: int = BLOCK_SLOTS
) -> DataFrame:
    """Collect time-ordered ``points`` (event_ts, value) into one row per ``symbol`` and ``block``.

    ``series`` must have at most one row per symbol and second, which bounds the array size.
    """
    block = block_index(bar_index(), block_seconds).alias("block")
    points = F.sort_array(
        F.collect_list(F.struct("event_ts", F.col(value_col).alias("value")))
    )
    return series.groupBy("symbol", block).agg(points.alias("points"))


def make_block_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per block.

    Array columns are passed as NumPy arrays, and all others as plain Python values.
    ``return_type`` is the DDL type of the result; return structs as dicts.
    """
    register_pickle_by_value()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*block) for block in zip(*map(_values, columns))], arrow_type
        )

    return F.arrow_udf(apply, spark_type)


def _values(column: pa.Array) -> Iterable[Any]:
    is_list = pa.types.is_list(column.type)
    return column.to_numpy(zero_copy_only=False) if is_list else column.to_pylist()


def compute_block_start_states(
    summaries: DataFrame, update_state: Callable[[Any, Any], Any], state_type: str
) -> DataFrame:
    """Compute the starting ``state`` per ``symbol`` and ``block``; null for a symbol's first block.

    ``update_state(state, summary)`` returns the state after a block. Summaries are streamed in
    order, so only one running state is held at a time.
    """
    register_pickle_by_value()
    arrow_type = to_arrow_type(DataType.fromDDL(state_type))

    def scan_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_symbol, state = None, None
        for batch in batches:
            states = []
            for symbol, summary in zip(
                batch["symbol"].to_pylist(), batch["summary"].to_pylist()
            ):
                if symbol != current_symbol:
                    current_symbol, state = symbol, None
                states.append(state)
                state = update_state(state, summary)
            keys = batch.select(["symbol", "block"])
            yield keys.append_column("state", pa.array(states, arrow_type))

    return (
        summaries.select("symbol", "block", "summary")
        .repartition("symbol")
        .sortWithinPartitions("symbol", "block")
        .mapInArrow(scan_summaries, f"symbol string, block bigint, state {state_type}")
    )
