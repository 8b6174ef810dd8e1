"""Aggregate valid ticks into bars per symbol and period, with the period end as ``event_ts``.

All aggregates support map-side partial aggregation, so a hot symbol or second contributes one row
per task to the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.numbers import floor_div
from tickloom.functions.times import period_end
from tickloom.operators.ranking import number_in_blocks

CANDLE_SECONDS = (60, 300, 3600, 86_400)
TRADES_PER_BAR = 100
_BLOCK_MS = 600_000


def trade_order() -> Column:
    """Return the exchange-order sort key. Price breaks ties, so arrival order never matters."""
    return F.struct("event_time", "trade_id", "price")


def opening_price() -> Column:
    """Return the ``open`` aggregate: the price of a group's first trade."""
    return F.min(trade_order()).price.alias("open")


def closing_price() -> Column:
    """Return the ``close`` aggregate: the price of a group's last trade."""
    return F.max(trade_order()).price.alias("close")


def _ohlcv_aggregates() -> list[Column]:
    return [
        opening_price(),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        closing_price(),
        F.sum("quantity").alias("vol"),
    ]


def partial_aggregates() -> list[Column]:
    """Return partial bar aggregates that ``merge_partial_bars`` can combine."""
    return [
        F.count("*").alias("trades"),
        F.min(trade_order()).alias("first"),
        F.max(trade_order()).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("quantity").alias("vol"),
    ]


def merge_partial_bars(partial_bars: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge partial bars into the result of ``ohlcv_bars``, plus any extra ``aggregates``."""
    return partial_bars.groupBy("symbol", "event_ts").agg(
        F.min("first").price.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last").price.alias("close"),
        F.sum("vol").alias("vol"),
        F.sum("trades").alias("trades"),
        *aggregates,
    )


def aggregate_per_bar(
    ticks: DataFrame, bar_seconds: int, *aggregates: Column
) -> DataFrame:
    """Return ``symbol``, ``event_ts`` and ``aggregates`` for each symbol and non-empty period.

    Streaming input needs a watermark on ``event_ts`` so that completed periods are emitted.
    """
    if ticks.isStreaming:
        period = F.window("event_ts", f"{bar_seconds} seconds")
        end_ts = F.col("window.end")
    else:
        period = period_end(F.col("event_time"), bar_seconds).alias("end")
        end_ts = F.col("end")
    bars = ticks.groupBy(period, "symbol").agg(*aggregates)
    return bars.select("symbol", end_ts.alias("event_ts"), *bars.columns[2:])


def ohlcv_bars(ticks: DataFrame, bar_seconds: int = settings.BAR_SECONDS) -> DataFrame:
    """Compute open, high, low, close, volume (``vol``) and trade count (``trades``) per bar."""
    return aggregate_per_bar(
        ticks, bar_seconds, *_ohlcv_aggregates(), F.count("*").alias("trades")
    )


def closing_bars(
    ticks: DataFrame, bar_seconds: int = settings.BAR_SECONDS
) -> DataFrame:
    """Compute only the ``close`` of each bar."""
    return aggregate_per_bar(ticks, bar_seconds, closing_price())


def roll_up(bars: DataFrame, sizes: Sequence[int] = CANDLE_SECONDS) -> DataFrame:
    """Roll up one-second bars into candles of several sizes.

    The bars are scanned once and pre-aggregated to the greatest common divisor of ``sizes``, so
    only that much smaller result is replicated per size.
    """
    second_bars = bars.withColumn("active_seconds", F.lit(1))
    base_bars = _downsample(second_bars, F.lit(math.gcd(*sizes)))
    return _downsample(base_bars, F.explode(F.lit(sorted(set(sizes)))))


def _downsample(bars: DataFrame, bar_seconds: Column) -> DataFrame:
    last_ms = F.unix_millis("event_ts") - 1
    return (
        bars.withColumn("bar_seconds", bar_seconds)
        .groupBy(
            "bar_seconds",
            "symbol",
            period_end(last_ms, F.col("bar_seconds")).alias("end"),
        )
        .agg(
            F.min_by("open", "event_ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "event_ts").alias("close"),
            F.sum("vol").alias("vol"),
            F.sum("active_seconds").alias("active_seconds"),
        )
        .withColumnRenamed("end", "event_ts")
    )


def trade_count_bars(
    ticks: DataFrame, trades_per_bar: int = TRADES_PER_BAR
) -> DataFrame:
    """Build bars of ``trades_per_bar`` ticks, numbered from 1 per symbol. The last may be partial."""
    order_by = ["event_time", "trade_id", "price", "quantity"]
    projected = ticks.select("symbol", *order_by)
    numbered = number_in_blocks(projected, ["symbol"], order_by, "place", _BLOCK_MS)
    bar_no = floor_div(F.col("place") - 1, trades_per_bar) + 1
    return numbered.groupBy("symbol", bar_no.alias("bar_no")).agg(
        F.count("*").cast("int").alias("trades"),
        F.timestamp_millis(F.min("event_time")).alias("first_ts"),
        F.timestamp_millis(F.max("event_time")).alias("last_ts"),
        F.min_by("price", "place").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "place").alias("close"),
        F.sum("quantity").alias("vol"),
    )
