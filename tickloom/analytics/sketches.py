"""Approximate aggregations using sketches: fixed-size, mergeable summaries built map-side."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import floor_div
from tickloom.functions.times import utc_date
from tickloom.operators.ticks import all_not_null

LATENCY_ACCURACY = 5000  # rank error is at most 1/5000 of the row count
QUANTILE_SKETCH_SIZE = 800  # rank error is within about 0.4%
DISTINCT_SKETCH_BITS = 14  # counts have a standard error of about 0.8%

BUSY_LEVEL_SHARE = 0.02
BUSY_LEVEL_ERROR = 0.0025
BUSY_DAY_TICKS = 100


def _tick_trade_date() -> Column:
    return utc_date(F.timestamp_millis("event_time")).alias("trade_date")


def _with_rollup_periods(daily_sketches: DataFrame) -> DataFrame:
    periods = F.array(F.col("trade_date").cast("string"), F.lit("all"))
    return daily_sketches.withColumn("period", F.explode(periods))


def latency_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate p50/p95/p99 and maximum ingest latency per symbol, in milliseconds."""
    latency_ms = F.try_subtract("ingest_time", "event_time")
    quantiles = F.percentile_approx(latency_ms, [0.5, 0.95, 0.99], LATENCY_ACCURACY)
    return (
        ticks.filter(all_not_null(["symbol", "event_time", "ingest_time"]))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("ticks"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
            F.max(latency_ms).alias("max_ms"),
        )
    )


def daily_size_sketches(ticks: DataFrame) -> DataFrame:
    """Build a KLL sketch of positive trade sizes per symbol and day."""
    return (
        ticks.filter(F.col("quantity") > 0)
        .groupBy("symbol", _tick_trade_date())
        .agg(
            F.count("*").alias("ticks"),
            F.max("quantity").alias("largest"),
            F.kll_sketch_agg_double("quantity", QUANTILE_SKETCH_SIZE).alias("sizes"),
        )
    )


def size_quantiles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate p50 and p90 trade sizes per symbol, for each day and across all days."""
    merged_sketch = F.kll_merge_agg_double("sizes", QUANTILE_SKETCH_SIZE)
    return (
        _with_rollup_periods(daily_sketches)
        .groupBy("symbol", "period")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.5)).alias("p50"),
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.9)).alias("p90"),
            F.max("largest").alias("largest"),
        )
    )


def daily_distinct_sketches(ticks: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of trades, one-second bars and symbols."""
    key_hashes = {
        "trades": F.xxhash64("symbol", "trade_id"),
        "bars": F.xxhash64("symbol", floor_div(F.col("event_time"), 1000)),
        # Hash the symbol too, because the sketch ignores empty strings.
        "symbols": F.xxhash64("symbol"),
    }
    sketches = [
        F.hll_sketch_agg(key_hash, DISTINCT_SKETCH_BITS).alias(name)
        for name, key_hash in key_hashes.items()
    ]
    return ticks.groupBy(_tick_trade_date()).agg(F.count("*").alias("ticks"), *sketches)


def distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trade, bar and symbol counts for each day and across all days."""
    cols = ["trades", "bars", "symbols"]
    overall = daily_sketches.agg(
        F.lit("all").alias("period"),
        F.zeroifnull(F.sum("ticks")).alias("ticks"),
        *[F.hll_union_agg(name).alias(name) for name in cols],
    )
    daily = daily_sketches.select(
        F.col("trade_date").cast("string").alias("period"), "ticks", *cols
    )
    estimates = [F.hll_sketch_estimate(name).alias(f"distinct_{name}") for name in cols]
    return daily.unionByName(overall).select("period", "ticks", *estimates)


def busy_price_levels(
    ticks: DataFrame,
    share: float = BUSY_LEVEL_SHARE,
    error: float = BUSY_LEVEL_ERROR,
    min_day_ticks: int = BUSY_DAY_TICKS,
) -> DataFrame:
    """Find positive prices with at least ``share`` of a symbol's daily trades, in a single pass.

    Counts come from a frequent-items sketch and are accurate to ``error`` times the day's trade
    count. Every price that reaches ``share`` is reported, and none below ``share - 2 * error``.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    # The sketch's count error is at most 3.5 / sketch_size of the total.
    top_k = math.ceil(1 / (share - 2 * error))
    sketch_size = math.ceil(3.5 / error)
    top_prices = F.call_function(
        "approx_top_k", F.col("price"), F.lit(top_k), F.lit(max(sketch_size, top_k))
    )
    return (
        ticks.filter(F.col("price") > 0)
        .groupBy("symbol", _tick_trade_date())
        .agg(F.count("*").alias("day_ticks"), top_prices.alias("levels"))
        .filter(F.col("day_ticks") >= min_day_ticks)
        .select("*", F.inline("levels").alias("price", "level_ticks"))
        .filter(F.col("level_ticks") >= (share - error) * F.col("day_ticks"))
        .select("symbol", "trade_date", "price", "day_ticks", "level_ticks")
    )
