"""Order flow, volatility and significant price moves."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.times import bar_index, period_end, trade_date
from tickloom.operators.bars import closing_price, opening_price, aggregate_per_bar
from tickloom.operators.features import trailing_frame
from tickloom.operators.joins import Lookup, explode_salts
from tickloom.operators.scans import (
    SECOND_BLOCKS,
    with_bounded_windows,
    lag_periods,
    running_max,
)
from tickloom.operators.symbols import Universe
from tickloom.sources.scratch import materialise

MINUTE = 60
TOP_MOVERS = 10
# Both thresholds include a small epsilon so that floating-point rounding never decides a tie.
BAND_WIDTH = 4.000001
CROSSING_TOLERANCE = 1e-9

_SYMBOLS_PER_PAGE = 32


def bought_quantity() -> Column:
    """Sum the quantity of trades in which the buyer was the taker."""
    return F.sum(F.when(~F.col("is_buyer_maker"), F.col("quantity")).otherwise(0.0))


def sold_quantity() -> Column:
    """Sum the quantity of trades in which the seller was the taker."""
    return F.sum(F.when(F.col("is_buyer_maker"), F.col("quantity")).otherwise(0.0))


def order_flow(ticks: DataFrame, bar_seconds: int = MINUTE) -> DataFrame:
    """Compute VWAP and buy/sell volume per bar from trades with a positive price and quantity."""
    turnover = F.sum(F.col("price") * F.col("quantity"))
    buy_volume = bought_quantity()
    sell_volume = sold_quantity()
    return aggregate_per_bar(
        ticks.filter("price > 0 and quantity > 0"),
        bar_seconds,
        F.count("*").alias("trades"),
        turnover.alias("turnover"),
        (turnover / (buy_volume + sell_volume)).alias("vwap"),
        buy_volume.alias("buy_vol"),
        sell_volume.alias("sell_vol"),
        (buy_volume / (buy_volume + sell_volume)).alias("buy_share"),
    )


def realised_volatility(returns: DataFrame) -> DataFrame:
    """Compute daily realised volatility per symbol from one-second log returns.

    Using returns makes the result comparable across price levels.
    """
    squared_return = F.col("log_return") * F.col("log_return")
    return returns.groupBy("symbol", trade_date().alias("trade_date")).agg(
        F.count("*").alias("return_count"),
        F.sqrt(F.sum(squared_return)).alias("realised_vol"),
        F.sqrt(F.avg(squared_return)).alias("vol_per_second"),
        F.max(F.abs("log_return")).alias("largest_move"),
    )


def average_crossovers(bars: DataFrame, lookback: int = settings.LOOKBACK) -> DataFrame:
    """Return the one-second bars where the close crosses its simple moving average."""

    def build_crossover_columns(window: WindowSpec) -> dict[str, Column]:
        frame = trailing_frame(window, lookback)
        sma = F.when(F.count("*").over(frame) == lookback, F.avg("close").over(frame))
        is_above = F.col("close") - sma > CROSSING_TOLERANCE * F.abs(sma)
        return {
            "sma_30": sma,
            "above": is_above,
            "was_above": lag_periods(is_above, 1, window),
        }

    return (
        with_bounded_windows(bars, build_crossover_columns, behind=lookback)
        .filter(F.col("above") != F.col("was_above"))
        .select(
            "symbol",
            F.col("event_ts").alias("bar_ts"),
            F.when(F.col("above"), "up").otherwise("down").alias("direction"),
            "close",
            "sma_30",
        )
    )


def off_band_trades(
    ticks: DataFrame, z_threshold: float = BAND_WIDTH, lookback: int = settings.LOOKBACK
) -> DataFrame:
    """Return ticks priced more than ``z_threshold`` standard deviations from the rolling mean.

    The statistics cover the closes of the ``lookback`` seconds before the tick's own bar. A bar
    contains an outlier only if its high or low is one, so only those few bars are joined back to
    the ticks, which usually avoids shuffling the archive.
    """

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-lookback, -1)
        return {
            "closes": F.count("*").over(frame),
            "sma_30": F.avg("close").over(frame),
            "vol_30": F.stddev_samp("close").over(frame),
        }

    def z_score(price_col: str) -> Column:
        return F.try_divide(F.col(price_col) - F.col("sma_30"), "vol_30")

    high_low_aggs = F.max("price").alias("high"), F.min("price").alias("low")
    outlier_bars = (
        with_bounded_windows(
            aggregate_per_bar(ticks, 1, closing_price(), *high_low_aggs),
            build_rolling_stats,
            behind=lookback,
        )
        .filter(F.col("closes") == lookback)
        .filter((z_score("high") > z_threshold) | (z_score("low") < -z_threshold))
        .select("symbol", "event_ts", "sma_30", "vol_30")
    )
    keyed_ticks = ticks.withColumn("event_ts", period_end(F.col("event_time"), 1))
    return (
        Lookup(materialise(outlier_bars))
        .join(keyed_ticks, ["symbol", "event_ts"])
        .withColumn("z_score", z_score("price"))
        .filter(F.abs("z_score") > z_threshold)
        .select(
            "symbol", "trade_id", "event_time", "price", "sma_30", "vol_30", "z_score"
        )
    )


def top_movers(
    ticks: DataFrame, limit: int = TOP_MOVERS, bar_seconds: int = MINUTE
) -> DataFrame:
    """Return the top ``limit`` symbols per period, ranked by absolute open-to-close return."""
    rank_window = Window.partitionBy("event_ts").orderBy(
        F.abs("change").desc(), "symbol"
    )
    return (
        aggregate_per_bar(
            ticks.filter("price > 0"), bar_seconds, opening_price(), closing_price()
        )
        .withColumn("change", (F.col("close") - F.col("open")) / F.col("open"))
        .filter(F.col("change") != 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .select("event_ts", "place", "symbol", "open", "close", "change")
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown per symbol, using only positive closes."""
    # Negate the time so that ties resolve to the earliest bar, for both the peak and the trough.
    tiebreaker = (-bar_index()).alias("earliness")
    peak_candidate = F.struct("close", tiebreaker, "event_ts")
    valid_bars = bars.filter(F.col("close") > 0)
    peaks = running_max(
        valid_bars, ["symbol"], bar_index(), {"peak": peak_candidate}, SECOND_BLOCKS
    )
    peaks = peaks.withColumn("peak", F.greatest("peak", peak_candidate))
    drawdown = F.struct(
        ((F.col("peak.close") - F.col("close")) / F.col("peak.close")).alias(
            "drawdown"
        ),
        tiebreaker,
        F.col("peak.event_ts").alias("peak_ts"),
        F.col("peak.close").alias("peak_close"),
        F.col("event_ts").alias("trough_ts"),
        F.col("close").alias("trough_close"),
    )
    max_drawdowns = peaks.groupBy("symbol").agg(F.max(drawdown).alias("fall"))
    return max_drawdowns.select("symbol", "fall.*").drop("earliness")


def universe_grid(
    ticks: DataFrame, universe: Universe, bar_seconds: int = MINUTE
) -> DataFrame:
    """Build a dense grid of all listed symbols and all periods in which any of them traded.

    ``last_price`` is forward-filled across gaps and is null before a symbol's first trade.
    """
    listed_ticks = universe.keep_listed(ticks.withColumn("symbol", F.upper("symbol")))
    totals = F.count("*").alias("trades"), F.sum("quantity").alias("vol")
    bars = materialise(
        aggregate_per_bar(listed_ticks, bar_seconds, *totals, closing_price())
    )

    # Salted cross join: hash the symbols into buckets and replicate each period per bucket. This
    # generates only the rows the result needs and spreads them across tasks.
    num_buckets = max(1, math.ceil(universe.size / _SYMBOLS_PER_PAGE))
    symbols = universe.symbols.withColumn(
        "page", F.pmod(F.hash("symbol"), F.lit(num_buckets))
    )
    periods = (
        bars.select("event_ts")
        .distinct()
        .withColumn("page", explode_salts(num_buckets))
    )
    grid_keys = (
        periods.repartition("event_ts", "page").join(symbols, "page").drop("page")
    )
    grid = grid_keys.join(bars, ["symbol", "event_ts"], "left")

    trade = F.when(F.col("close").isNotNull(), F.struct("event_ts", "close"))
    filled = running_max(
        grid, ["symbol"], bar_index(bar_seconds), {"last": trade}, SECOND_BLOCKS
    )
    return filled.select(
        "symbol",
        "event_ts",
        F.zeroifnull("trades").alias("trades"),
        F.zeroifnull("vol").alias("vol"),
        F.coalesce("close", "last.close").alias("last_price"),
    )
