"""Rolling features over closing prices. Input bars have one row per symbol and period."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.numbers import floor_div, is_finite
from tickloom.functions.times import add_seconds, bar_index
from tickloom.operators.joins import bitmap_filter
from tickloom.operators.scans import with_bounded_windows, lag_periods

MAX_FILLED_GAP = 5


def trailing_frame(window: WindowSpec, periods: int) -> WindowSpec:
    """Return a range frame over the last ``periods`` periods. Unlike in a row frame, gaps count."""
    return window.rangeBetween(1 - periods, 0)


def aggregate_complete_windows(
    bars: DataFrame,
    aggregates: dict[str, Column],
    lookback: int = settings.LOOKBACK,
    bar_seconds: int = settings.BAR_SECONDS,
) -> DataFrame:
    """Compute ``aggregates`` per symbol over each window of ``lookback`` consecutive bars.

    ``last_bar_ts`` is the timestamp of the window's last bar and ``event_ts`` that of the next
    period. Windows with a missing period are dropped.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        exprs = {**aggregates, "_bars": F.count("*")}
        return {
            name: expr.over(trailing_frame(window, lookback))
            for name, expr in exprs.items()
        }

    return (
        with_bounded_windows(
            bars, build_window_columns, behind=lookback - 1, bar_seconds=bar_seconds
        )
        .filter(F.col("_bars") == lookback)
        .select(
            "symbol",
            add_seconds("event_ts", bar_seconds).alias("event_ts"),
            F.col("event_ts").alias("last_bar_ts"),
            *aggregates,
        )
    )


def _moments() -> dict[str, Column]:
    return {"sma_30": F.avg("close"), "vol_30": F.stddev_samp("close")}


def rolling_features(
    bars: DataFrame,
    lookback: int = settings.LOOKBACK,
    bar_seconds: int = settings.BAR_SECONDS,
) -> DataFrame:
    """Return each complete window's closes, oldest first, with their mean and standard deviation.

    ``vol_30`` is the sample standard deviation of the prices themselves, not of their returns.
    """
    aggregates = {"past_30": F.collect_list("close"), **_moments()}
    return aggregate_complete_windows(bars, aggregates, lookback, bar_seconds)


def filter_near_changes(
    bars: DataFrame, is_changed: Column, lookback: int, bar_seconds: int
) -> DataFrame:
    """Keep bars that may share a window with a changed bar, without shuffling them.

    The result may include false positives.
    """
    bucket = F.col("_stretch")
    bucketed = bars.withColumn("_stretch", floor_div(bar_index(bar_seconds), lookback))
    nearby_buckets = F.explode(F.sequence(bucket - 1, bucket + 1)).alias("_stretch")
    return bitmap_filter(
        bucketed, bucketed.filter(is_changed).select("symbol", nearby_buckets)
    ).drop("_stretch")


def recompute_changed_features(
    bars: DataFrame,
    is_changed: Column,
    lookback: int,
    bar_seconds: int,
    **extra_aggregates: Column
) -> DataFrame:
    """Compute ``rolling_features`` and ``extra_aggregates`` for windows with a changed bar."""
    aggregates = {"past_30": F.collect_list("close"), **_moments(), **extra_aggregates}
    windows = aggregate_complete_windows(
        bars, {**aggregates, "_changed": F.bool_or(is_changed)}, lookback, bar_seconds
    )
    return windows.filter("_changed").drop("_changed")


def fill_gaps(
    bars: DataFrame,
    max_gap: int = MAX_FILLED_GAP,
    bar_seconds: int = settings.BAR_SECONDS,
) -> DataFrame:
    """Forward-fill closes across gaps of up to ``max_gap`` periods. Longer gaps are left empty."""
    period_index = bar_index(bar_seconds)
    gaps = with_bounded_windows(
        bars,
        lambda window: {"silent": F.lead(period_index).over(window) - period_index - 1},
        behind=0,
        ahead=max_gap + 1,
        bar_seconds=bar_seconds,
    )
    fill_count = F.when(F.col("silent") <= max_gap, F.col("silent")).otherwise(0)
    return gaps.withColumn("age", F.explode(F.sequence(F.lit(0), fill_count))).select(
        "symbol",
        add_seconds("event_ts", F.col("age") * bar_seconds).alias("event_ts"),
        "close",
        (F.col("age") > 0).alias("is_filler"),
    )


def gap_filled_features(
    bars: DataFrame,
    max_gap: int = MAX_FILLED_GAP,
    lookback: int = settings.LOOKBACK,
    bar_seconds: int = settings.BAR_SECONDS,
) -> DataFrame:
    """Compute the rolling mean, standard deviation and ``filled_bars`` count after ``fill_gaps``."""
    aggregates = {"filled_bars": F.sum(F.col("is_filler").cast("int")), **_moments()}
    filled = fill_gaps(bars, max_gap, bar_seconds)
    windows = aggregate_complete_windows(filled, aggregates, lookback, bar_seconds)
    return windows.withColumn("filled_bars", F.col("filled_bars").cast("int")).drop(
        "last_bar_ts"
    )


def log_returns(bars: DataFrame) -> DataFrame:
    """Compute ``log_return`` between consecutive one-second bars whose closes are both positive."""
    lagged = with_bounded_windows(
        bars.filter(F.col("close") > 0),
        lambda window: {"previous": lag_periods("close", 1, window)},
        behind=1,
    )
    log_return = F.log(F.col("close") / F.col("previous")).alias("log_return")
    return lagged.select("symbol", "event_ts", log_return).filter(
        is_finite(F.col("log_return"))
    )
