"""Per-symbol trend and seasonality model, fitted to the full bar history.

The log close is modelled as a linear trend plus Fourier terms plus a random walk. Because the
errors accumulate, the model is fitted to first differences, each weighted by the inverse of the
elapsed time, and forecasts are anchored at the last close. Gaps of any length need no filling.
The fit is a ridge regression whose normal equations are summed over blocks, so a symbol's history
is only ever processed one block at a time.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.messages import evaluate_once
from tickloom.functions.times import add_seconds
from tickloom.models.outliers import replace_outliers
from tickloom.operators.recurrences import pack_blocks, make_block_udf
from tickloom.sources.scratch import materialise

# Seasonal periods in seconds: 30 seconds, 1 minute, 15 minutes, 1 hour, 12 hours and 1 day.
PERIODS = (30, 60, 900, 3600, 43_200, 86_400)
MIN_BARS = settings.LOOKBACK
# Ridge penalty, equivalent to observing a zero effect for this many additional seconds.
PRIOR_SECONDS = 600
_Z_95 = 1.96

_TERMS = 1 + 2 * len(PERIODS)
_UPPER = np.triu_indices(_TERMS + 1)


def seasonal_trend_forecast(
    bars: DataFrame,
    horizon: int = settings.HORIZON,
    min_bars: int = MIN_BARS,
    *,
    clean: bool = True,
) -> DataFrame:
    """Forecast ``horizon`` seconds for each symbol with at least ``min_bars`` positive closes.

    ``forecast_value`` is ``last_close * exp(trend + seasonal)``; ``lower`` and ``upper`` bound the
    random walk's 95% prediction interval. The ``bars`` column holds the history length. If
    ``clean`` is set, ``replace_outliers`` is applied to the closes before fitting.
    """
    seconds = F.transform("points", lambda point: F.unix_seconds(point["event_ts"]))
    blocks = materialise(
        pack_blocks(bars.filter(F.col("close") > 0), "close").select(
            "symbol",
            "block",
            seconds.alias("seconds"),
            F.col("points.value").alias("closes"),
            F.size("points").alias("count"),
            F.element_at("points", -1).alias("last"),
        )
    )
    # This window reads only each block's count and last bar, not its array of closes.
    symbol_window = Window.partitionBy("symbol")
    previous_bar = F.lag("last").over(symbol_window.orderBy("block"))
    block_context = blocks.select(
        "symbol",
        "block",
        F.unix_seconds(previous_bar["event_ts"]).alias("second_before"),
        previous_bar["value"].alias("close_before"),
        F.sum("count").over(symbol_window).alias("bars"),
    ).filter(F.col("bars") >= min_bars)

    moments = make_block_udf(_block_moments, "array<double>")(
        "closes", "seconds", "close_before", "second_before", F.lit(clean)
    )
    symbol_moments = (
        blocks.join(block_context, ["symbol", "block"])
        .withColumn("moments", evaluate_once(moments))
        .select("symbol", F.posexplode("moments").alias("cell", "moment"))
        .groupBy("symbol", "cell")
        .agg(F.sum("moment").alias("moment"))
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "moment")))["moment"].alias(
                "moments"
            )
        )
    )
    symbol_stats = blocks.groupBy("symbol").agg(
        F.sum("count").alias("bars"), F.max("last").alias("last")
    )

    forecast_udf = make_block_udf(
        _project,
        "array<struct<step int, trend double, seasonal double, deviation double>>",
    )
    forecast_path = forecast_udf(
        "moments", "bars", F.unix_seconds("last.event_ts"), F.lit(horizon)
    )
    last_close = F.col("last.value")
    log_return = F.col("trend") + F.col("seasonal")
    margin = _Z_95 * F.col("deviation")
    return (
        symbol_moments.join(symbol_stats, "symbol")
        .withColumn("path", evaluate_once(forecast_path))
        .select("symbol", "bars", "last", F.inline("path"))
        .select(
            "symbol",
            "step",
            add_seconds("last.event_ts", F.col("step")).alias("t"),
            (last_close * F.exp(log_return)).alias("forecast_value"),
            (last_close * F.exp(log_return - margin)).alias("lower"),
            (last_close * F.exp(log_return + margin)).alias("upper"),
            "trend",
            "seasonal",
            last_close.alias("last_close"),
            "bars",
        )
    )


def _basis(seconds: np.ndarray) -> np.ndarray:
    """Build the trend and Fourier terms, each scaled to change by at most 1 per second."""
    periods = np.array(PERIODS)
    angles = math.tau * (seconds[:, None] % periods) / periods
    amplitudes = periods / math.tau
    return np.column_stack(
        [seconds, amplitudes * np.sin(angles), amplitudes * np.cos(angles)]
    )


def _block_moments(
    closes: np.ndarray,
    seconds: np.ndarray,
    close_before: float | None,
    second_before: int | None,
    clean: bool,
) -> np.ndarray:
    """Compute a block's normal-equation terms, including the change from the previous block."""
    if clean:
        [closes] = replace_outliers(closes[None], np.array([len(closes)]))
    if close_before is not None:
        closes = np.append(close_before, closes)
        seconds = np.append(second_before, seconds)
    diffs = np.diff(np.column_stack([_basis(seconds), np.log(closes)]), axis=0)
    return (diffs.T @ (diffs / np.diff(seconds)[:, None]))[_UPPER]


def _project(
    moments: np.ndarray, bars: int, last_second: int, horizon: int
) -> list[dict]:
    """Solve a symbol's normal equations and extrapolate the fit from its last bar."""
    matrix = np.zeros((_TERMS + 1, _TERMS + 1))
    matrix[_UPPER] = matrix.T[_UPPER] = moments
    gram, cross = matrix[:-1, :-1], matrix[:-1, -1]
    weights = np.linalg.solve(gram + PRIOR_SECONDS * np.eye(_TERMS), cross)
    residual_sum_squares = (
        matrix[-1, -1] - 2 * weights @ cross + weights @ gram @ weights
    )
    variance = max(0.0, residual_sum_squares) / max(1, bars - 1)

    basis = _basis(last_second + np.arange(horizon + 1))
    effects = (basis[1:] - basis[0]) * weights
    return [
        {
            "step": step,
            "trend": effect[0],
            "seasonal": effect[1:].sum(),
            "deviation": math.sqrt(variance * step),
        }
        for step, effect in enumerate(effects, start=1)
    ]
