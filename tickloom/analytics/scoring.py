"""Evaluate published forecasts against published bars.

The inputs are the latest revisions (see ``results.last_revisions``) of results for one-second
bars. Value ``step`` of a forecast predicts the bar ``step - 1`` seconds after its timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.numbers import all_finite, is_finite
from tickloom.functions.times import MICROS_PER_SECOND, add_seconds, bar_index, utc_date
from tickloom.operators.ranking import exact_quantiles
from tickloom.operators.results import RESULT_KEY
from tickloom.operators.scans import block_index
from tickloom.sources.scratch import materialise

BAND_PERCENTS = (50, 80, 95)
_JOIN_BLOCK_SECONDS = 64


def _join_lagged_close(
    forecasts: DataFrame, bars: DataFrame, lag_seconds: int, alias: str
) -> DataFrame:
    """Inner join each forecast to the close from ``lag_seconds`` earlier, named ``alias``."""
    closes = bars.select(
        "symbol", F.col("event_ts").alias("bar_ts"), F.col("close").alias(alias)
    )
    keyed_forecasts = forecasts.withColumn(
        "bar_ts", add_seconds("event_ts", -lag_seconds)
    )
    return keyed_forecasts.join(closes, ["symbol", "bar_ts"]).drop("bar_ts")


def _blocks_between(first_second: Column, last_second: Column) -> Column:
    first, last = (
        block_index(second, _JOIN_BLOCK_SECONDS)
        for second in (first_second, last_second)
    )
    return F.explode(F.sequence(first, last))


def join_forecasts_to_actuals(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return ``step``, ``predicted`` and ``actual`` for each finite forecast value with a bar.

    This is a binned range join. Each forecast array is replicated to the one or two blocks of bars
    it overlaps, which avoids shuffling one row per step.
    """
    second = bar_index()
    # A forecast with a fractional timestamp only matches bars with the same sub-second offset.
    offset = F.zeroifnull(
        F.pmod(F.unix_micros("event_ts"), F.lit(MICROS_PER_SECOND))
    ).alias("phase")
    actuals = bars.select(
        "symbol",
        block_index(second, _JOIN_BLOCK_SECONDS).alias("block"),
        offset,
        second.alias("bar_second"),
        F.col("close").alias("actual"),
    )
    num_steps = F.size("forecast")
    binned_forecasts = forecasts.filter(num_steps > 0).select(
        "*", _blocks_between(second, second + num_steps - 1).alias("block"), offset
    )
    return (
        binned_forecasts.join(actuals, ["symbol", "block", "phase"])
        .withColumn("step", (F.col("bar_second") - second + 1).cast("int"))
        .withColumn("predicted", F.get("forecast", F.col("step") - 1))
        .filter(is_finite(F.col("predicted")))
        .drop("block", "phase", "bar_second", "forecast")
    )


def forecast_accuracy(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per symbol and step, plus the MAE of a naive last-close baseline."""
    error = F.col("predicted") - F.col("actual")
    return (
        join_forecasts_to_actuals(
            _join_lagged_close(forecasts, bars, 1, "baseline"), bars
        )
        .groupBy("symbol", "step")
        .agg(
            F.count("*").alias("scored"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("naive_mae"),
        )
    )


def error_bands(
    forecasts: DataFrame, bars: DataFrame, percentiles: Sequence[int] = BAND_PERCENTS
) -> DataFrame:
    """Compute exact percentiles of the absolute relative forecast error for each step."""
    error = F.abs(F.col("predicted") - F.col("actual")) / F.col("actual")
    errors = (
        join_forecasts_to_actuals(forecasts, bars)
        .filter("actual > 0")
        .select("step", error.alias("error"))
    )
    bands = [
        F.max(F.when(F.col("part") == percent, F.col("value"))).alias(f"band_{percent}")
        for percent in percentiles
    ]
    quantiles = exact_quantiles(materialise(errors), ["step"], "error", percentiles)
    return quantiles.groupBy("step").agg(F.max("total").alias("scored"), *bands)


def trading_backtest(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Backtest a one-bar position in each forecast's direction, per symbol and before costs."""
    signals = forecasts.select(*RESULT_KEY, F.get("forecast", 0).alias("predicted"))
    with_prices = _join_lagged_close(
        _join_lagged_close(signals, bars, 0, "exit"), bars, 1, "entry"
    )
    predicted = F.col("predicted")
    entry = F.col("entry")
    trade_return = F.col("result")
    return (
        with_prices.filter(
            is_finite(predicted) & (predicted != entry) & (F.least(entry, "exit") > 0)
        )
        .withColumn(
            "result", F.signum(predicted - entry) * (F.col("exit") - entry) / entry
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(trade_return > 0).alias("wins"),
            F.count_if(trade_return < 0).alias("losses"),
            F.sum(F.greatest(F.lit(0.0), trade_return)).alias("gross_gain"),
            F.sum(F.greatest(F.lit(0.0), -trade_return)).alias("gross_loss"),
        )
    )


def failure_rates(forecasts: DataFrame, horizon: int = settings.HORIZON) -> DataFrame:
    """Count invalid, flat and moving forecasts and compute the failure rate per symbol and day."""
    values = F.col("forecast")
    failures = ["empty", "failed", "wrong_size"]
    successes = ["flat", "moving"]
    category = (
        F.when(F.size(values) == 0, "empty")
        .when(~all_finite(values), "failed")
        .when(F.size(values) != horizon, "wrong_size")
        .when(F.array_min(values) == F.array_max(values), "flat")
        .otherwise("moving")
    )
    counts = [
        F.count_if(F.col("kind") == name).alias(f"{name}_count")
        for name in failures + successes
    ]
    return (
        forecasts.withColumn("kind", category)
        .groupBy("symbol", utc_date("event_ts").alias("forecast_date"))
        .agg(
            F.count("*").alias("forecasts"),
            *counts,
            (F.count_if(F.col("kind").isin(failures)) / F.count("*")).alias(
                "failure_rate"
            ),
        )
    )


def audit_histories(
    forecasts: DataFrame, bars: DataFrame, lookback: int = settings.LOOKBACK
) -> DataFrame:
    """Check each forecast's ``past_30`` against the final closes in its lookback window.

    Closes are collected into one array for each block of forecast timestamps that may need them,
    so every forecast joins to a single row.
    """
    second = bar_index()
    closes_by_block = (
        bars.withColumn("block", _blocks_between(second + 1, second + lookback))
        .groupBy("block", "symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("event_ts", "close"))).alias("closes")
        )
    )
    start_ts = add_seconds("forecast_ts", -lookback)
    end_ts = add_seconds("forecast_ts", -1)
    lookback_bars = F.filter(
        "closes", lambda bar: bar["event_ts"].between(start_ts, end_ts)
    )
    comparison = (
        forecasts.withColumn("block", block_index(second, _JOIN_BLOCK_SECONDS))
        .withColumnRenamed("event_ts", "forecast_ts")
        .join(closes_by_block, ["block", "symbol"], "left")
        .select(
            "symbol",
            "forecast_ts",
            F.coalesce("past_30", F.array()).alias("claimed"),
            F.coalesce(lookback_bars["close"], F.array()).alias("expected"),
        )
    )
    status = (
        F.when(F.size("claimed") != lookback, "wrong_size")
        .when(F.size("expected") != lookback, "bars_missing")
        .when(F.col("claimed") == F.col("expected"), "ok")
        .when(F.sort_array("claimed") == F.sort_array("expected"), "reordered")
        .otherwise("different")
    )
    return comparison.select(
        "symbol",
        "forecast_ts",
        F.size("claimed").alias("history_size"),
        F.size("expected").alias("bars_found"),
        status.alias("status"),
    )
