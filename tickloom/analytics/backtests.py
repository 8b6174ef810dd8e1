"""Forecast model backtests and auto-ARIMA order selection statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.numbers import all_finite
from tickloom.functions.times import add_seconds
from tickloom.models.seasonal import seasonal_trend_forecast
from tickloom.operators.features import aggregate_complete_windows, rolling_features
from tickloom.operators.forecasting import drift_value, with_arima_forecast
from tickloom.operators.joins import Lookup
from tickloom.operators.scans import with_bounded_windows, lag_periods
from tickloom.sources.scratch import materialise

HOLDOUT_POINTS = 5
HOLDOUT_SECONDS = 3600


def _with_prediction(df: DataFrame, horizon: int) -> DataFrame:
    """Add the last value (``last``) and ARIMA forecast (``predicted``) of the ``history`` array.

    A failed fit falls back to the naive forecast, which repeats the last value.
    """
    last_value = F.element_at("history", -1)
    arima_forecast = F.when(F.col("arima_order").isNotNull(), F.col("forecast"))
    return with_arima_forecast(df, "history", horizon).withColumns(
        {
            "last": last_value,
            "predicted": arima_forecast.otherwise(F.array_repeat(last_value, horizon)),
        }
    )


def walk_forward(
    bars_df: DataFrame,
    lookback: int = settings.LOOKBACK,
    horizon: int = settings.HORIZON,
) -> DataFrame:
    """Compute the mean absolute error of naive, drift and ARIMA forecasts per symbol and step.

    Each window of ``lookback + horizon`` consecutive positive one-second closes is one trial.
    """
    aggregations = {"closes": F.collect_list("close")}
    trials_df = aggregate_complete_windows(
        bars_df.filter(F.col("close") > 0), aggregations, lookback + horizon
    ).select(
        "symbol",
        F.slice("closes", 1, lookback).alias("history"),
        F.slice("closes", lookback + 1, horizon).alias("future"),
    )
    step = F.col("at") + 1
    predictions = {
        "naive_mae": F.col("last"),
        "drift_mae": drift_value(F.col("history"), step),
        "arima_mae": F.get("predicted", "at"),
    }
    mae_columns = [
        F.avg(F.abs(value - F.col("actual"))).alias(name)
        for name, value in predictions.items()
    ]
    return (
        _with_prediction(trials_df, horizon)
        .select("*", F.posexplode("future").alias("at", "actual"))
        .groupBy("symbol", step.alias("step"))
        .agg(F.count("*").alias("trials"), *mae_columns)
    )


def holdout_scores(
    histories_df: DataFrame, holdout_size: int = HOLDOUT_POINTS
) -> DataFrame:
    """Score naive and ARIMA forecasts on the last ``holdout_size`` values of each history.

    Models are fitted on the preceding values. Histories that are too short or contain
    non-finite values are skipped.
    """
    values = F.col("past_values")
    split_df = histories_df.filter(
        (F.size(values) >= settings.MIN_HISTORY + holdout_size) & all_finite(values)
    ).select(
        "history_id",
        F.slice(values, 1, F.size(values) - holdout_size).alias("history"),
        F.slice(values, -holdout_size, holdout_size).alias("held_out"),
    )

    def mean_absolute_error(predicted: Column) -> Column:
        errors = F.zip_with(
            predicted, "held_out", lambda prediction, actual: F.abs(prediction - actual)
        )
        return (
            F.aggregate(errors, F.lit(0.0), lambda acc, error: acc + error)
            / holdout_size
        )

    return _with_prediction(split_df, holdout_size).select(
        "history_id",
        "held_out",
        "predicted",
        mean_absolute_error(F.array_repeat("last", holdout_size)).alias("naive_mae"),
        mean_absolute_error(F.col("predicted")).alias("arima_mae"),
    )


def order_report(bars_df: DataFrame, lookback: int = settings.LOOKBACK) -> DataFrame:
    """Report how often each ARIMA order (``p``, ``d``, ``q``) is selected per symbol.

    The order is null for failed fits. ``windows`` and ``share`` are the count and fraction of
    complete windows with that order. Of these, ``neighbours`` counts those with a window one second
    earlier, and ``switches`` counts those whose order differs from that previous window's.
    ``symbol_switch_rate`` is ``switches / neighbours`` across the whole symbol. A higher rate means
    less stable model selection.
    """
    fitted_df = with_arima_forecast(rolling_features(bars_df, lookback), horizon=1)
    # Rebuild the struct so a failed fit becomes a comparable struct of nulls instead of NULL.
    orders_df = fitted_df.select(
        "symbol", "event_ts", F.struct("arima_order.*").alias("order")
    )
    lagged_df = with_bounded_windows(
        orders_df, lambda window: {"before": lag_periods("order", 1, window)}, behind=1
    )
    counts_df = lagged_df.groupBy("symbol", "order.p", "order.d", "order.q").agg(
        F.count("*").alias("windows"),
        F.count("before").alias("neighbours"),
        F.count_if(F.col("before") != F.col("order")).alias("switches"),
    )

    def sum_by_symbol(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("symbol"))

    switch_rate = F.try_divide(sum_by_symbol("switches"), sum_by_symbol("neighbours"))
    return counts_df.withColumns(
        {
            "share": F.col("windows") / sum_by_symbol("windows"),
            "symbol_switch_rate": switch_rate,
        }
    )


def seasonal_holdout(
    bars_df: DataFrame, holdout_seconds: int = HOLDOUT_SECONDS
) -> DataFrame:
    """Evaluate the seasonal model, holding out each symbol's last ``holdout_seconds`` of data.

    ``scored`` counts the positive closes up to ``holdout_seconds`` after the last training close.
    ``model_error`` and ``naive_error`` (the last-value baseline) are median relative errors, which
    are robust to outlier prices. ``coverage`` is the fraction of closes within the model's 95%
    prediction interval.
    """
    closes_df = materialise(bars_df.filter(F.col("close") > 0))
    cutoffs_df = closes_df.groupBy("symbol").agg(
        add_seconds(F.max("event_ts"), -holdout_seconds).alias("cut")
    )
    with_cutoff_df = Lookup(cutoffs_df).join(closes_df, ["symbol"])
    holdout_df = with_cutoff_df.filter("event_ts > cut").selectExpr(
        "symbol", "event_ts as t", "close"
    )
    forecasts_df = seasonal_trend_forecast(
        with_cutoff_df.filter("event_ts <= cut"), horizon=holdout_seconds
    )

    def median_relative_error(prediction_column: str) -> Column:
        return F.median(F.abs(F.col(prediction_column) / F.col("close") - 1))

    within_interval = F.col("close").between(F.col("lower"), F.col("upper"))
    return (
        forecasts_df.join(holdout_df, ["symbol", "t"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("scored"),
            median_relative_error("forecast_value").alias("model_error"),
            median_relative_error("last_close").alias("naive_error"),
            F.avg(within_interval.cast("double")).alias("coverage"),
        )
    )
