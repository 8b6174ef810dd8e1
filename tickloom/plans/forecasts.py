"""Queries that generate forecasts and backtest the forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics import backtests
from tickloom.jobs.backfill import backfill
from tickloom.jobs.feed_replay import replay_feed
from tickloom.jobs.repair import RepairableForecasts
from tickloom.models import seasonal
from tickloom.operators import forecasting
from tickloom.operators.bars import closing_bars
from tickloom.operators.ticks import valid_ticks
from tickloom.plans.inputs import DataFolder
from tickloom.schemas import FORECAST_FIELDS
from tickloom.sources.scratch import create_scratch_folder


def backfill_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill features and a 30-step ARIMA forecast per complete window and return the table."""
    inputs = DataFolder(spark, data_dir)
    out_dir = create_scratch_folder(spark, "backfill")
    forecasts = backfill(
        spark, inputs.path("ticks"), f"{out_dir}/bars", f"{out_dir}/forecasts"
    )
    return forecasts.select(*FORECAST_FIELDS)


def repair_stale_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late ticks and return the stored forecasts that were added or refitted."""
    trades = DataFolder(spark, data_dir).trades()
    out_dir = create_scratch_folder(spark, "repair")
    forecast_store = RepairableForecasts(
        spark, f"{out_dir}/bars", f"{out_dir}/forecasts"
    )
    forecast_store.store_on_time(trades)
    return forecast_store.repair(trades).select(
        "symbol", "event_ts", "action", "past_30", "sma_30", "vol_30", "forecast"
    )


def newest_window_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from each symbol's latest complete window, to populate a new dashboard."""
    return forecasting.forecast_latest_windows(DataFolder(spark, data_dir).closes())


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed end to end and return each listed symbol's latest close and next forecast."""
    inputs = DataFolder(spark, data_dir)
    out_dir = create_scratch_folder(spark, "feed-replay")
    return replay_feed(spark, inputs.path("trade_frames"), inputs.universe(), out_dir)


def forecast_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-step ARIMA forecast for each stored history, or NaNs if it cannot be fitted."""
    histories = DataFolder(spark, data_dir).read("price_histories")
    forecasts = forecasting.with_arima_forecast(histories, "past_values", clean=False)
    point_count = F.array_size("past_values").alias("points")
    return forecasts.select("history_id", point_count, "input_status", "forecast")


def drift_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-step drift baseline that extrapolates each stored history's average change."""
    histories = DataFolder(spark, data_dir).read("price_histories")
    forecast = forecasting.drift_forecast(F.col("past_values")).alias("forecast")
    return histories.select("history_id", "symbol", "event_ts", forecast)


def seasonal_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next 30 seconds from the trend and seasonality of its full history."""
    return seasonal.seasonal_trend_forecast(DataFolder(spark, data_dir).closes())


def seasonal_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal and naive forecast errors on the last hour of the 24/7 tick archive."""
    trades = valid_ticks(DataFolder(spark, data_dir).read("seasonal_ticks"))
    return backtests.seasonal_holdout(closing_bars(trades))


def arima_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ARIMA, drift and naive errors per symbol and step over all archived windows."""
    return backtests.walk_forward(DataFolder(spark, data_dir).closes())


def arima_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ARIMA and naive forecast errors on the last five points of each stored history."""
    return backtests.holdout_scores(DataFolder(spark, data_dir).read("price_histories"))


def arima_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report selected ARIMA orders per symbol and how often they differ in adjacent windows."""
    return backtests.order_report(DataFolder(spark, data_dir).closes())
