"""Compute features and forecasts from a stream of final bars.

A sliding ``window()`` would copy every bar into thirty state entries, mostly for windows that
never complete. Final bars are emitted in event-time order, so much less state is needed: each
micro-batch is unioned with the previous 29 periods of bars and passed to the batch operator.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas, settings
from tickloom.functions.times import bar_index
from tickloom.jobs.fit_log import FitLog
from tickloom.operators.bars import closing_bars
from tickloom.operators.features import rolling_features
from tickloom.operators.forecasting import forecast_windows, with_arima_forecast
from tickloom.operators.results import encode_results
from tickloom.operators.symbols import select_symbols
from tickloom.settings import AnalysisConfig
from tickloom.sources.deliveries import BatchFolder
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.sources.topics import read_folder_stream, open_topic
from tickloom.streaming import runner
from tickloom.streaming.bars import (
    filter_analysis_symbols,
    read_final_bar_stream,
    read_tick_stream,
)
from tickloom.streaming.runner import StreamConfig


def _start_window_batches(
    final_bars: DataFrame,
    run: StreamConfig,
    analysis: AnalysisConfig,
    batch_handler: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call ``batch_handler`` with each batch of new bars plus their lookback history.

    The history is one period shorter than a window, so each window is complete in exactly one
    call. It is stored in a small state table under the checkpoint directory; bars of closed
    windows are evicted once a batch retry can no longer need them.
    """
    state_table = Table(final_bars.sparkSession, f"{run.progress}/open-windows")
    bar_idx = bar_index(analysis.bar_seconds)
    history_periods = analysis.lookback - 1

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df.withColumn("batch", F.lit(batch_label))) as bars:
            min_idx, max_idx = bars.agg(F.min(bar_idx), F.max(bar_idx)).first()
            if min_idx is None:
                return
            if state_table.exists():
                order_check = F.assert_true(
                    bar_idx < min_idx, "final bars must arrive in time order"
                )
                in_lookback = F.when(
                    F.col("batch") < batch_label,
                    order_check.isNull() & (bar_idx >= min_idx - history_periods),
                )
                bars = bars.unionByName(state_table.read().filter(in_lookback))
            batch_handler(bars.drop("batch"), batch_label)
            state_table.replace(
                bars.filter((bar_idx < min_idx) | (bar_idx > max_idx - history_periods))
            )

    return runner.start_foreach_batch(
        final_bars.select("symbol", "event_ts", "close"), run, process_batch
    )


def open_feature_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Open the output folder of ``start_features``."""
    return BatchFolder(spark, path, schemas.FEATURES)


def start_features(
    spark: SparkSession,
    bars_path: str,
    features_path: str,
    run: StreamConfig,
    analysis: AnalysisConfig = AnalysisConfig(),
) -> StreamingQuery:
    """Stream the final bars table and write each window's features once, when it is complete."""
    folder = open_feature_folder(spark, features_path)
    folder.create()

    def write_features(bars: DataFrame, batch_label: str) -> None:
        folder.append(
            rolling_features(bars, analysis.lookback, analysis.bar_seconds), batch_label
        )

    bars = select_symbols(read_final_bar_stream(spark, bars_path), analysis.symbols)
    return _start_window_batches(bars, run, analysis, write_features)


def start_forecasts(
    spark: SparkSession,
    tick_topic: str,
    forecast_topic: str,
    run: StreamConfig,
    analysis: AnalysisConfig = AnalysisConfig(),
    fit_log_path: str | None = None,
) -> StreamingQuery:
    """Publish features and a forecast for each complete window, as soon as its last bar is final.

    Waiting for final bars adds the watermark delay, but ensures a revision is never counted as an
    extra bar. Failed fits are logged to ``fit_log_path``, by default in the checkpoint directory.
    """
    topic = open_topic(spark, forecast_topic)
    fit_log = _open_fit_log(spark, fit_log_path, run)
    topic.create()

    def publish_forecasts(bars: DataFrame, batch_label: str) -> None:
        with cached(forecast_windows(bars, analysis)) as forecasts:
            topic.publish(
                encode_results(forecasts.select(*schemas.PUBLISHED_FORECAST_FIELDS)),
                batch_label,
            )
            fit_log.record(forecasts, batch_label)

    ticks = filter_analysis_symbols(read_tick_stream(spark, tick_topic, run), analysis)
    return _start_window_batches(
        closing_bars(ticks, analysis.bar_seconds), run, analysis, publish_forecasts
    )


def start_history_forecasts(
    spark: SparkSession,
    histories_path: str,
    forecast_topic: str,
    run: StreamConfig,
    fit_log_path: str | None = None,
    horizon: int = settings.HORIZON,
) -> StreamingQuery:
    """Stream a folder of price histories and publish a forecast for each, without input cleaning."""
    topic = open_topic(spark, forecast_topic)
    fit_log = _open_fit_log(spark, fit_log_path, run)
    topic.create()

    def publish_forecasts(batch_df: DataFrame, batch_label: str) -> None:
        with cached(
            with_arima_forecast(batch_df, "past_values", horizon, clean=False)
        ) as forecasts:
            output_df = forecasts.select(
                "history_id", "symbol", "event_ts", "forecast", "forecast_status"
            )
            topic.publish(encode_results(output_df), batch_label)
            fit_log.record(forecasts, batch_label, "past_values")

    folder = BatchFolder(spark, histories_path, schemas.PRICE_HISTORY)
    histories = read_folder_stream(folder, "history_id", run.subscription, run.progress)
    return runner.start_foreach_batch(histories, run, publish_forecasts)


def _open_fit_log(spark: SparkSession, path: str | None, run: StreamConfig) -> FitLog:
    return FitLog(spark, path or f"{run.progress}/failed-fits")
