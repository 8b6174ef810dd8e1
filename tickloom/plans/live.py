"""Queries that run the streaming analytics jobs on stored input and return their output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.analytics.quality import count_feed_and_late_trades
from tickloom.functions.times import add_seconds
from tickloom.jobs.fit_log import FitLog
from tickloom.operators.results import (
    RESULT_KEY,
    decode_bars,
    decode_forecasts,
    last_revisions,
)
from tickloom.operators.symbols import default_symbols
from tickloom.plans.inputs import DataFolder
from tickloom.schemas import BAR_FIELDS, FORECAST_FIELDS
from tickloom.settings import AnalysisConfig
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.topics import open_topic
from tickloom.streaming import bars, features, monitors, serving
from tickloom.streaming.catch_up import run_backfill
from tickloom.streaming.hub import run_hub
from tickloom.streaming.replay import split_by_offset, split_by_event_time, replay
from tickloom.streaming.runner import StreamConfig, await_all

_BATCH_COUNT = 4


def _read_published_bars(spark: SparkSession, topic: str) -> DataFrame:
    return decode_bars(open_topic(spark, topic).read())


def _replay_bars_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ticks in batches, restarting the bar job for each, and return the published bars."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "live-bars")
    tick_topic = f"{output_dir}/ticks"
    bar_topic = f"{output_dir}/bars"
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    batches = split_by_offset(data.read("tick_records"), _BATCH_COUNT)
    replay(
        batches,
        tick_topic,
        lambda: await_all(bars.start_live_bars(spark, tick_topic, bar_topic, config)),
    )
    return _read_published_bars(spark, bar_topic)


def stream_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision and record key of each bar published by the live job."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "live-bars")
    topic = f"{output_dir}/bars"
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    await_all(bars.start_live_bars(spark, data.path("tick_records"), topic, config))
    latest_bars = last_revisions(_read_published_bars(spark, topic))
    return latest_bars.select(*BAR_FIELDS, F.col("record_key").cast("string"))


def stream_late_tick_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars from ticks replayed in arrival order, dropping late ticks."""
    return last_revisions(_replay_bars_in_arrival_order(spark, data_dir)).select(
        *BAR_FIELDS, "trades"
    )


def stream_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ticks in arrival order and return every published revision of each live bar.

    ``revision`` numbers a bar's records from 1, ``new_trades`` counts the trades added since the
    previous revision, and ``is_last`` flags the latest revision.
    """
    revision_window = Window.partitionBy(*RESULT_KEY).orderBy("record_offset")
    return _replay_bars_in_arrival_order(spark, data_dir).select(
        *BAR_FIELDS,
        "trades",
        F.row_number().over(revision_window).alias("revision"),
        (F.col("trades") - F.lag("trades", default=0).over(revision_window)).alias(
            "new_trades"
        ),
        F.lead("record_offset").over(revision_window).isNull().alias("is_last"),
    )


def stream_final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each finalised bar once to a date-partitioned table and return the bars."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "final-bars")
    table_path = f"{output_dir}/bars"
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    ticks = bars.read_tick_stream(spark, data.path("tick_records"), config)
    await_all(bars.start_final_bars(ticks, table_path, config))
    return bars.read_final_bars(spark, table_path).select(*BAR_FIELDS)


def stream_features_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features in a downstream query that reads the finalised bar table."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "features")
    bars_path = f"{output_dir}/bars"
    features_path = f"{output_dir}/features"
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    ticks = bars.read_archive_stream(spark, data.path("ticks"))
    await_all(bars.start_final_bars(ticks, bars_path, config.part("bars")))
    await_all(
        features.start_features(
            spark, bars_path, features_path, config.part("features")
        )
    )
    return features.open_feature_folder(spark, features_path).read()


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and 30-step forecasts the live job publishes for the tick stream."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "forecasts")
    topic = f"{output_dir}/forecasts"
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    await_all(features.start_forecasts(spark, data.path("tick_records"), topic, config))
    return decode_forecasts(open_topic(spark, topic).read(), features=True).select(
        *FORECAST_FIELDS
    )


def stream_hub_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the bar and forecast outputs per symbol after a mid-stream restart."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "hub")
    tick_topic = f"{output_dir}/ticks"
    bar_topic = f"{output_dir}/bars"
    forecast_topic = f"{output_dir}/forecasts"
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    batches = split_by_event_time(data.read("tick_records"), 2)
    replay(
        batches,
        tick_topic,
        lambda: run_hub(spark, tick_topic, bar_topic, forecast_topic, config),
    )

    bar_totals = (
        last_revisions(_read_published_bars(spark, bar_topic))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            F.sum("vol").alias("vol"),
            F.max("event_ts").alias("last_bar_ts"),
            F.max_by("close", "event_ts").alias("last_close"),
        )
    )
    forecast_totals = (
        last_revisions(decode_forecasts(open_topic(spark, forecast_topic).read()))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("forecasts"), F.max("event_ts").alias("last_forecast_ts")
        )
    )
    totals = bar_totals.join(forecast_totals, "symbol", "left").fillna(0, ["forecasts"])
    return totals.select(
        "symbol",
        "bars",
        "forecasts",
        "vol",
        "last_bar_ts",
        "last_forecast_ts",
        "last_close",
    )


def stream_chosen_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analytics and serving for the first two symbols and return each bar with its forecast."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "chosen-symbols")
    symbols = tuple(default_symbols(data.read("symbol_universe")))
    topics = (f"{output_dir}/bars", f"{output_dir}/forecasts")
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    run_hub(
        spark,
        data.path("tick_records"),
        *topics,
        config,
        AnalysisConfig(symbols=symbols),
    )
    views = serving.DashboardViews(
        spark, f"{output_dir}/views", data.universe(), symbols=symbols
    )
    await_all(
        serving.start_dashboard_views(spark, *topics, views, config.part("views"))
    )

    published_bars = last_revisions(_read_published_bars(spark, topics[0]))
    dashboard_bars = (
        views.bars.read() if views.bars.exists() else published_bars.limit(0)
    )
    forecasts = decode_forecasts(
        open_topic(spark, topics[1]).read(), features=True
    ).select(
        "symbol",
        add_seconds("event_ts", -1).alias("event_ts"),
        "sma_30",
        F.get("forecast", 0).alias("next_forecast"),
    )
    return (
        published_bars.select(*RESULT_KEY, "close", "vol")
        .join(
            dashboard_bars.select(*RESULT_KEY, F.lit(True).alias("in_view")),
            RESULT_KEY,
            "left",
        )
        .join(forecasts, RESULT_KEY, "left")
        .fillna(False, ["in_view"])
    )


def stream_fit_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged status and cause for each streamed history that produced no forecast."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "fit-failures")
    log_path = f"{output_dir}/failed-fits"
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    histories_path = data.path("price_histories")
    await_all(
        features.start_history_forecasts(
            spark, histories_path, f"{output_dir}/forecasts", config, log_path
        )
    )
    return FitLog(spark, log_path).read().drop("history")


def stream_feed_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed in bounded batches and count input, late and retained trades per bar."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "catch-up")
    frames = data.read("trade_frames")
    topic = f"{output_dir}/bars"
    batch_limit = min(max(frames.count() // _BATCH_COUNT, 1), settings.CATCH_UP_FRAMES)
    output_paths = (
        f"{output_dir}/ticks",
        f"{output_dir}/quarantine",
        topic,
        f"{output_dir}/progress",
    )
    run_backfill(
        spark, data.path("trade_frames"), *output_paths, batch_limit=batch_limit
    )

    latest_bars = last_revisions(_read_published_bars(spark, topic))
    retained_counts = latest_bars.select(*RESULT_KEY, F.col("trades").alias("kept"))
    return (
        count_feed_and_late_trades(frames)
        .join(retained_counts, RESULT_KEY, "left")
        .fillna(0, ["kept"])
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each period of trading followed by over 30 seconds of inactivity."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "alerts")
    table_path = f"{output_dir}/alerts"
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    await_all(
        monitors.start_inactivity_alerts(
            spark, data.path("tick_records"), table_path, config
        )
    )
    return spark.read.schema(monitors.INACTIVITY_ALERT_SCHEMA).parquet(table_path)


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of each streamed next-bar forecast against each revision of its bar."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "scores")
    table_path = f"{output_dir}/scores"
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    topics = data.path("forecast_records"), data.path("bar_records")
    await_all(monitors.start_forecast_scoring(spark, *topics, table_path, config))
    return spark.read.schema(monitors.FORECAST_SCORE_SCHEMA).parquet(table_path)
