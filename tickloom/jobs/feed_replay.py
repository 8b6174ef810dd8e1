"""Replay a captured feed through all three stages: ingest, analytics and serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators import results
from tickloom.operators.bars import (
    merge_partial_bars,
    partial_aggregates,
    aggregate_per_bar,
)
from tickloom.operators.features import recompute_changed_features, filter_near_changes
from tickloom.operators.forecasting import forecast_features
from tickloom.operators.symbols import Universe, select_symbols
from tickloom.operators.ticks import ticks_from_records
from tickloom.settings import AnalysisConfig
from tickloom.sources.deliveries import BatchFolder
from tickloom.sources.files import Location
from tickloom.sources.scratch import cached
from tickloom.sources.tables import replace_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.runner import StreamConfig, await_all


def replay_feed(
    spark: SparkSession,
    frames_dir: str,
    universe: Universe,
    output_dir: str,
    analysis: AnalysisConfig = AnalysisConfig(),
) -> DataFrame:
    """Replay the feed and return each listed symbol's latest close and next forecast.

    The stages share only the ``ticks``, ``bars`` and ``forecasts`` topics under ``output_dir``.
    Invalid frames are written to ``quarantine`` and results for unlisted symbols to ``unlisted``.
    Reruns are incremental: they publish only the bars and windows affected by newly added frames,
    if any.
    """
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    await_all(
        start_ingest(
            spark, frames_dir, f"{output_dir}/ticks", f"{output_dir}/quarantine", config
        )
    )

    tick_topic, bar_topic, forecast_topic = (
        FolderTopic(spark, f"{output_dir}/{name}")
        for name in ("ticks", "bars", "forecasts")
    )
    _publish_batch_analytics(
        tick_topic,
        bar_topic,
        forecast_topic,
        Location(spark, output_dir) / "analysis",
        analysis,
    )

    summary = replace_table(
        _summarise(bar_topic.read(), forecast_topic.read()), f"{output_dir}/summary"
    )
    unlisted = universe.mark_listed(summary).filter(~F.col("listed")).drop("listed")
    replace_table(unlisted, f"{output_dir}/unlisted")
    listed = select_symbols(universe.symbols, analysis.symbols)
    return listed.join(summary, "symbol", "left").fillna(0, ["bars"])


def _publish_batch_analytics(
    tick_topic: FolderTopic,
    bar_topic: FolderTopic,
    forecast_topic: FolderTopic,
    state_dir: Location,
    analysis: AnalysisConfig,
) -> None:
    """Publish bars and forecasts in batch. The feed has ended, so no bar waits for a watermark."""
    end_offset = tick_topic.next_offset()
    commit_dir = state_dir / "published-before"
    committed_offset = max(map(int, commit_dir.names("*")), default=None)
    if committed_offset == end_offset:
        return
    label = f"ticks-before.{end_offset}"
    window_args = (analysis.lookback, analysis.bar_seconds)
    is_new = (
        F.lit(True) if committed_offset is None else F.col("before") > committed_offset
    )
    partial_bars = filter_near_changes(
        _build_partial_bars(tick_topic, end_offset, state_dir / "parts", analysis),
        is_new,
        *window_args,
    )
    with cached(
        merge_partial_bars(partial_bars, F.max("before").alias("before"))
    ) as bars:
        bar_topic.publish(
            results.encode_results(bars.filter(is_new).drop("before")), label
        )
        forecasts = forecast_features(
            recompute_changed_features(bars, is_new, *window_args), analysis
        )
        output_df = forecasts.select(*schemas.PUBLISHED_FORECAST_FIELDS)
        forecast_topic.publish(results.encode_results(output_df), label)
    (commit_dir / str(end_offset)).ensure_folder()


def _build_partial_bars(
    tick_topic: FolderTopic,
    end_offset: int,
    location: Location,
    analysis: AnalysisConfig,
) -> DataFrame:
    """Append partial bar aggregates for new ticks and return the aggregates from all runs.

    The ``before`` column stores each run's exclusive end offset, so no tick is processed twice.
    """

    def to_partial_bars(records: DataFrame) -> DataFrame:
        trades = select_symbols(ticks_from_records(records), analysis.symbols)
        normalised = trades.withColumn("symbol", F.upper("symbol"))
        partial_bars = aggregate_per_bar(
            normalised, analysis.bar_seconds, *partial_aggregates()
        )
        return partial_bars.withColumn("before", F.lit(end_offset).cast("bigint"))

    records = tick_topic.read()
    folder = BatchFolder(
        location.spark, location.path, to_partial_bars(records).schema.toDDL()
    )
    folder.create()
    if latest_row := folder.read_newest().first():
        records = records.filter(F.col("record_offset") >= latest_row.before)
    folder.append(to_partial_bars(records), f"ticks-before.{end_offset}")
    return folder.read()


def _summarise(bar_records: DataFrame, forecast_records: DataFrame) -> DataFrame:
    bar_summary = (
        results.last_revisions(results.valid_bars(bar_records))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            F.max("event_ts").alias("last_bar_ts"),
            F.max_by("close", "event_ts").alias("last_close"),
        )
    )
    forecast_struct = F.struct(
        F.col("event_ts").alias("forecast_ts"),
        "record_offset",
        "sma_30",
        F.get("forecast", 0).alias("next_forecast"),
    )
    latest_forecasts = (
        results.valid_forecasts(forecast_records, features=True)
        .groupBy("symbol")
        .agg(F.max(forecast_struct).alias("newest"))
        .select("symbol", "newest.*")
        .drop("record_offset")
    )
    return bar_summary.join(latest_forecasts, "symbol", "left")
