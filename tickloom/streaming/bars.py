"""Aggregate the tick stream into live bars (every revision) or final bars (exactly once)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.times import trade_date
from tickloom.operators.bars import ohlcv_bars
from tickloom.operators.results import encode_results
from tickloom.operators.symbols import select_ticks
from tickloom.operators.ticks import ticks_from_records, valid_ticks
from tickloom.settings import AnalysisConfig
from tickloom.sources.deliveries import BatchFolder
from tickloom.streaming import runner
from tickloom.streaming.runner import StreamConfig

FINAL_BAR_SCHEMA = f"{schemas.BAR}, trades bigint, trade_date date"


def read_tick_stream(
    spark: SparkSession, tick_topic: str, run: StreamConfig
) -> DataFrame:
    """Stream the valid ticks from a topic."""
    return ticks_from_records(runner.read_topic_stream(spark, tick_topic, run))


def read_archive_stream(spark: SparkSession, archive_path: str) -> DataFrame:
    """Stream the valid ticks from a Parquet archive as files are added."""
    return valid_ticks(BatchFolder(spark, archive_path, schemas.TICK).read_stream())


def with_event_watermark(ticks: DataFrame, lateness_seconds: int) -> DataFrame:
    """Add ``event_ts`` with a watermark based on the latest tick across all symbols."""
    timestamped_df = ticks.withColumn("event_ts", F.timestamp_millis("event_time"))
    return timestamped_df.withWatermark("event_ts", f"{lateness_seconds} seconds")


def filter_analysis_symbols(ticks: DataFrame, analysis: AnalysisConfig) -> DataFrame:
    """Filter to the configured symbols, then add the watermark so that only they advance it."""
    return with_event_watermark(
        select_ticks(ticks, analysis.symbols), analysis.lateness_seconds
    )


def start_live_bars(
    spark: SparkSession,
    tick_topic: str,
    bar_topic: str,
    run: StreamConfig,
    analysis: AnalysisConfig = AnalysisConfig(),
) -> StreamingQuery:
    """Publish a bar whenever a micro-batch updates it.

    When the watermark passes a bar's end, its state is evicted and late ticks for it are dropped.
    """
    ticks = filter_analysis_symbols(read_tick_stream(spark, tick_topic, run), analysis)
    records = encode_results(ohlcv_bars(ticks, analysis.bar_seconds))
    return runner.start_publishing(records, bar_topic, run, mode="update")


def start_final_bars(
    ticks: DataFrame,
    table_path: str,
    run: StreamConfig,
    analysis: AnalysisConfig = AnalysisConfig(),
) -> StreamingQuery:
    """Aggregate ticks into bars and append each finalised bar to a date-partitioned table."""
    bars = ohlcv_bars(filter_analysis_symbols(ticks, analysis), analysis.bar_seconds)
    output_df = bars.withColumn(
        "trade_date", trade_date(bar_seconds=analysis.bar_seconds)
    )
    return runner.start_appending(output_df, table_path, run, "trade_date")


def read_final_bars(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by ``start_final_bars``."""
    return spark.read.schema(FINAL_BAR_SCHEMA).parquet(table_path)


def read_final_bar_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by ``start_final_bars`` as a time-ordered stream."""
    return spark.readStream.schema(FINAL_BAR_SCHEMA).parquet(table_path)
