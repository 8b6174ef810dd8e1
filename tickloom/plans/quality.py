"""Data quality and volume queries for the captured feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import quality, sketches
from tickloom.jobs import archive
from tickloom.operators.frames import normalise_frames
from tickloom.operators.ticks import ticks_from_records
from tickloom.plans.inputs import DataFolder
from tickloom.sources.scratch import create_scratch_folder


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived trades, counting each trade's copies and flagging conflicts."""
    trades = DataFolder(spark, data_dir).trades()
    return archive.build_clean_trades(
        trades, create_scratch_folder(spark, "trades")
    ).drop("trade_date")


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trade IDs that need to be backfilled."""
    return quality.trade_id_gaps(DataFolder(spark, data_dir).read("ticks"))


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each symbol's bars and the number of windows usable for forecasting."""
    return quality.window_coverage(DataFolder(spark, data_dir).closes())


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks and bars each symbol could lose under five watermark delays."""
    records = DataFolder(spark, data_dir).read("tick_records")
    return quality.lateness_tradeoff(ticks_from_records(records))


def bar_revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revision frequency and time to final revision for each symbol's published bars."""
    return quality.bar_revision_stats(DataFolder(spark, data_dir).published_bars())


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and invalid frames, latency and the longest stall per subscription and day."""
    frames = DataFolder(spark, data_dir).read("trade_frames")
    return quality.feed_health(normalise_frames(frames))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's median and tail latency from exchange to receiver."""
    return sketches.latency_quantiles(DataFolder(spark, data_dir).read("ticks"))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade, bar and symbol counts, per day and overall."""
    trades = DataFolder(spark, data_dir).trades()
    return archive.summarise_distinct_counts(
        trades, create_scratch_folder(spark, "distinct-counts")
    )
