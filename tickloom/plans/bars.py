"""Batch queries that build bars and features and update bar tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import archive, upserts
from tickloom.operators import bars, features
from tickloom.plans.inputs import DataFolder
from tickloom.sources.scratch import create_scratch_folder


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived trades into one-second OHLCV bars."""
    return bars.ohlcv_bars(DataFolder(spark, data_dir).trades())


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, five-minute, hourly and daily candles in a table partitioned by bar size."""
    trades = DataFolder(spark, data_dir).trades()
    return archive.build_candles(trades, create_scratch_folder(spark, "candles"))


def trade_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 100-trade bars, which give both liquid and illiquid symbols a series without gaps."""
    return bars.trade_count_bars(DataFolder(spark, data_dir).trades())


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close history, mean and standard deviation of each complete 30-second window."""
    return features.rolling_features(DataFolder(spark, data_dir).closes())


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features after forward-filling closes across gaps of up to five seconds."""
    return features.gap_filled_features(DataFolder(spark, data_dir).closes())


def upsert_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the bar topic into the current bars table and return the table."""
    inputs = DataFolder(spark, data_dir)
    out_dir = create_scratch_folder(spark, "current-bars")
    current_bars = upserts.CurrentBars(
        spark, f"{out_dir}/bars", f"{out_dir}/quarantine"
    )
    for batch in upserts.split_by_offset_range(inputs.read("bar_records"), 2):
        current_bars.upsert(batch)
    return current_bars.table.read()


def merge_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ticks that arrived over five seconds late and return the stored bars that changed."""
    trades = DataFolder(spark, data_dir).trades()
    bar_store = upserts.CorrectableBars(
        spark, create_scratch_folder(spark, "corrected-bars")
    )
    bar_store.store_on_time(trades)
    bar_store.merge_late(trades)
    return bar_store.corrections()
