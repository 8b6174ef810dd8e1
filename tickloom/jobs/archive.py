"""Tables derived from the tick archive. Each job takes valid ticks and returns stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics import quality, sketches
from tickloom.functions.times import utc_date
from tickloom.operators.bars import CANDLE_SECONDS, ohlcv_bars, roll_up
from tickloom.sources.tables import replace_table


def build_candles(
    ticks: DataFrame, table: str, intervals: Sequence[int] = CANDLE_SECONDS
) -> DataFrame:
    """Write candles at multiple intervals, partitioned by ``bar_seconds``."""
    return replace_table(roll_up(ohlcv_bars(ticks), intervals), table, "bar_seconds")


def build_clean_trades(ticks: DataFrame, table: str) -> DataFrame:
    """Write deduplicated trades, partitioned by the ``trade_date`` of their event time."""
    event_date = utc_date(F.timestamp_millis("event_time"))
    return replace_table(
        quality.deduplicate_trades(ticks).withColumn("trade_date", event_date),
        table,
        "trade_date",
    )


def summarise_trade_sizes(ticks: DataFrame, table: str) -> DataFrame:
    """Write daily trade-size sketches and estimate quantiles across all stored dates."""
    return sketches.size_quantiles(
        replace_table(sketches.daily_size_sketches(ticks), table, "trade_date")
    )


def summarise_distinct_counts(ticks: DataFrame, table: str) -> DataFrame:
    """Write daily cardinality sketches and estimate distinct counts across all stored dates."""
    daily_sketches = replace_table(
        sketches.daily_distinct_sketches(ticks), table, "trade_date"
    )
    return sketches.distinct_counts(daily_sketches)
