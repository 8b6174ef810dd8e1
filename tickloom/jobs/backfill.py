"""Batch backfill of date-partitioned bar and forecast tables from the tick archive."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    period_end,
    trade_date,
)
from tickloom.jobs.fit_log import FitLog
from tickloom.operators.bars import ohlcv_bars
from tickloom.operators.forecasting import forecast_windows
from tickloom.operators.symbols import select_ticks, is_selected, select_symbols
from tickloom.operators.ticks import valid_ticks
from tickloom.settings import AnalysisConfig
from tickloom.sources.tables import Table

_EPOCH = date(1970, 1, 1)


def backfill(
    spark: SparkSession,
    archive_path: str,
    bar_table: str,
    forecast_table: str,
    analysis: AnalysisConfig = AnalysisConfig(),
    first_date: date | None = None,
    last_date: date | None = None,
    fit_log: str | None = None,
) -> DataFrame:
    """Rebuild bars and forecasts, optionally within a date range, and return all forecasts.

    Both tables are partitioned by ``trade_date``, the UTC start date of a bar or of a window's last
    bar. Only partitions with input ticks are overwritten, so specify a range if the archive holds
    only partial data for some dates. If both bounds are given, partitions in the range that have no
    ticks are cleared. Windows that span midnight read their earlier bars from the bar table; after
    changing a date's last bars, rebuild the next date too.

    With a symbol filter, only the selected symbols' rows are replaced. Failed fits are written to
    ``fit_log``, which defaults to ``_logs/failed-fits`` under the forecast table.
    """
    ticks = valid_ticks(spark.read.schema(schemas.TICK).parquet(archive_path))
    ticks = select_ticks(ticks, analysis.symbols)
    if first_date:
        ticks = ticks.filter(F.col("event_time") >= _first_bar_ms(first_date, analysis))
    if last_date:
        next_date = last_date + timedelta(days=1)
        ticks = ticks.filter(F.col("event_time") < _first_bar_ms(next_date, analysis))

    bar_seconds = analysis.bar_seconds
    bars = Table(spark, bar_table, "trade_date")
    dated_bars = ohlcv_bars(ticks, bar_seconds).withColumn(
        "trade_date", trade_date(bar_seconds=bar_seconds)
    )
    target_dates = (
        _dates_between(first_date, last_date) if first_date and last_date else []
    )
    if analysis.symbols is not None:
        tick_dates = ticks.select(
            trade_date(period_end(F.col("event_time"), bar_seconds), bar_seconds)
        ).distinct()
        target_dates += [day for [day] in tick_dates.collect()]
    rebuilt_dates = _overwrite_partitions(bars, dated_bars, target_dates, analysis)

    forecasts = Table(spark, forecast_table, "trade_date")
    input_bars = select_symbols(
        _read_lookback_bars(bars.read(), rebuilt_dates, analysis), analysis.symbols
    )
    is_rebuilt = F.col("trade_date").isin(rebuilt_dates) & is_selected(
        "symbol", analysis.symbols
    )
    new_forecasts = to_forecast_rows(
        forecast_windows(input_bars, analysis), bar_seconds
    ).filter(is_rebuilt)
    _overwrite_partitions(
        forecasts, new_forecasts, rebuilt_dates + target_dates, analysis
    )
    failure_log = FitLog(spark, fit_log or f"{forecast_table}/_logs/failed-fits")
    failure_log.record_unless_known(forecasts.read().filter(is_rebuilt))
    return forecasts.read()


def to_forecast_rows(forecasts: DataFrame, bar_seconds: int) -> DataFrame:
    """Project window forecasts onto the forecast table schema."""
    last_bar_date = trade_date(add_seconds("event_ts", -bar_seconds), bar_seconds)
    return forecasts.select(
        *schemas.PUBLISHED_FORECAST_FIELDS, "message", last_bar_date.alias("trade_date")
    )


def _overwrite_partitions(
    table: Table, df: DataFrame, dates: list[date], analysis: AnalysisConfig
) -> list[date]:
    """Overwrite the partitions in ``dates`` or ``df``, preserving rows of unselected symbols."""
    unselected_rows = None
    if analysis.symbols is not None and table.exists():
        existing_rows = table.read().filter(F.col("trade_date").isin(dates))
        unselected_rows = existing_rows.filter(~is_selected("symbol", analysis.symbols))
    return [
        date.fromisoformat(day)
        for day in table.replace(df, also_clear=dates, keep=unselected_rows)
    ]


def _dates_between(first: date, last: date) -> list[date]:
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def _first_bar_ms(day: date, analysis: AnalysisConfig) -> int:
    """Return the start of the first bar of ``day``, in epoch milliseconds."""
    midnight = (day - _EPOCH).days * SECONDS_PER_DAY
    return (midnight + -midnight % analysis.bar_seconds) * 1000


def _read_lookback_bars(
    bars: DataFrame, dates: list[date], analysis: AnalysisConfig
) -> DataFrame:
    """Return the stored bars that can fall within a lookback window ending on ``dates``."""
    bar_seconds = analysis.bar_seconds
    lookback_seconds = (analysis.lookback - 1) * bar_seconds
    day_offsets = range(math.ceil(lookback_seconds / SECONDS_PER_DAY) + 1)
    scan_dates = sorted(
        {day - timedelta(days=offset) for day in dates for offset in day_offsets}
    )
    bar_date = F.col("trade_date")
    affects_later_date = (
        trade_date(add_seconds("event_ts", lookback_seconds), bar_seconds) > bar_date
    )
    return bars.filter(
        bar_date.isin(scan_dates) & (bar_date.isin(dates) | affects_later_date)
    )
