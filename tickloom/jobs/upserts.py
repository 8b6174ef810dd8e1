"""Tables maintained by incremental upserts.

Every merge keeps a maximum per key, so upserts are idempotent and independent of batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas, settings
from tickloom.functions.times import trade_date, utc_date
from tickloom.operators import results, views
from tickloom.operators.bars import partial_aggregates, aggregate_per_bar
from tickloom.operators.symbols import Universe
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table


def split_by_offset_range(records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split records into ``num_batches`` equal offset ranges, each a pushed-down filter."""
    offset = F.col("record_offset")
    first, last = records.agg(F.min(offset), F.max(offset)).first()
    if first is None:
        return [records]
    bounds = [
        first + (last - first + 1) * i // num_batches for i in range(num_batches + 1)
    ]
    return [
        records.filter(offset.between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
    ]


class CurrentBars:
    """The latest revision of each published bar, partitioned by ``bar_date``."""

    def __init__(self, spark: SparkSession, table: str, quarantine: str):
        self.table = Table(spark, table, "bar_date")
        self.quarantine = Table(spark, quarantine, "arrival_date")

    def upsert(self, records: DataFrame) -> None:
        """Upsert bar records into the affected date partitions and quarantine unusable ones."""
        is_unusable = ~F.col("usable")
        with cached(
            results.keep_raw_if_rejected(results.validate_bars(records), is_unusable)
        ) as validated:
            rejected = validated.filter(is_unusable).select(
                *records.columns, utc_date("broker_ts").alias("arrival_date")
            )
            self.quarantine.merge(rejected, DataFrame.distinct, ["record_offset"])
            bars = results.filter_valid(validated).select(
                *schemas.BAR_FIELDS,
                "record_offset",
                utc_date("event_ts").alias("bar_date"),
            )
            self.table.merge(bars, results.last_revisions, results.RESULT_KEY)


class LatestForecasts:
    """The latest forecast for each listed symbol."""

    def __init__(self, spark: SparkSession, table: str, universe: Universe):
        self.table = Table(spark, table)
        self._universe = universe

    def upsert(self, records: DataFrame) -> None:
        """Upsert forecasts, keeping the latest per symbol and breaking ties by highest offset."""
        listed = self._universe.keep_listed(results.valid_forecasts(records))
        updates = listed.select(*results.RESULT_KEY, "record_offset", "forecast")
        self.table.merge(updates, views.latest)


class CorrectableBars:
    """One-second bars, partitioned by ``trade_date``, that accept late-arriving ticks.

    Alongside its prices, each bar stores mergeable partial aggregates of its ``on_time`` and
    ``late`` ticks. A correction therefore needs only the late ticks. It replaces the late
    aggregate instead of adding to it, so ticks are never double-counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        lateness_seconds: int = settings.LATENESS_SECONDS,
    ):
        self.table = Table(spark, table, "trade_date")
        is_late = F.col("ingest_time") > F.col("event_time") + lateness_seconds * 1000
        self._is_late = is_late.eqNullSafe(True)

    def store_on_time(self, ticks: DataFrame) -> None:
        """Overwrite the date partitions of ``ticks`` with the bars a live job would have built."""
        self.table.replace(
            _with_merged_prices(
                _build_partial_bars(ticks.filter(~self._is_late), "on_time")
            )
        )

    def merge_late(self, ticks: DataFrame) -> None:
        """Merge late ticks into bars. ``ticks`` must include all late ticks of each such bar."""

        def merge_partials(bars: DataFrame) -> DataFrame:
            partials = F.max("on_time").alias("on_time"), F.max("late").alias("late")
            return _with_merged_prices(
                bars.groupBy("event_ts", "symbol", "trade_date").agg(*partials)
            )

        with cached(
            _build_partial_bars(ticks.filter(self._is_late), "late")
        ) as corrections:
            self.table.merge(corrections, merge_partials, results.RESULT_KEY)

    def corrections(self) -> DataFrame:
        """Return the bars updated or inserted by late ticks, with their pre-correction close."""
        return (
            self.table.read()
            .filter(F.col("late.trades") > 0)
            .select(
                *schemas.BAR_FIELDS,
                F.col("late.trades").alias("late_ticks"),
                F.when(F.col("on_time").isNull(), "insert")
                .otherwise("update")
                .alias("action"),
                F.col("on_time.last.price").alias("old_close"),
            )
        )


def _build_partial_bars(ticks: DataFrame, target_col: str) -> DataFrame:
    """Build bars with only the ``target_col`` partial set. Partials compare by trade count."""
    partials = [
        F.when(F.lit(name == target_col), F.col("part")).alias(name)
        for name in ("on_time", "late")
    ]
    bars = aggregate_per_bar(ticks, 1, F.struct(*partial_aggregates()).alias("part"))
    return bars.select(
        "symbol", "event_ts", *partials, trade_date().alias("trade_date")
    )


def _with_merged_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {
            "open": F.least("on_time.first", "late.first").price,
            "high": F.greatest("on_time.high", "late.high"),
            "low": F.least("on_time.low", "late.low"),
            "close": F.greatest("on_time.last", "late.last").price,
            "vol": F.zeroifnull("on_time.vol") + F.zeroifnull("late.vol"),
            "trades": F.zeroifnull("on_time.trades") + F.zeroifnull("late.trades"),
        }
    )
