"""Incrementally update a forecast table to reflect late-arriving ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.backfill import to_forecast_rows
from tickloom.jobs.upserts import CorrectableBars
from tickloom.operators.features import recompute_changed_features, filter_near_changes
from tickloom.operators.forecasting import forecast_features, forecast_windows
from tickloom.operators.joins import bitmap_filter
from tickloom.operators.results import RESULT_KEY
from tickloom.operators.symbols import select_ticks
from tickloom.settings import AnalysisConfig
from tickloom.sources.scratch import cached, materialise
from tickloom.sources.tables import Table


class RepairableForecasts:
    """One-second ``bars`` and a forecast ``table`` in backfill format, both partitioned by date."""

    def __init__(
        self,
        spark: SparkSession,
        bar_table: str,
        forecast_table: str,
        analysis: AnalysisConfig = AnalysisConfig(),
    ):
        if analysis.bar_seconds != 1:
            raise ValueError("only one-second bars can be corrected")
        self.bars = CorrectableBars(spark, bar_table, analysis.lateness_seconds)
        self.table = Table(spark, forecast_table, "trade_date")
        self._analysis = analysis

    def store_on_time(self, ticks: DataFrame) -> None:
        """Write bars and forecasts from on-time ``ticks``, matching a streaming job's output."""
        self.bars.store_on_time(select_ticks(ticks, self._analysis.symbols))
        self.table.replace(
            to_forecast_rows(
                forecast_windows(self.bars.table.read(), self._analysis), 1
            )
        )

    def repair(self, ticks: DataFrame) -> DataFrame:
        """Merge late ``ticks`` into the bars and refit windows whose stored closes are stale.

        Returns the stored rows of all windows that late ticks completed (``action`` is ``insert``)
        or changed (``update``). Reruns and late ticks that leave a bar's close unchanged do not
        trigger a refit.
        """
        self.bars.merge_late(select_ticks(ticks, self._analysis.symbols))
        windows = materialise(self._windows_with_late_ticks())
        stale = windows.join(
            self._stored(windows), [*RESULT_KEY, "past_30"], "left_anti"
        )
        with cached(
            to_forecast_rows(forecast_features(stale, self._analysis), 1)
        ) as refitted:
            self.table.upsert(refitted, RESULT_KEY)
        actions = windows.select(*RESULT_KEY, "action").dropna()
        return self._stored(actions).join(actions, RESULT_KEY)

    def _windows_with_late_ticks(self) -> DataFrame:
        has_late_ticks = F.col("late.trades") > 0
        window_args = (self._analysis.lookback, 1)
        windows = recompute_changed_features(
            filter_near_changes(self.bars.table.read(), has_late_ticks, *window_args),
            has_late_ticks,
            *window_args,
            completed=F.bool_or(F.col("on_time.trades").isNull()),
            moved=F.bool_or(F.col("on_time.last.price") != F.col("close")),
        )
        action = F.when(F.col("completed"), "insert").when(F.col("moved"), "update")
        return windows.withColumn("action", action)

    def _stored(self, windows: DataFrame) -> DataFrame:
        return bitmap_filter(self.table.read(), windows.select(*RESULT_KEY))
