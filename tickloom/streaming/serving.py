"""Streams that consume the result topics to serve a dashboard."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas, settings
from tickloom.operators import results, views
from tickloom.operators.symbols import Universe, select_symbols
from tickloom.sources.deliveries import BatchFolder
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming import runner
from tickloom.streaming.runner import StreamConfig

TAILED_BAR_SCHEMA = (
    "record_offset bigint, symbol string, t timestamp, open double, high double, low double, "
    "close double"
)
_EMPTY_RESULTS_SCHEMA = (
    "symbol string, event_ts timestamp, close double, forecast array<double>"
)


class DashboardViews:
    """Materialised views: recent ``bars`` and ``forecasts``, ``headlines`` and ``rejected`` records.

    New records are merged with existing rows, keeping the latest results and the highest offset
    per key, so refreshes are idempotent and independent of batch boundaries. If ``symbols`` is
    set, only those are served; records for other symbols are neither stored nor rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        universe: Universe,
        bars_kept: int = settings.MAX_RECENT_BARS,
        forecasts_kept: int = settings.MAX_RECENT_FORECASTS,
        symbols: Sequence[str] | None = None,
    ):
        self.bars = Table(spark, f"{base_path}/bars")
        self.forecasts = Table(spark, f"{base_path}/forecasts")
        self.headlines = Table(spark, f"{base_path}/headlines")
        self.rejected = BatchFolder(
            spark, f"{base_path}/rejected", schemas.ROUTED_RECORD
        )
        if symbols is not None:
            universe = Universe(select_symbols(universe.symbols, symbols))
        self._universe = universe
        self._symbols = symbols
        self._bars_kept = bars_kept
        self._forecasts_kept = forecasts_kept

    def read_headlines(self) -> DataFrame:
        """Read the headlines. Before the first refresh, every symbol is shown as waiting for data."""
        if self.headlines.exists():
            return self.headlines.read()
        empty_df = self._universe.symbols.sparkSession.createDataFrame(
            [], _EMPTY_RESULTS_SCHEMA
        )
        return views.headlines(self._universe, empty_df, empty_df)

    def refresh(self, records: DataFrame, batch_label: str) -> None:
        """Merge a batch from both topics into the views (see ``results.union_result_topics``)."""
        bars = results.validate_bars(records.filter("topic = 'bars'"))
        forecasts = results.validate_forecasts(records.filter("topic = 'forecasts'"))
        combined_df = bars.unionByName(forecasts, allowMissingColumns=True)
        flagged_df = self._universe.mark_listed(
            select_symbols(combined_df, self._symbols)
        )
        routing_status = results.routing_status()
        status = F.when(
            (routing_status == "kept") & ~F.col("usable"), "unusable"
        ).otherwise(routing_status)

        is_accepted = F.col("status") == "kept"
        with cached(
            results.keep_raw_if_rejected(
                flagged_df.withColumn("status", status), ~is_accepted
            )
        ) as routed_df:
            rejected_df = routed_df.filter(~is_accepted).select(
                *schemas.names(schemas.ROUTED_RECORD)
            )
            self.rejected.append(rejected_df, batch_label)
            for view, topic, payload_cols, limit in (
                (self.bars, "bars", schemas.PRICE_FIELDS, self._bars_kept),
                (self.forecasts, "forecasts", ["forecast"], self._forecasts_kept),
            ):
                accepted_df = routed_df.filter(is_accepted & (F.col("topic") == topic))
                _merge_latest_records(view, accepted_df, payload_cols, limit)
        recent_results = self.bars.read(), self.forecasts.read()
        self.headlines.replace(views.headlines(self._universe, *recent_results))


def _merge_latest_records(
    view: Table, records: DataFrame, payload_cols: list[str], limit: int
) -> None:
    updates = records.select(*results.RESULT_KEY, "record_offset", *payload_cols)
    view.merge(updates, lambda df: views.get_latest_results(df, limit))


def start_dashboard_views(
    spark: SparkSession,
    bar_topic: str,
    forecast_topic: str,
    dashboard_views: DashboardViews,
    run: StreamConfig,
) -> StreamingQuery:
    """Refresh ``dashboard_views`` every ten seconds, unless ``run`` sets another trigger interval."""
    if run.interval_seconds is None:
        run = replace(run, interval_seconds=settings.REFRESH_SECONDS)
    records = results.union_result_topics(
        runner.read_topic_stream(spark, bar_topic, run.part("bar-source")),
        runner.read_topic_stream(spark, forecast_topic, run.part("forecast-source")),
    )
    return runner.start_foreach_batch(records, run, dashboard_views.refresh)


def start_upserts(
    spark: SparkSession,
    topic: str,
    upsert: Callable[[DataFrame], None],
    run: StreamConfig,
) -> StreamingQuery:
    """Pass each micro-batch of new records to ``upsert``, which must be idempotent."""
    records = runner.read_topic_stream(spark, topic, run)
    return runner.start_foreach_batch(
        records, run, lambda batch_df, batch_label: upsert(batch_df)
    )


def start_bar_tail(
    spark: SparkSession,
    bar_topic: str,
    universe: Universe,
    table_path: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Append every valid bar record for symbols in ``universe`` to a table, including revisions.

    ``run.subscription`` determines whether a new query starts from the earliest or latest offset.
    """
    bars = universe.keep_listed(
        results.valid_bars(runner.read_topic_stream(spark, bar_topic, run))
    )
    return runner.start_appending(
        views.bar_view(bars, "record_offset"), table_path, run
    )
