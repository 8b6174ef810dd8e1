"""Queries that serve published bars and forecasts to a dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import ingest, upserts
from tickloom.operators import views
from tickloom.operators.results import last_revisions
from tickloom.plans.inputs import DataFolder
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.topics import Subscription
from tickloom.streaming import serving
from tickloom.streaming.replay import split_by_offset, replay
from tickloom.streaming.runner import StreamConfig, await_all


def route_result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route bar and forecast records to listed symbols and return each record's routing status."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "routing")
    topic_records = data.read("bar_records"), data.read("forecast_records")
    routed = ingest.route_results(
        *topic_records, data.universe(), output_dir, label="stored-topics"
    )
    return routed.select("topic", "record_offset", "symbol", "status")


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revisions of each listed symbol's last 100 bars, numbered in time order."""
    data = DataFolder(spark, data_dir)
    return views.recent_bars(data.universe().keep_listed(data.published_bars()))


def recent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revisions of each listed symbol's last 60 forecasts."""
    data = DataFolder(spark, data_dir)
    return views.recent_forecasts(
        data.universe().keep_listed(data.published_forecasts())
    )


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed symbol's latest forecast from a table built by incremental upserts."""
    data = DataFolder(spark, data_dir)
    forecast_store = upserts.LatestForecasts(
        spark, create_scratch_folder(spark, "latest"), data.universe()
    )
    for batch in upserts.split_by_offset_range(data.read("forecast_records"), 2):
        forecast_store.upsert(batch)
    return views.forecast_view(forecast_store.table.read())


def data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any bars or forecasts are available, per listed symbol and overall."""
    data = DataFolder(spark, data_dir)
    published = data.published_bars(), data.published_forecasts()
    return views.data_availability(data.universe(), *published)


def symbol_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed symbol with its recent bars and latest forecast, if any."""
    data = DataFolder(spark, data_dir)
    return views.symbol_snapshot(
        data.universe(), data.published_bars(), data.published_forecasts()
    )


def symbol_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed symbol's latest close, next forecast and headline using a batch query."""
    return views.snapshot_headlines(symbol_snapshot(spark, data_dir))


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each published forecast into one timestamped row per value."""
    forecasts = DataFolder(spark, data_dir).published_forecasts()
    return views.forecast_timeline(last_revisions(forecasts))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each listed symbol's recent candles and latest forecast into one time series."""
    return views.chart_series(symbol_snapshot(spark, data_dir))


def request_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the published results as of each dashboard refresh."""
    data = DataFolder(spark, data_dir)
    published = data.published_bars(), data.published_forecasts()
    return views.request_snapshots(
        data.read("view_requests"), data.universe(), *published
    )


def stream_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job on both result topics and return each listed symbol's headline."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "dashboard")
    dashboard_views = serving.DashboardViews(
        spark, f"{output_dir}/views", data.universe()
    )
    config = StreamConfig(f"{output_dir}/progress", drain=True)
    topics = data.path("bar_records"), data.path("forecast_records")
    await_all(serving.start_dashboard_views(spark, *topics, dashboard_views, config))
    return dashboard_views.read_headlines()


def stream_tail_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars read by a consumer that subscribes midway through the topic and restarts."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "tail")
    topic = f"{output_dir}/topic"
    table_path = f"{output_dir}/bars"
    universe = data.universe()
    config = StreamConfig(
        f"{output_dir}/progress",
        drain=True,
        subscription=Subscription(starting="latest"),
    )
    first_batch, second_batch, *remaining_batches = split_by_offset(
        data.read("bar_records"), 4
    )
    replay(
        [first_batch.union(second_batch), *remaining_batches],
        topic,
        lambda: await_all(
            serving.start_bar_tail(spark, topic, universe, table_path, config)
        ),
    )
    return spark.read.schema(serving.TAILED_BAR_SCHEMA).parquet(table_path)
