"""Command-line interface: one subcommand per job, plus ``query`` for predefined queries."""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas, settings
from tickloom.jobs import upserts
from tickloom.jobs.backfill import backfill
from tickloom.jobs.feed_replay import replay_feed
from tickloom.jobs.ingest import ingest_capped
from tickloom.jobs.repair import RepairableForecasts
from tickloom.operators.symbols import Universe, default_symbols, select_symbols
from tickloom.operators.ticks import valid_ticks
from tickloom.plans.catalog import QUERIES
from tickloom.plans.inputs import SymbolSelection
from tickloom.session import create_session
from tickloom.settings import AnalysisConfig
from tickloom.sources.tables import Table
from tickloom.sources.topics import Subscription
from tickloom.streaming import bars, features, hub, ingest, monitors, serving
from tickloom.streaming.catch_up import run_backfill
from tickloom.streaming.progress_log import ProgressLogListener
from tickloom.streaming.runner import StreamConfig, await_all

Handler = Callable[[SparkSession, Namespace], DataFrame | None]
Options = Callable[[ArgumentParser], None]

_COMMANDS: dict[str, tuple[Handler, list[str], Sequence[Options]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, reusing the ``spark`` session if provided."""
    args = _build_parser().parse_args(argv)
    result = args.handler(spark or _create_session_with_logging(args.master), args)
    if result is None:
        return
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _create_session_with_logging(master: str | None) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = create_session(master)
    spark.streams.addListener(ProgressLogListener())
    return spark


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom",
        epilog="A topic is a folder or kafka://host:port[,host:port]/name.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, positional_args, option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for add_options in option_groups:
            add_options(subparser)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        subparser.set_defaults(handler=handler)
    return parser


def _command(usage: str, *option_groups: Options) -> Callable[[Handler], Handler]:
    """Register a handler. ``usage`` is the command name followed by its positional arguments."""
    name, *positional_args = usage.split()

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, positional_args, option_groups
        return handler

    return register


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="shared folder for offsets and state"
    )
    parser.add_argument(
        "--drain", action="store_true", help="process what is there, then end"
    )
    parser.add_argument("--interval", type=float, help="seconds between micro-batches")


def _add_subscription_options(parser: ArgumentParser) -> None:
    _add_stream_options(parser)
    parser.add_argument(
        "--starting", choices=["earliest", "latest"], default="earliest"
    )
    parser.add_argument(
        "--max-per-batch", type=int, help="records per batch; for Kafka and ingest"
    )
    parser.add_argument(
        "--allow-data-loss",
        action="store_true",
        help="go on if unread records were deleted",
    )


def _add_analysis_options(parser: ArgumentParser) -> None:
    parser.add_argument("--bar-seconds", type=int, default=settings.BAR_SECONDS)
    parser.add_argument(
        "--lookback", type=int, default=settings.LOOKBACK, help="bars per window"
    )
    parser.add_argument(
        "--horizon", type=int, default=settings.HORIZON, help="forecast steps"
    )
    parser.add_argument(
        "--lateness-seconds", type=int, default=settings.LATENESS_SECONDS
    )
    parser.add_argument(
        "--keep-bad-prints", action="store_true", help="fit closes as they are"
    )
    _add_symbol_options(parser)


def _add_symbol_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--symbols", nargs="+", help="read only these symbols, in any letter case"
    )


def _add_fit_log_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fit-log", help="folder for the histories that got no forecast"
    )


def _add_catch_up_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="shared folder for offsets and state"
    )
    parser.add_argument("--max-per-batch", type=int, default=settings.CATCH_UP_FRAMES)


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument(
        "--save", help="write all rows to this new Parquet folder instead"
    )


def _add_date_options(parser: ArgumentParser) -> None:
    parser.add_argument("--first-date", type=date.fromisoformat)
    parser.add_argument("--last-date", type=date.fromisoformat)


def _add_capped_ingest_options(parser: ArgumentParser) -> None:
    symbol_group = parser.add_mutually_exclusive_group(required=True)
    symbol_group.add_argument("--symbols", nargs="+")
    symbol_group.add_argument(
        "--universe", help="take the first two symbols of this list"
    )
    parser.add_argument("--limit", type=int, default=settings.FRAMES_PER_RUN)
    parser.add_argument(
        "--label", required=True, help="names the run; a repeat publishes nothing"
    )


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=QUERIES, metavar="name")
    lines = [
        f"  {name:28} {inspect.getdoc(fn).splitlines()[0]}"
        for name, fn in QUERIES.items()
    ]
    parser.epilog = "\n".join(["queries:", *lines])


def _build_run_config(args: Namespace) -> StreamConfig:
    subscription = Subscription(
        args.starting, not args.allow_data_loss, args.max_per_batch
    )
    return StreamConfig(args.progress, args.drain, args.interval, subscription)


def _symbols(args: Namespace) -> tuple[str, ...] | None:
    return tuple(args.symbols) if args.symbols else None


def _analysis(args: Namespace) -> AnalysisConfig:
    window_args = args.bar_seconds, args.lookback, args.horizon, args.lateness_seconds
    return AnalysisConfig(*window_args, _symbols(args), clean=not args.keep_bad_prints)


def _read_universe(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.SYMBOL_UNIVERSE).parquet(args.universe)


def _universe(spark: SparkSession, args: Namespace) -> Universe:
    return Universe(_read_universe(spark, args))


def _read_archived_trades(spark: SparkSession, args: Namespace) -> DataFrame:
    return valid_ticks(spark.read.schema(schemas.TICK).parquet(args.archive))


@_command("ingest frames tick_topic quarantine", _add_subscription_options)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish exchange frames as ticks and quarantine invalid frames."""
    await_all(
        ingest.start_ingest(
            spark,
            args.frames,
            args.tick_topic,
            args.quarantine,
            _build_run_config(args),
        )
    )


@_command("ingest-capped frames tick_topic", _add_capped_ingest_options)
def _ingest_capped(spark: SparkSession, args: Namespace) -> None:
    """Publish the first frames of the selected symbols, then exit."""
    frames = ingest.open_frame_folder(spark, args.frames).read()
    symbols = args.symbols or default_symbols(_read_universe(spark, args))
    ingest_capped(frames, args.tick_topic, symbols, args.limit, label=args.label)


@_command(
    "catch-up frames tick_topic quarantine bar_topic",
    _add_catch_up_options,
    _add_analysis_options,
)
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process a backlog of frames through ingest and live bars, in size-limited batches."""
    locations = (
        args.frames,
        args.tick_topic,
        args.quarantine,
        args.bar_topic,
        args.progress,
    )
    run_backfill(spark, *locations, args.max_per_batch, _analysis(args))


@_command("inspect tick_topic", _add_subscription_options)
def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Print five decoded records from each micro-batch."""
    await_all(*ingest.start_inspection(spark, args.tick_topic, _build_run_config(args)))


@_command("distinct-trades tick_topic clean_topic", _add_subscription_options)
def _distinct_trades(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate trades and republish them."""
    await_all(
        ingest.start_trade_deduplication(
            spark, args.tick_topic, args.clean_topic, _build_run_config(args)
        )
    )


@_command(
    "hub tick_topic bar_topic forecast_topic",
    _add_subscription_options,
    _add_analysis_options,
    _add_fit_log_options,
)
def _hub(spark: SparkSession, args: Namespace) -> None:
    """Publish live bars and forecasts together."""
    topics = args.tick_topic, args.bar_topic, args.forecast_topic
    hub.run_hub(spark, *topics, _build_run_config(args), _analysis(args), args.fit_log)


@_command(
    "forecast-histories histories forecast_topic",
    _add_subscription_options,
    _add_fit_log_options,
)
def _forecast_histories(spark: SparkSession, args: Namespace) -> None:
    """Publish a forecast for each price history in a folder and log failed fits."""
    locations = args.histories, args.forecast_topic
    await_all(
        features.start_history_forecasts(
            spark, *locations, _build_run_config(args), args.fit_log
        )
    )


@_command(
    "final-bars tick_topic bar_table", _add_subscription_options, _add_analysis_options
)
def _final_bars(spark: SparkSession, args: Namespace) -> None:
    """Append each bar to a table once it is final."""
    ticks = bars.read_tick_stream(spark, args.tick_topic, _build_run_config(args))
    await_all(
        bars.start_final_bars(
            ticks, args.bar_table, _build_run_config(args), _analysis(args)
        )
    )


@_command("features bar_table features", _add_stream_options, _add_analysis_options)
def _features(spark: SparkSession, args: Namespace) -> None:
    """Stream from a table of final bars and write rolling features."""
    config = StreamConfig(args.progress, args.drain, args.interval)
    await_all(
        features.start_features(
            spark, args.bar_table, args.features, config, _analysis(args)
        )
    )


@_command(
    "serve bar_topic forecast_topic universe views",
    _add_subscription_options,
    _add_symbol_options,
)
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Maintain dashboard views of each listed symbol's recent results and headline metrics."""
    topics = args.bar_topic, args.forecast_topic
    views = serving.DashboardViews(
        spark, args.views, _universe(spark, args), symbols=args.symbols
    )
    await_all(
        serving.start_dashboard_views(spark, *topics, views, _build_run_config(args))
    )


@_command("tail bar_topic universe table", _add_subscription_options)
def _tail(spark: SparkSession, args: Namespace) -> None:
    """Append the bar records of listed symbols to a table."""
    universe = _universe(spark, args)
    await_all(
        serving.start_bar_tail(
            spark, args.bar_topic, universe, args.table, _build_run_config(args)
        )
    )


@_command("silence-alerts tick_topic table", _add_subscription_options)
def _silence_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert whenever a symbol becomes inactive."""
    await_all(
        monitors.start_inactivity_alerts(
            spark, args.tick_topic, args.table, _build_run_config(args)
        )
    )


@_command("score-forecasts forecast_topic bar_topic table", _add_subscription_options)
def _score_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Append the error of each next-bar forecast as soon as its bar is published."""
    topics = args.forecast_topic, args.bar_topic
    await_all(
        monitors.start_forecast_scoring(
            spark, *topics, args.table, _build_run_config(args)
        )
    )


@_command(
    "backfill archive bar_table forecast_table",
    _add_analysis_options,
    _add_date_options,
    _add_fit_log_options,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild daily bar and forecast partitions from the tick archive."""
    tables = (args.bar_table, args.forecast_table)
    dates = (args.first_date, args.last_date)
    backfill(spark, args.archive, *tables, _analysis(args), *dates, args.fit_log)


@_command("upsert-bars bar_topic table quarantine", _add_subscription_options)
def _upsert_bars(spark: SparkSession, args: Namespace) -> None:
    """Upsert bar records into a table with one current row per bar."""
    target = upserts.CurrentBars(spark, args.table, args.quarantine)
    await_all(
        serving.start_upserts(
            spark, args.bar_topic, target.upsert, _build_run_config(args)
        )
    )


@_command("upsert-forecasts forecast_topic universe table", _add_subscription_options)
def _upsert_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Upsert forecast records into a table with the latest forecast per listed symbol."""
    target = upserts.LatestForecasts(spark, args.table, _universe(spark, args))
    await_all(
        serving.start_upserts(
            spark, args.forecast_topic, target.upsert, _build_run_config(args)
        )
    )


@_command("correct-bars archive table")
def _correct_bars(spark: SparkSession, args: Namespace) -> None:
    """Write bars from the archive's on-time ticks, then merge in its late ticks."""
    trades = _read_archived_trades(spark, args)
    target = upserts.CorrectableBars(spark, args.table)
    target.store_on_time(trades)
    target.merge_late(trades)


@_command("repair-forecasts archive bar_table forecast_table")
def _repair_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Refit forecasts affected by late ticks. New tables are initialised from on-time ticks."""
    trades = _read_archived_trades(spark, args)
    target = RepairableForecasts(spark, args.bar_table, args.forecast_table)
    if not target.table.exists():
        target.store_on_time(trades)
    target.repair(trades)


@_command("replay frames universe output", _add_analysis_options, _add_result_options)
def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a captured feed through ingest, analytics and serving."""
    return replay_feed(
        spark, args.frames, _universe(spark, args), args.output, _analysis(args)
    )


@_command("show table", _add_symbol_options, _add_result_options)
def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print or export the current rows of a versioned table."""
    return select_symbols(Table(spark, args.table).read(), args.symbols)


@_command("unused-versions table")
def _unused_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the version folders that a table's current snapshot does not reference."""
    for folder in Table(spark, args.table).unused_versions():
        print(folder)


@_command(
    "query data_dir", _add_query_options, _add_symbol_options, _add_result_options
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return QUERIES[args.name](spark, SymbolSelection(args.data_dir, _symbols(args)))
