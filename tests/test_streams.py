"""Streaming tests: late data, restarts, crash recovery and state eviction."""

import json
import os
import subprocess
import sys
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming.listener import QueryProgressEvent

from tests.builders import (
    at,
    bar,
    make_forecast,
    make_df,
    make_exchange_payload,
    make_records,
    collect_sorted_rows,
    make_tick,
    make_topic_df,
    write,
)
from tickloom import schemas
from tickloom.jobs.fit_log import FitLog
from tickloom.operators import results
from tickloom.operators.bars import ohlcv_bars
from tickloom.operators.symbols import Universe
from tickloom.operators.ticks import ticks_from_records
from tickloom.settings import AnalysisConfig
from tickloom.sources.deliveries import BatchFolder
from tickloom.sources.tables import Table
from tickloom.sources.topics import FolderTopic, Subscription
from tickloom.streaming import bars, features, hub, ingest, monitors, runner, serving
from tickloom.streaming.catch_up import run_backfill
from tickloom.streaming.progress_log import ProgressLogListener
from tickloom.streaming.replay import split_by_offset
from tickloom.streaming.runner import StreamConfig, await_all


class Producer:
    """Simulates an external producer by appending record files to a topic folder."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder
        self.path = str(folder)
        self.sent = 0

    def send(self, *messages):
        write(self.folder, schemas.RECORD, make_records(messages, self.sent))
        self.sent += len(messages)


@pytest.fixture
def source(spark, tmp_path):
    return Producer(tmp_path / "source")


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "progress"), drain=True)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def universe(spark):
    return Universe(make_df(spark, schemas.SYMBOL_UNIVERSE, [(1, "aaa"), (2, "BBB")]))


def drain(query):
    """Wait for the query to terminate and return the number of rows left in its state store."""
    await_all(query)
    return sum(state.numRowsTotal for state in query.lastProgress.stateOperators)


def crash_once_after(monkeypatch, target, method_name):
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        monkeypatch.setattr(target, method_name, original)
        raise RuntimeError("crashed")

    monkeypatch.setattr(target, method_name, call_then_raise)
    return pytest.raises(StreamingQueryException, match="crashed")


def test_ingest_is_exactly_once_after_crash(spark, tmp_path, run, monkeypatch):
    feed, ticks, quarantine = (
        tmp_path / name for name in ("feed", "ticks", "quarantine")
    )

    def ingest_frames(*frames):
        write(
            feed,
            schemas.TRADE_FRAME,
            [(frame_id, "AAA", at(0), payload) for frame_id, payload in frames],
        )
        await_all(ingest.start_ingest(spark, feed, ticks, quarantine, run))

    with crash_once_after(monkeypatch, FolderTopic, "publish"):
        ingest_frames((1, make_exchange_payload(make_tick(0))), (2, "ping"))
    ingest_frames((3, make_exchange_payload(make_tick(0))))

    published = collect_sorted_rows(FolderTopic(spark, ticks).read())
    assert [row[:2] for row in published] == [(1, b"aaa"), (3, b"aaa")]
    assert list(json.loads(published[0][2])) == schemas.TICK_FIELDS
    assert collect_sorted_rows(ingest.open_frame_folder(spark, quarantine).read()) == [
        (2, "AAA", at(0), "ping")
    ]


def test_live_bars_are_updated_until_watermark_passes(spark, source, out, run):
    batches = [
        [make_tick(0.5, 1.0), make_tick(1, 5.0)],
        [make_tick(0.7, 2.0), make_tick(6, 9.0)],
    ]
    for ticks in [*batches, [make_tick(0.9, 3.0), make_tick(1.5, 6.0)]]:
        source.send(*ticks)
        state_row_count = drain(bars.start_live_bars(spark, source.path, out, run))
    published_df = results.valid_bars(FolderTopic(spark, out).read())
    assert collect_sorted_rows(published_df, "event_ts", "trades", "close") == [
        (at(1), 1, 1.0),
        (at(1), 2, 2.0),
        (at(2), 1, 5.0),
        (at(2), 2, 6.0),
        (at(7), 1, 9.0),
    ]
    assert state_row_count == 2


def test_watermark_applies_between_consecutive_micro_batches(spark, source, out, run):
    for second in (10, 0):
        source.send(make_tick(second))
    os.utime(min(source.folder.iterdir()), (time.time() - 60,) * 2)
    folder = BatchFolder(spark, source.path, schemas.RECORD)
    records_df = folder.read_stream(maxFilesPerTrigger=1)
    bars_df = ohlcv_bars(
        bars.filter_analysis_symbols(ticks_from_records(records_df), AnalysisConfig())
    )
    await_all(
        runner.start_publishing(
            results.encode_results(bars_df), out, run, mode="update"
        )
    )
    assert collect_sorted_rows(
        results.valid_bars(FolderTopic(spark, out).read()), "event_ts"
    ) == [(at(11),)]


def test_folder_topic_rejects_max_per_batch(spark, source, out, run):
    rate_limited_config = replace(run, subscription=Subscription(max_per_batch=1))
    with pytest.raises(ValueError, match="catch-up"):
        bars.start_live_bars(spark, source.path, out, rate_limited_config)


@pytest.fixture
def backlog(spark, tmp_path):
    """Return a function that backfills 40 frames, one second apart, and verifies the output.

    The frames are interleaved across three files, so each file spans the full time range.
    """
    feed = tmp_path / "the feed"
    frames = [
        (7 * n, "AAA", at(n), make_exchange_payload(make_tick(n, 100.0 + n)))
        for n in range(40)
    ]
    for file_index in (2, 0, 1):
        write(
            feed,
            schemas.TRADE_FRAME,
            [*frames[file_index::3], (100 + file_index, "AAA", at(0), "ping")],
        )
    ticks, quarantine, bar_topic, checkpoint_dir = (
        str(tmp_path / name) for name in "tqbp"
    )

    def backfill_and_verify(limit):
        run_backfill(
            spark, str(feed), ticks, quarantine, bar_topic, checkpoint_dir, limit
        )
        published_df = results.valid_bars(FolderTopic(spark, bar_topic).read())
        assert collect_sorted_rows(published_df, "close", "trades") == [
            (100 + n, 1) for n in range(40)
        ]
        assert ingest.open_frame_folder(spark, quarantine).read().count() == 3
        return [len(list(tmp_path.glob(f"{name}/0*"))) for name in "tb"]

    return backfill_and_verify


@pytest.mark.parametrize(("limit", "batches"), [(1000, 1), (11, 4)])
def test_backfill_produces_same_bars_for_any_batch_size(backlog, limit, batches):
    assert backlog(limit) == [batches, batches]


def test_backfill_resumes_from_first_incomplete_batch(backlog, monkeypatch):
    with crash_once_after(monkeypatch, FolderTopic, "next_offset"):
        backlog(15)
    assert backlog(1000) == [3, 3]


def test_rocksdb_state_is_restored_after_restart(spark, source, out, run, monkeypatch):
    monkeypatch.setattr(runner, "is_local", lambda session: False)
    for price in (1.0, 2.0):
        source.send(make_tick(price / 10, price))
        query = bars.start_live_bars(spark, source.path, out, run)
        await_all(query)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    published_df = results.valid_bars(FolderTopic(spark, out).read())
    assert collect_sorted_rows(published_df, "trades", "open", "close") == [
        (1, 1.0, 1.0),
        (2, 1.0, 2.0),
    ]


def test_failed_fits_are_logged_exactly_once_after_crash(
    spark, tmp_path, run, monkeypatch, caplog
):
    series = [None, [1.0], [None] * 12, [1e308, -1e308] * 6, [5.0] * 12]
    histories = [
        (history_id, "AAA", None, values) for history_id, values in enumerate(series)
    ]
    history_path, topic_path, log_path = (
        str(tmp_path / name) for name in ("histories", "topic", "log")
    )

    def process_histories(rows):
        write(tmp_path / "histories", schemas.PRICE_HISTORY, rows)
        await_all(
            features.start_history_forecasts(
                spark, history_path, topic_path, run, log_path
            )
        )

    with crash_once_after(monkeypatch, FitLog, "record"):
        process_histories(histories[:2])
    process_histories(histories[2:])

    statuses = ["missing", "short", "not_finite", "failed", "ok"]
    fit_log_df = FitLog(spark, log_path).read().filter("message != ''")
    actual = collect_sorted_rows(fit_log_df, "history_id", "forecast_status", "history")
    assert actual == list(zip(range(4), statuses, series))
    messages = [
        json.loads(row[2])
        for row in collect_sorted_rows(FolderTopic(spark, topic_path).read())
    ]
    assert sorted((m["history_id"], m["forecast_status"]) for m in messages) == [
        *enumerate(statuses)
    ]
    assert "3 fits, 2 failed" in caplog.text


def test_only_configured_symbols_advance_watermark_and_are_fitted(
    spark, source, out, run
):
    analysis = AnalysisConfig(lookback=3, lateness_seconds=0, symbols=("aaa",))
    for ticks in (
        [make_tick(0), make_tick(900, symbol="BBB")],
        [make_tick(1, symbol="Aaa"), make_tick(2), make_tick(3)],
    ):
        source.send(*ticks)
        hub.run_hub(
            spark, source.path, f"{out}/bars", f"{out}/f", run, analysis, f"{out}/log"
        )
    published_df = results.decode_bars(FolderTopic(spark, f"{out}/bars").read())
    assert collect_sorted_rows(published_df, "symbol", "event_ts") == [
        ("AAA", at(n)) for n in range(1, 5)
    ]
    fit_log_df = FitLog(spark, f"{out}/log").read()
    assert collect_sorted_rows(fit_log_df, "symbol", "event_ts", "forecast_status") == [
        ("AAA", at(4), "short")
    ]


def test_dropped_ticks_are_logged(spark, source, out, run, caplog):
    for second in (10, 0):
        source.send(make_tick(second))
        query = bars.start_live_bars(spark, source.path, out, run)
        await_all(query)
    ProgressLogListener().onQueryProgress(QueryProgressEvent(query.lastProgress))
    assert "WARNING" in caplog.text and "1 in state, 1 dropped as late" in caplog.text


def test_final_bars_and_features_are_written_exactly_once(
    spark, source, tmp_path, run, monkeypatch
):
    bars_path = str(tmp_path / "bars")
    features_path = str(tmp_path / "features")
    analysis = AnalysisConfig(bar_seconds=2, lookback=3, lateness_seconds=0)

    def run_pipeline(*bar_indices):
        if bar_indices:
            source.send(*[make_tick(2 * index, float(index)) for index in bar_indices])
        ticks_df = bars.read_tick_stream(spark, source.path, run.part("bars"))
        await_all(
            bars.start_final_bars(ticks_df, bars_path, run.part("bars"), analysis)
        )
        await_all(
            features.start_features(
                spark, bars_path, features_path, run.part("features"), analysis
            )
        )

    run_pipeline(0, 1, 2)
    with crash_once_after(monkeypatch, Table, "replace"):
        run_pipeline(3)
    with crash_once_after(monkeypatch, BatchFolder, "holds"):
        run_pipeline(4, 5, 6, 7, 8)
    run_pipeline()

    assert collect_sorted_rows(bars.read_final_bars(spark, bars_path), "close") == [
        (n,) for n in range(8)
    ]
    histories = collect_sorted_rows(
        features.open_feature_folder(spark, features_path).read(), "past_30"
    )
    assert histories == [([n, n + 1, n + 2],) for n in range(6)]
    window_state_df = Table(spark, f"{run.progress}/features/open-windows").read()
    assert collect_sorted_rows(window_state_df, "close") == [(1,), (2,), (6,), (7,)]


def test_feature_stream_fails_on_out_of_order_bars(spark, tmp_path, out, run):
    bars_path = tmp_path / "bars"

    def process_bar(second):
        write(
            bars_path,
            bars.FINAL_BAR_SCHEMA,
            [{"symbol": "AAA", "event_ts": at(second), "close": 1.0}],
        )
        await_all(features.start_features(spark, str(bars_path), out, run))

    process_bar(5)
    with pytest.raises(StreamingQueryException, match="in time order"):
        process_bar(4)


def test_hub_restores_open_bars_and_windows_after_restart(spark, source, out, run):
    rising_ticks = [make_tick(second, 100.0 + second) for second in range(40)]
    for ticks in (rising_ticks[:20], [make_tick(19.5, 119.0), *rising_ticks[20:]]):
        source.send(*ticks)
        hub.run_hub(spark, source.path, f"{out}/bars", f"{out}/forecasts", run)

    latest_bars_df = results.last_revisions(
        results.valid_bars(FolderTopic(spark, f"{out}/bars").read())
    )
    assert collect_sorted_rows(latest_bars_df, "close", "vol") == [
        (100 + n, 1 + (n == 19)) for n in range(40)
    ]
    published_df = results.valid_forecasts(
        FolderTopic(spark, f"{out}/forecasts").read()
    )
    assert collect_sorted_rows(published_df, "event_ts", "forecast") == [
        (at(31 + n), pytest.approx(list(range(130 + n, 160 + n)))) for n in range(5)
    ]


def test_hub_stops_all_queries_when_one_sink_fails(
    spark, source, out, run, monkeypatch
):
    source.send(make_tick(0))
    with crash_once_after(monkeypatch, FolderTopic, "publish"):
        hub.run_hub(
            spark, source.path, f"{out}/b", f"{out}/f", replace(run, drain=False)
        )
    assert not spark.streams.active


def test_results_propagate_downstream_without_restart(
    spark, source, out, run, universe
):
    live_config = replace(run, drain=False, interval_seconds=0.2)
    topics = f"{out}/bars", f"{out}/forecasts"
    views = serving.DashboardViews(spark, f"{out}/views", universe)
    queries = hub.start_hub(spark, source.path, *topics, live_config)
    try:
        queries.append(
            serving.start_dashboard_views(
                spark, *topics, views, live_config.part("views")
            )
        )
        source.send(*[make_tick(second, 100.0 + second) for second in range(40)])
        expected = ("AAA - Close: 139.00 | Next Forecast: 134.00",)
        deadline = time.time() + 180
        while expected not in collect_sorted_rows(views.read_headlines(), "headline"):
            assert time.time() < deadline and all(query.isActive for query in queries)
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()


def test_missing_records_are_skipped_when_fail_on_data_loss_is_false(
    spark, source, out, run, monkeypatch
):
    source.send(make_tick(0, 1.0))
    with crash_once_after(monkeypatch, FolderTopic, "next_offset"):
        await_all(bars.start_live_bars(spark, source.path, out, run))
    source.send(make_tick(1, 2.0))
    min(source.folder.iterdir()).unlink()

    loss_tolerant_config = replace(
        run, subscription=Subscription(fail_on_data_loss=False)
    )
    await_all(bars.start_live_bars(spark, source.path, out, loss_tolerant_config))
    assert collect_sorted_rows(
        results.valid_bars(FolderTopic(spark, out).read()), "close"
    ) == [(2.0,)]


def test_deduplication_state_is_retained_for_five_seconds_across_restarts(
    spark, source, out, run
):
    batches = [
        [make_tick(0), make_tick(1), make_tick(6)],
        [make_tick(1, ingest_time=5), make_tick(1, 11.0), make_tick(0)],
    ]
    for ticks in batches:
        source.send(*ticks)
        state_row_count = drain(
            ingest.start_trade_deduplication(spark, source.path, out, run)
        )
    deduplicated_df = ticks_from_records(FolderTopic(spark, out).read())
    assert [
        price
        for _, price in collect_sorted_rows(deduplicated_df, "event_time", "price")
    ] == [10, 10, 11, 10]
    assert state_row_count == 3


def test_session_stays_open_across_restart_and_gap_equal_to_timeout(
    spark, source, out, run
):
    for ticks in (
        [make_tick(0), make_tick(1)],
        [make_tick(31), make_tick(61.001)],
        [make_tick(96.001, symbol="BBB")],
    ):
        source.send(*ticks)
        state_row_count = drain(
            monitors.start_inactivity_alerts(spark, source.path, out, run)
        )
    assert collect_sorted_rows(spark.read.parquet(out)) == [
        ("AAA", at(61), at(0), at(31), 3),
        ("AAA", at(91.001), at(61.001), at(61.001), 1),
    ]
    assert state_row_count == 1


@pytest.mark.parametrize("grid", [{}, {"forecast_salts": 2, "bar_salts": 4}])
def test_scoring_joins_in_either_arrival_order_and_evicts_state(
    spark, source, tmp_path, out, run, grid
):
    forecast_producer = Producer(tmp_path / "forecasts")
    topics = forecast_producer.path, source.path
    state_row_counts = []
    for bar_second, forecast_second in ((1, 2), (2, 1), (900, 901)):
        source.send(bar(bar_second, 10.0))
        forecast_producer.send(make_forecast(forecast_second, [10.0 + forecast_second]))
        query = monitors.start_forecast_scoring(spark, *topics, out, run, **grid)
        state_row_counts.append(drain(query))
    assert collect_sorted_rows(spark.read.parquet(out), "event_ts", "abs_error") == [
        (at(1), 1),
        (at(2), 2),
    ]
    assert state_row_counts[0] == state_row_counts[2] < state_row_counts[1]


def test_views_retain_latest_results_after_replay(spark, source, out, run, universe):
    forecast_producer = Producer(source.folder.with_name("forecasts"))
    views = serving.DashboardViews(spark, out, universe, bars_kept=2, forecasts_kept=1)
    assert collect_sorted_rows(views.read_headlines(), "headline")[0] == (
        "AAA: Waiting for data...",
    )

    first_batch = [bar(2, 2.0), bar(3, 3.0), bar(3, symbol="CCC"), bar(4, None), "ping"]
    source.send(*first_batch)
    forecast_producer.send(make_forecast(3, ["NaN"]), make_forecast(2, [1.0]))
    await_all(
        serving.start_dashboard_views(
            spark, source.path, forecast_producer.path, views, run
        )
    )
    source.send(bar(3, 2.675), bar(1, 1.0))
    write(source.folder, schemas.RECORD, make_records(first_batch[:2]))
    await_all(
        serving.start_dashboard_views(
            spark, source.path, forecast_producer.path, views, run
        )
    )

    assert collect_sorted_rows(views.bars.read(), "event_ts", "close") == [
        (at(2), 2.0),
        (at(3), 2.675),
    ]
    assert collect_sorted_rows(
        views.read_headlines(), "headline", "forecasts_kept"
    ) == [
        ("AAA - Close: 2.68 | Next Forecast: nan", 1),
        ("BBB: Waiting for data...", 0),
    ]
    rejected = collect_sorted_rows(views.rejected.read(), "record_offset", "status")
    assert rejected == [(2, "unlisted"), (3, "unusable"), (4, "unreadable")]


def test_starting_from_latest_offset_of_empty_topic_reads_all_records(
    spark, source, out, run, universe
):
    tail_config = replace(run, subscription=Subscription(starting="latest"))
    await_all(serving.start_bar_tail(spark, source.path, universe, out, tail_config))
    source.send(bar(1), bar(2))
    await_all(serving.start_bar_tail(spark, source.path, universe, out, tail_config))
    assert collect_sorted_rows(spark.read.parquet(out), "t") == [(at(1),), (at(2),)]


def test_inspect_command_prints_five_untruncated_rows(source, run, pytestconfig):
    source.send(*[make_tick(second, symbol="LONG" * 20) for second in range(9)])
    command = [
        sys.executable,
        "-m",
        "tickloom",
        "--master",
        "local[1]",
        "inspect",
        source.path,
    ]
    command += ["--progress", run.progress, "--drain"]
    stdout = subprocess.check_output(
        command, cwd=pytestconfig.rootpath, text=True, timeout=300
    )
    assert stdout.count("LONG" * 20) == 5


@pytest.mark.parametrize("count", [2, 10])
def test_split_by_offset_produces_evenly_sized_batches(spark, count):
    batches = split_by_offset(make_topic_df(spark, ["{}"] * count, first_offset=1), 4)
    for batch_number, batch_df in enumerate(batches, start=1):
        expected = [
            (i,) for i in range(1, count + 1) if -(-4 * i // count) == batch_number
        ]
        assert collect_sorted_rows(batch_df, "record_offset") == expected
