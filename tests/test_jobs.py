"""Test the CLI and batch jobs, including reruns, incremental runs and out-of-order input."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    bar,
    make_forecast,
    make_df,
    epoch_ms,
    make_exchange_payload,
    collect_sorted_rows,
    make_tick,
    make_topic_df,
    write,
)
from tests.compare import assert_tables_equal
from tickloom import schemas
from tickloom.cli import main
from tickloom.jobs import archive, ingest, upserts
from tickloom.jobs.backfill import backfill
from tickloom.jobs.feed_replay import replay_feed
from tickloom.jobs.fit_log import FitLog
from tickloom.jobs.repair import RepairableForecasts
from tickloom.operators import results
from tickloom.operators.symbols import Universe
from tickloom.settings import AnalysisConfig
from tickloom.sources.tables import Table
from tickloom.sources.topics import FolderTopic

EVE, DAY = date(2023, 12, 20), date(2023, 12, 21)
SHORT_ANALYSIS = AnalysisConfig(lookback=10, horizon=2)


@pytest.fixture
def universe(spark):
    return Universe(make_df(spark, schemas.SYMBOL_UNIVERSE, [(1, "aaa")]))


def write_feed(path, ticks, first_id=0):
    frames = [
        (frame_id, "aaa", at(0), make_exchange_payload(tick))
        for frame_id, tick in enumerate(ticks, first_id)
    ]
    return write(path, schemas.TRADE_FRAME, frames)


def test_backfill_overwrites_date_partitions_and_looks_back_across_midnight(
    spark, tmp_path
):
    table_paths = tmp_path / "bars", tmp_path / "forecasts"
    full_archive = write(
        tmp_path / "whole",
        schemas.TICK,
        [make_tick(second) for second in range(-11, 3)],
    )
    expected = [(EVE, at(0)), (EVE, at(1)), (DAY, at(2)), (DAY, at(3)), (DAY, at(4))]
    for date_range in ((None, None), (DAY, DAY), (None, EVE)):
        forecasts = backfill(
            spark, full_archive, *table_paths, SHORT_ANALYSIS, *date_range
        )
        assert collect_sorted_rows(forecasts, "trade_date", "event_ts") == expected
    assert Table(spark, table_paths[0]).read().count() == 14

    sparse_archive = write(tmp_path / "thinned", schemas.TICK, [make_tick(2)])
    forecasts = backfill(spark, sparse_archive, *table_paths, SHORT_ANALYSIS)
    assert collect_sorted_rows(forecasts, "trade_date", "event_ts") == expected[:2]
    assert backfill(
        spark, sparse_archive, *table_paths, SHORT_ANALYSIS, EVE, DAY
    ).isEmpty()
    assert collect_sorted_rows(Table(spark, table_paths[0]).read(), "event_ts") == [
        (at(3),)
    ]


def test_bar_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    older = make_topic_df(spark, [bar(-1, 1.0), bar(1, 2.0), "ping"])
    newer = make_topic_df(spark, [bar(1, 3.0)], first_offset=10)
    store = upserts.CurrentBars(spark, tmp_path / "bars", tmp_path / "quarantine")
    for batch in (newer, older, older):
        store.upsert(batch)
    assert collect_sorted_rows(store.table.read(), "bar_date", "close") == [
        (EVE, 1.0),
        (DAY, 3.0),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "record_value") == [(b"ping",)]


def test_out_of_order_forecast_does_not_overwrite_latest(spark, tmp_path, universe):
    store = upserts.LatestForecasts(spark, tmp_path, universe)
    store.upsert(make_topic_df(spark, [make_forecast(5, [1.0]), make_forecast(5, [])]))
    store.upsert(make_topic_df(spark, [make_forecast(4, [2.0])], first_offset=10))
    assert collect_sorted_rows(store.table.read(), "event_ts", "forecast") == [
        (at(5), [])
    ]


def test_merging_late_ticks_is_idempotent(spark, tmp_path):
    late = [make_tick(second, 7.0, ingest_time=epoch_ms(60)) for second in (0.5, 2)]
    ticks = make_df(
        spark,
        schemas.TICK,
        [make_tick(-1), make_tick(0), make_tick(1, ingest_time=None), *late],
    )
    store = upserts.CorrectableBars(spark, tmp_path)
    store.store_on_time(ticks)
    for _ in range(2):
        store.merge_late(ticks)
    assert collect_sorted_rows(store.table.read(), "event_ts", "close", "vol") == [
        (at(0), 10.0, 1.0),
        (at(1), 7.0, 2.0),
        (at(2), 10.0, 1.0),
        (at(3), 7.0, 1.0),
    ]
    corrections = collect_sorted_rows(store.corrections(), "action", "old_close")
    assert corrections == [("insert", None), ("update", 10.0)]


def test_overall_distinct_counts_merge_daily_summaries_across_runs(spark, tmp_path):
    for second in (-1, 1):
        ticks = make_df(spark, schemas.TICK, [make_tick(second, trade_id=5)])
        counts = archive.summarise_distinct_counts(ticks, tmp_path)
    assert collect_sorted_rows(counts)[-1] == ("all", 2, 1, 2, 1)


def test_repeated_replay_publishes_only_when_feed_has_new_data(
    spark, tmp_path, universe
):
    feed_dir = tmp_path / "feed"
    out_dir = str(tmp_path / "out")
    write_feed(
        feed_dir,
        [*[make_tick(second) for second in range(10)], make_tick(0, symbol="other")],
    )

    def run_replay():
        summary = replay_feed(spark, str(feed_dir), universe, out_dir, SHORT_ANALYSIS)
        topics = [
            FolderTopic(spark, f"{out_dir}/{name}")
            for name in ("ticks", "bars", "forecasts")
        ]
        return collect_sorted_rows(summary, "bars", "last_close"), [
            collect_sorted_rows(topic.read()) for topic in topics
        ]

    first_run = run_replay()
    assert first_run[0] == [(10, 10.0)] and run_replay() == first_run
    assert collect_sorted_rows(
        Table(spark, f"{out_dir}/unlisted").read(), "symbol", "bars"
    ) == [("OTHER", 1)]
    write_feed(feed_dir, [make_tick(9.5, 12.0)], first_id=50)
    summary, topics = run_replay()
    assert summary == [(10, 12.0)]
    assert [
        len(after) - len(before) for after, before in zip(topics, first_run[1])
    ] == [1, 1, 1]


def test_incremental_replay_of_rising_prices_updates_dashboard(
    spark, tmp_path, universe
):
    feed_dir = tmp_path / "feed"
    out_dir = str(tmp_path / "out")
    ramp = [make_tick(second, 100.0 + second) for second in range(40)]
    late_ticks = [ramp[5], make_tick(39, 1.0, trade_id=0)]
    for bar_count, ticks in ((39, ramp[:5] + ramp[6:]), (40, late_ticks)):
        write_feed(feed_dir, ticks, first_id=100 * bar_count)
        summary = collect_sorted_rows(
            replay_feed(spark, str(feed_dir), universe, out_dir)
        )
        assert summary == [
            ("AAA", bar_count, at(40), 139.0, at(41), 124.5, pytest.approx(140))
        ]
    published = results.valid_forecasts(
        FolderTopic(spark, f"{out_dir}/forecasts").read()
    )
    assert collect_sorted_rows(published, "event_ts") == [
        (at(second),) for second in [*range(31, 42), 41]
    ]


def test_backfill_updates_only_selected_symbols_and_logs_failures_once(spark, tmp_path):
    table_paths = (tmp_path / "bars", tmp_path / "forecasts")
    log_path = str(tmp_path / "log")
    for price, symbols in ((1.0, None), (2.0, ("bbb",)), (2.0, ("bbb",))):
        ticks = [
            make_tick(second, price, symbol=symbol)
            for second in (0, 1)
            for symbol in ("AAA", "BBB")
        ]
        archive_path = write(tmp_path / f"archive-{price}", schemas.TICK, ticks)
        config = AnalysisConfig(lookback=2, symbols=symbols)
        forecasts = backfill(
            spark, archive_path, *table_paths, config, fit_log=log_path
        )
    assert collect_sorted_rows(forecasts, "symbol", "sma_30") == [
        ("AAA", 1.0),
        ("BBB", 2.0),
    ]
    failures = collect_sorted_rows(FitLog(spark, log_path).read(), "symbol", "history")
    assert failures == [("AAA", [1.0, 1.0]), ("BBB", [1.0, 1.0]), ("BBB", [2.0, 2.0])]


def test_repair_refits_only_changed_windows_and_matches_backfill(spark, tmp_path):
    on_time = [
        make_tick(second, 50.0 + second**2 % 7)
        for second in range(-15, 40)
        if second != 38
    ]
    late = [make_tick(-0.5, 9.0), make_tick(20, 9.0, trade_id=0), make_tick(38, 51.0)]
    rows = on_time + [{**tick, "ingest_time": epoch_ms(90)} for tick in late]
    ticks = make_df(spark, schemas.TICK, rows)
    store = RepairableForecasts(
        spark, tmp_path / "bars", tmp_path / "forecasts", SHORT_ANALYSIS
    )
    store.store_on_time(ticks)

    expected = [(at(n), "update") for n in range(1, 11)] + [
        (at(n), "insert") for n in (40, 41)
    ]
    files_per_run = []
    for _ in range(2):
        assert (
            collect_sorted_rows(store.repair(ticks), "event_ts", "action") == expected
        )
        files_per_run.append(sorted(store.table.read().inputFiles()))
    assert files_per_run[0] == files_per_run[1]
    archive_path = write(tmp_path / "archive", schemas.TICK, rows)
    backfilled = backfill(
        spark, archive_path, tmp_path / "b", tmp_path / "f", SHORT_ANALYSIS
    )
    assert_tables_equal(store.table.read(), backfilled)


def test_quarantine_and_routing_append_new_batches_idempotently(
    spark, tmp_path, universe
):
    for offset in (0, 10, 10):
        records = make_topic_df(spark, [bar(1), "ping"], offset)
        label = f"from.{offset}"
        quarantined = ingest.quarantine_ticks(
            records, tmp_path / "quarantine", label=label
        )
        routed = ingest.route_results(
            records, records.limit(0), universe, tmp_path, label=label
        )
    assert collect_sorted_rows(quarantined, "record_offset") == [
        (0,),
        (1,),
        (10,),
        (11,),
    ]
    assert (
        collect_sorted_rows(routed, "status") == [("kept",)] * 2 + [("unreadable",)] * 2
    )


def test_cli_pipeline_runs_end_to_end(spark, tmp_path, capsys):
    write_feed(
        tmp_path / "feed", [make_tick(second, 100.0 + second) for second in range(20)]
    )
    write(tmp_path / "universe", schemas.SYMBOL_UNIVERSE, [(1, "aaa"), (2, "bbb")])
    for command in (
        "ingest @/feed @/ticks @/quarantine --progress @/p1 --drain",
        "hub @/ticks @/bars @/forecasts --progress @/p2 --drain --lookback 10",
        "serve @/bars @/forecasts @/universe @/views --progress @/p3 --drain",
        "show @/views/headlines --symbols aaa",
    ):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()], spark)
    stdout = capsys.readouterr().out
    assert (
        "AAA - Close: 119.00 | Next Forecast: 114.00" in stdout and "BBB" not in stdout
    )


@pytest.mark.parametrize(
    "commands",
    [
        "ingest-capped <trade_frames> @/out --universe <symbol_universe> --limit 9 --label first",
        "catch-up <trade_frames> @/ticks @/quarantine @/out --progress @/p --max-per-batch 5000",
        "forecast-histories <price_histories> @/topic --progress @/p --drain --fit-log @/out",
        "repair-forecasts <ticks> @/bars @/out;unused-versions @/out",
        "query feed_health & --save @/out --symbols aaa",
        "distinct-trades <tick_records> @/out --progress @/p --drain",
        "final-bars <tick_records> @/bars --progress @/p --drain;"
        "features @/bars @/out --progress @/q --drain --lookback 5",
        "tail <bar_records> <symbol_universe> @/out --progress @/p --drain",
        "silence-alerts <tick_records> @/out --progress @/p --drain",
        "score-forecasts <forecast_records> <bar_records> @/out --progress @/p --drain",
        "backfill <ticks> @/bars @/out --bar-seconds 2 --first-date 2023-12-21",
        "upsert-bars <bar_records> @/out @/quarantine --progress @/p --drain",
        "upsert-forecasts <forecast_records> <symbol_universe> @/out --progress @/p --drain",
        "correct-bars <ticks> @/out",
        "replay <trade_frames> <symbol_universe> @/stages --save @/out",
    ],
    ids=lambda commands: commands.split()[0],
)
def test_remaining_cli_commands_write_rows(spark, tmp_path, awkward_dir, commands):
    placeholders = {
        "@": str(tmp_path),
        "<": f"{awkward_dir}/",
        ">": ".parquet",
        "&": awkward_dir,
    }
    for command in commands.split(";"):
        main(
            [arg.translate(str.maketrans(placeholders)) for arg in command.split()],
            spark,
        )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/**/*.parquet")
        )
        > 0
    )


def test_query_command_does_not_overwrite_existing_output(spark, tmp_path, awkward_dir):
    command = ["query", "top_movers", awkward_dir, "--save", str(tmp_path / "movers")]
    main(command, spark)
    assert "change" in spark.read.parquet(command[-1]).columns
    with pytest.raises(Exception, match="already exists"):
        main(command, spark)
