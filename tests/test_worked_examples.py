"""Report tests on small synthetic inputs, with hand-computed results for ties and boundaries."""

import math
from datetime import date

import pytest

from tests.builders import (
    at,
    bar,
    make_forecast,
    epoch_ms,
    make_exchange_payload,
    make_records,
    collect_sorted_rows,
    make_tick,
    write,
)
from tests.compare import is_close
from tickloom.plans.catalog import QUERIES
from tickloom.plans.inputs import SCHEMAS

EVE, DAY = date(2023, 12, 20), date(2023, 12, 21)


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query on the given tables and asserts its result.

    The symbol universe defaults to AAA and BBB. Topic inputs are passed as lists of messages.
    """

    def assert_query_result(
        query_name: str, expected: list[tuple], columns: str = "", **tables
    ):
        for table, rows in {
            "symbol_universe": [(1, "aaa"), (2, "BBB")],
            **tables,
        }.items():
            rows = make_records(rows) if table.endswith("_records") else rows
            write(tmp_path / f"{table}.parquet", SCHEMAS[table], rows)
        actual = collect_sorted_rows(
            QUERIES[query_name](spark, str(tmp_path)), *columns.split()
        )
        assert is_close(actual, expected), actual

    return assert_query_result


def closes(*prices: float, first: int = 0, symbol: str = "AAA") -> list[dict]:
    return [
        make_tick(second, float(price), symbol=symbol)
        for second, price in enumerate(prices, first)
    ]


def test_order_flow_skips_non_positive_trades_and_includes_window_start(check):
    ticks = [
        make_tick(0, 10.0, quantity=3.0),
        make_tick(59.999, 20.0, is_buyer_maker=True),
    ]
    ticks += [
        make_tick(5, 0.0),
        make_tick(6, quantity=0.0),
        make_tick(60, 7.0, is_buyer_maker=True),
    ]
    expected = [
        (at(60), 2, 50.0, 12.5, 3.0, 1.0, 0.75),
        (at(120), 1, 7.0, 7.0, 0.0, 1.0, 0.0),
    ]
    columns = "event_ts trades turnover vwap buy_vol sell_vol buy_share"
    check("vwap_order_flow", expected, columns, ticks=ticks)


def test_top_movers_breaks_ties_by_code_point_and_limits_to_ten(check):
    final_prices = {**dict.fromkeys("aBCDEFGHIJ", 5), "C": 3, "z": 1, "A": 4}
    ticks = [
        tick
        for symbol, price in final_prices.items()
        for tick in closes(4, price, symbol=symbol)
    ]
    check("top_movers", list(enumerate("zBCDEFGHIJ", 1)), "place symbol", ticks=ticks)


def test_realised_volatility_assigns_returns_to_bar_start_date(check):
    ticks = closes(1, 2, 8, 8, 0, 3, first=-2) + closes(9, first=5)
    step = math.log(2)
    expected = [
        (EVE, 1, step, step, step),
        (DAY, 2, 2 * step, math.sqrt(2) * step, 2 * step),
    ]
    columns = "trade_date return_count realised_vol vol_per_second largest_move"
    check("realised_volatility", expected, columns, ticks=ticks)


def test_close_equal_to_moving_average_does_not_count_as_above(check):
    ticks = closes(*[10] * 30, 10 + 1e-9, 10 + 1e-7, 40, 10)
    check(
        "average_crossovers",
        [(at(32), "up"), (at(34), "down")],
        "bar_ts direction",
        ticks=ticks,
    )


def test_trade_at_exactly_four_standard_deviations_is_within_band(check):
    stddev = math.sqrt(30 / 29)
    ticks = closes(*[9, 11] * 15) + [
        make_tick(30, 10 + z * stddev) for z in (4, 4.00001, -5, -5)
    ]
    ticks += closes(*[10] * 30, 99, symbol="BBB")
    check("off_band_trades", [(-5.0,), (-5.0,), (4.00001,)], "z_score", ticks=ticks)


def test_max_drawdown_breaks_ties_by_earliest_trough_and_peak(check):
    ticks = closes(8, 8, 4, 0, 16, 8) + closes(1, 2, symbol="BBB")
    expected = [
        ("AAA", 0.5, at(1), 8.0, at(3), 4.0),
        ("BBB", 0.0, at(1), 1.0, at(1), 1.0),
    ]
    columns = "symbol drawdown peak_ts peak_close trough_ts trough_close"
    check("max_drawdown", expected, columns, ticks=ticks)


def test_minute_grid_forward_fills_prices_over_minutes_with_listed_trades(check):
    ticks = [make_tick(1, 6.0, trade_id=1), make_tick(1, 5.0, trade_id=2, symbol="aaa")]
    ticks += [make_tick(60, symbol="CCC"), make_tick(120, 7.0, symbol="BBB")]
    expected = [
        ("AAA", at(60), 2, 2.0, 5.0),
        ("AAA", at(180), 0, 0.0, 5.0),
        ("BBB", at(60), 0, 0.0, None),
        ("BBB", at(180), 1, 1.0, 7.0),
    ]
    check(
        "universe_minute_grid",
        expected,
        "symbol event_ts trades vol last_price",
        ticks=ticks,
    )


def test_coverage_runs_span_midnight_and_single_bar_is_in_thirty_windows(check):
    ticks = (
        closes(*[1] * 31, first=-15) + closes(1, first=20) * 2 + closes(1, symbol="BBB")
    )
    expected = [("AAA", 32, 2, 31, 4, 65, 2), ("BBB", 1, 1, 1, 0, 30, 0)]
    columns = "symbol bars runs longest_run longest_gap windows complete_windows"
    check("window_coverage", expected, columns, ticks=ticks)


def test_tick_is_late_once_allowed_lateness_is_reached(check):
    messages = [
        make_tick(0),
        make_tick(5.999),
        make_tick(0.5),
        make_tick(6),
        make_tick(0.9),
        make_tick(4.2),
        make_tick(5.5),
    ]
    expected = [(0, 4, 3, 1), (1, 3, 2, 1), (5, 1, 1, 0), (30, 0, 0, 0), (120, 0, 0, 0)]
    columns = "allowance_seconds late_ticks bars_hit bars_lost"
    check("lateness_tradeoff", expected, columns, tick_records=messages)


def test_revision_is_counted_when_bar_differs_from_previous_record(check):
    messages = [
        bar(1, 5.0),
        bar(1, 5.0),
        bar(1, 6.0),
        bar(1, 5.0),
        bar(1, 5.0, vol=None),
    ]
    messages += [bar(9, 1.0), bar(9, 2.0)]
    columns = "records bars revisions resends close_changed max_settle_ms"
    check("bar_revision_stats", [(7, 2, 4, 1, 1, 3000)], columns, bar_records=messages)


def test_feed_health_flags_latency_over_five_seconds_and_resets_stalls_at_midnight(
    check,
):
    payloads = {-50: "ping", -0.0005: make_exchange_payload(make_tick(0))}
    payloads |= dict.fromkeys([0, 5.0009, 5.001], make_exchange_payload(make_tick(0)))
    frames = [
        (n, "Aaa", at(second), payload)
        for n, (second, payload) in enumerate(payloads.items())
    ]
    expected = [("aaa", EVE, 2, 1, 0, 1, 49_999), ("aaa", DAY, 3, 0, 1, 0, 5000)]
    columns = "subscription feed_date frames bad_frames slow_frames early_frames longest_stall_ms"
    check("feed_health", expected, columns, trade_frames=frames)


def test_deduplication_keeps_earliest_ingested_trade_then_lowest_price(check):
    ticks = [
        make_tick(0, 1.0, ingest_time=None),
        make_tick(0, 3.0),
        make_tick(0, 2.0),
        make_tick(0, symbol="aaa"),
    ]
    ticks += [make_tick(1), make_tick(1, ingest_time=epoch_ms(9))]
    expected = [("AAA", 2.0, 3, True), ("AAA", 10.0, 2, False), ("aaa", 10.0, 1, False)]
    check("dedupe_trades", expected, "symbol price copies conflicting", ticks=ticks)


def test_trade_count_bars_split_tied_trades_and_span_midnight(check):
    ticks = closes(*[5] * 99, first=-99) + [
        make_tick(0, 1.0, trade_id=2),
        make_tick(90_000, 4.0),
    ]
    ticks += [
        make_tick(0, 9.0, trade_id=1, quantity=quantity) for quantity in (3.0, 2.0)
    ]
    expected = [
        (1, 100, at(-99), at(0), 5.0, 9.0, 101.0),
        (2, 3, at(0), at(90_000), 9.0, 4.0, 5.0),
    ]
    columns = "bar_no trades first_ts last_ts open close vol"
    check("trade_count_bars", expected, columns, ticks=ticks)


def test_request_snapshot_uses_records_published_at_or_before_request_time(check):
    requests = [
        *[(1, at(0.999), "timer", None, ["aaa", "AAA", None])] * 2,
        (2, at(1), "refresh", True, ["AAA"]),
        (3, at(9), "timer", True, ["AAA"]),
        (4, at(9), None, False, ["AAA", "CCC"]),
    ]
    check(
        "request_snapshots",
        [
            (1, "AAA", 1.0, 7.0),
            *((n, "AAA", 2.0, None) for n in (2, 4)),
            (4, "CCC", None, None),
        ],
        "request_id symbol last_close next_forecast",
        view_requests=requests,
        bar_records=[bar(5, 1.0), bar(5, 2.0), bar(4, 3.0), bar(5, symbol="CCC")],
        forecast_records=[make_forecast(5, [7.0]), make_forecast(6, [])],
    )


@pytest.mark.parametrize(
    ("symbol", "expected"),
    [
        ("aaa", [("AAA", 2, 1, True, at(1), True), ("BBB", 0, 0, False, None, True)]),
        ("CCC", [("AAA", 0, 0, False, None, False), ("BBB", 0, 0, False, None, False)]),
    ],
)
def test_data_availability_counts_only_valid_records_of_listed_symbols(
    check, symbol, expected
):
    check(
        "data_availability",
        expected,
        "symbol bar_count forecast_count has_data last_arrival_ts any_data",
        bar_records=[*[bar(1, symbol=symbol)] * 2, bar(2, None)],
        forecast_records=[make_forecast(1, [], symbol=symbol), make_forecast(1, None)],
    )


def test_symbol_snapshot_contains_latest_hundred_bars_and_any_forecast(check):
    check(
        "symbol_snapshot",
        [
            ("AAA", [0.5, *map(float, range(2, 101))], None),
            ("BBB", [], [None, math.nan]),
        ],
        "symbol closes forecast_values",
        bar_records=[*(bar(n, float(n)) for n in range(100, -1, -1)), bar(1, 0.5)],
        forecast_records=[
            make_forecast(n, [None, "NaN"][:n], symbol="BBB") for n in (2, 1)
        ],
    )


def test_chart_forecast_points_start_after_forecast_time_and_require_a_bar(check):
    forecast_points = [("Forecast", at(3), None, 4.0), ("Forecast", at(4), None, None)]
    check(
        "chart_series",
        [("Actual", at(1), 2.0, None), *forecast_points],
        "series t close forecast_value",
        bar_records=[bar(1, 1.0), bar(1, 2.0)],
        forecast_records=[
            make_forecast(2, [4.0, None]),
            make_forecast(2, [1.0], symbol="BBB"),
        ],
    )


def test_forecast_accuracy_requires_finite_value_matching_bar_and_baseline(check):
    check(
        "forecast_accuracy",
        [(1, 2, 2.0, math.sqrt(5), 3.0), (2, 1, 6.0, 6.0, 6.0)],
        "step scored mae rmse naive_mae",
        bar_records=[
            bar(1, 10.0),
            bar(2, 99.0),
            bar(2, 12.0),
            bar(3, 16.0),
            bar(4, 1.0),
        ],
        forecast_records=[
            make_forecast(1, [1]),
            make_forecast(2, [13, 10]),
            make_forecast(3, [13, "NaN"]),
        ],
    )


def test_error_bands_round_percentile_ranks_up(check):
    check(
        "forecast_error_bands",
        [(1, 10, 0.05, 0.08, 0.1)],
        "step scored band_50 band_80 band_95",
        bar_records=[bar(n, 100.0 if n else 0.0) for n in range(11)],
        forecast_records=[make_forecast(n, [100.0 + n * (-1) ** n]) for n in range(11)],
    )


def test_backtest_skips_trade_when_forecast_equals_entry_price(check):
    predictions = [11.0, 20.0, 1.0, 9.0, 99.0]
    check(
        "forecast_trading_backtest",
        [(4, 2, 1, 1.5, 0.2)],
        "trades wins losses gross_gain gross_loss",
        bar_records=[
            bar(n, close) for n, close in enumerate([10.0, 20.0, 10.0, 5.0, 5.0, 4.0])
        ],
        forecast_records=[
            make_forecast(n, [value]) for n, value in enumerate(predictions, 1)
        ],
    )


def test_forecast_is_assigned_to_first_matching_category(check):
    forecast_values = [
        [1.0] * 30,
        [],
        ["NaN"],
        [1.0] * 29,
        [1.0] * 30,
        [1.0] * 29 + [2.0],
    ]
    check(
        "forecast_failure_rates",
        [(EVE, 0, 0, 0, 1, 0, 0.0), (DAY, 1, 1, 1, 1, 1, 0.6)],
        "forecast_date empty_count failed_count wrong_size_count flat_count moving_count "
        "failure_rate",
        forecast_records=[
            make_forecast(n, values) for n, values in enumerate(forecast_values, -1)
        ],
    )


def test_history_audit_reports_first_failed_check(check):
    def make_history(end: int) -> list[float]:
        return [float(n) for n in range(end - 30, end)]

    histories = {
        29: make_history(29),
        30: make_history(30),
        31: make_history(31)[::-1],
        32: make_history(31),
        33: None,
    }
    statuses = ["bars_missing", "ok", "reordered", "different", "wrong_size"]
    check(
        "audit_published_histories",
        list(
            zip(map(at, histories), [30, 30, 30, 30, 0], [29, 30, 30, 30, 29], statuses)
        ),
        "forecast_ts history_size bars_found status",
        bar_records=[bar(n, float(n)) for n in range(32)],
        forecast_records=[
            make_forecast(n, [], past_30=history) for n, history in histories.items()
        ],
    )
