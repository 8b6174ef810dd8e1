"""Test bar aggregation and rolling features against hand-computed results."""

import math

import pytest

from tests.builders import at, make_df, collect_sorted_rows, make_series_df, make_tick
from tests.compare import is_close
from tickloom import schemas
from tickloom.operators import bars, features
from tickloom.operators.forecasting import baseline_windows, drift_forecast
from tickloom.operators.views import forecast_timeline
from tickloom.settings import AnalysisConfig


def make_ramp_ticks(spark, without=None, spacing=1):
    rows = [make_tick(i * spacing, 100_000.0 + i) for i in range(40) if i != without]
    return make_df(spark, schemas.TICK, rows)


def test_open_and_close_use_exchange_order_not_row_order(spark):
    trades = [
        (0.9, 4, 11.0, 1.0),
        (0.1, 2, 12.0, 2.0),
        (0.1, 1, 10.0, 3.0),
        (0.5, 3, 9.0, 4.0),
    ]
    rows = [
        make_tick(time, price, trade_id=id, quantity=size)
        for time, id, price, size in trades
    ]
    ticks = make_df(spark, schemas.TICK, [*rows, make_tick(1, 7.0)])
    assert collect_sorted_rows(bars.ohlcv_bars(ticks)) == [
        ("AAA", at(1), 10.0, 12.0, 9.0, 11.0, 10.0, 4),
        ("AAA", at(2), 7.0, 7.0, 7.0, 7.0, 1.0, 1),
    ]


def test_forty_second_ramp_produces_eleven_windows(spark):
    closes = [100_000.0 + i for i in range(40)]
    expected = [
        (
            "AAA",
            at(31 + j),
            at(30 + j),
            closes[j : j + 30],
            100_014.5 + j,
            math.sqrt(77.5),
        )
        for j in range(11)
    ]
    assert is_close(
        collect_sorted_rows(
            features.rolling_features(bars.closing_bars(make_ramp_ticks(spark)))
        ),
        expected,
    )


@pytest.mark.parametrize(("silent_second", "windows"), [(35, 6), (20, 0)])
def test_windows_spanning_a_gap_are_dropped(spark, silent_second, windows):
    closes = bars.closing_bars(make_ramp_ticks(spark, without=silent_second))
    assert features.rolling_features(closes).count() == windows


def test_windows_are_independent_of_bar_size(spark):
    windows = baseline_windows(
        make_ramp_ticks(spark, spacing=43_200), bar_seconds=43_200
    )
    assert collect_sorted_rows(windows, "event_ts", "next_forecast") == [
        (at((31 + j) * 43_200), 100_030.0 + j) for j in range(11)
    ]


@pytest.mark.parametrize(
    ("anchor", "first_point"), [("event_ts", 32), ("last_bar_ts", 31)]
)
def test_timeline_starts_one_bar_after_anchor(spark, anchor, first_point):
    windows = features.rolling_features(bars.closing_bars(make_ramp_ticks(spark)))
    forecasts = windows.withColumn("forecast", drift_forecast(windows.past_30))
    timeline = collect_sorted_rows(forecast_timeline(forecasts, anchor=anchor))
    assert timeline[0] == ("AAA", at(31), 1, at(first_point), 100_030.0)


def test_constant_closes_have_exactly_zero_volatility(spark):
    constant_closes = make_series_df(spark, {"AAA": dict.fromkeys(range(-15, 15), 0.1)})
    assert collect_sorted_rows(
        features.rolling_features(constant_closes), "vol_30"
    ) == [(0.0,)]


def test_only_gaps_up_to_max_gap_are_forward_filled(spark):
    filled = features.fill_gaps(
        make_series_df(spark, {"AAA": {-2: 1, 1: 2, 5: 3}}), max_gap=2
    )
    assert collect_sorted_rows(filled, "event_ts", "close", "is_filler") == [
        (at(-2), 1.0, False),
        (at(-1), 1.0, True),
        (at(0), 1.0, True),
        (at(1), 2.0, False),
        (at(5), 3.0, False),
    ]


def test_roll_up_to_non_nested_sizes_matches_direct_aggregation(spark):
    candles = bars.roll_up(bars.ohlcv_bars(make_ramp_ticks(spark)), sizes=(6, 10))
    for size in (6, 10):
        expected = collect_sorted_rows(
            bars.ohlcv_bars(make_ramp_ticks(spark), size), *schemas.BAR_FIELDS
        )
        assert (
            collect_sorted_rows(
                candles.filter(f"bar_seconds = {size}"), *schemas.BAR_FIELDS
            )
            == expected
        )


@pytest.mark.parametrize(
    "setting", ["bar_seconds", "lookback", "horizon", "lateness_seconds"]
)
def test_config_rejects_negative_values(setting):
    with pytest.raises(ValueError, match=setting):
        AnalysisConfig(**{setting: -1})
