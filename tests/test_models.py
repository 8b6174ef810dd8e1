"""Tests for models on series with known structure and on series that cannot be fitted."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    RETURNS_SCHEMA,
    at,
    make_df,
    collect_sorted_rows,
    make_series_df,
    make_tick,
)
from tests.compare import is_close
from tickloom import schemas
from tickloom.models import direction, regimes
from tickloom.models.arima import forecast_batch
from tickloom.models.autoregression import fit_autoregression
from tickloom.models.garch import fit_garch
from tickloom.models.outliers import replace_outliers
from tickloom.models.seasonal import seasonal_trend_forecast
from tickloom.operators import forecasting

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)


def fit(histories, horizon=30):
    matrix = np.array(histories, float)
    return forecast_batch(matrix, np.full(len(matrix), matrix.shape[1]), horizon)


@deterministic_settings
@given(st.floats(1e-4, 1e4), st.floats(-1e-3, 1), st.integers(10, 200))
def test_arima_extrapolates_linear_trend(start, relative_slope, length):
    trend = start * (1 + relative_slope * np.arange(length + 30))
    assert fit([trend[:length]])[0][0] == pytest.approx(trend[length:], rel=1e-6)


@deterministic_settings
@given(st.lists(st.floats(-1e12, 1e12), min_size=30, max_size=30))
def test_arima_forecast_is_finite_and_independent_of_other_batch_rows(history):
    other_histories = np.random.default_rng(0).normal(size=(5, 30)).cumsum(axis=1)
    standalone = fit([history])[0][0]
    batched = fit([*other_histories, history])[0][-1]
    assert np.isfinite(standalone).all() and (standalone == batched).all()


@pytest.mark.parametrize(
    ("ar", "d", "ma"),
    [([0.3], 0, []), ([], 1, []), ([], 1, [-0.6]), ([0.5, -0.4], 1, [])],
)
def test_arima_recovers_order_and_optimal_forecast_of_known_process(ar, d, ma):
    shocks = np.random.default_rng(7).normal(size=(200, 501))
    values = shocks.copy()
    for t in range(2, values.shape[1]):
        values[:, t] += sum(coef * values[:, t - lag] for lag, coef in enumerate(ar, 1))
        values[:, t] += sum(coef * shocks[:, t - lag] for lag, coef in enumerate(ma, 1))
    values = 100 + (values.cumsum(axis=1) if d else values)

    forecasts, orders = fit(values[:, :-1], horizon=1)
    unique_orders, counts = np.unique(orders, axis=0, return_counts=True)
    assert unique_orders[counts.argmax()].tolist() == [len(ar), d, len(ma)]
    optimal_forecasts = values[:, -1] - shocks[:, -1]
    assert np.median(abs(forecasts[:, 0] - optimal_forecasts)) < 0.1


def test_arima_with_cleaning_ignores_outliers_but_tracks_level_shift():
    trend = 100 + 0.01 * np.arange(31)
    with_outliers = trend[:30].copy()
    level_shifted = np.where(np.arange(30) < 18, 100.0, 150.0)
    with_outliers[[0, 11, 12, 28]] = 900.0, 0.0, -100.0, 5.0
    cleaned = replace_outliers(np.array([with_outliers, level_shifted]), np.full(2, 30))
    assert fit(cleaned, horizon=1)[0].ravel() == pytest.approx([100.3, 150], abs=0.02)


def test_periodic_spikes_are_preserved_unless_cleaning_is_enabled(spark):
    history = [100.0, 100.0, 100.0, 105.0, 100.0] * 6
    df = make_df(spark, "past_30 array<double>", [(history,)])
    [(raw_forecast,)], [(cleaned_forecast,)] = (
        collect_sorted_rows(
            forecasting.with_arima_forecast(df, clean=clean), "forecast"
        )
        for clean in (False, True)
    )
    assert (
        raw_forecast == pytest.approx(fit([history])[0][0])
        and cleaned_forecast == [100.0] * 30
    )
    assert np.mean(raw_forecast) == pytest.approx(101, abs=0.1)


def test_padding_does_not_change_forecast():
    random_walks = np.random.default_rng(3).normal(size=(50, 33)).cumsum(axis=1)
    padded, _ = forecast_batch(
        np.pad(random_walks, ((0, 0), (31, 0))), np.full(50, 33), 30
    )
    assert padded == pytest.approx(fit(random_walks)[0])


def test_fit_regimes_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(
        regimes,
        "_lloyd_pass",
        lambda _, centroids, __: [(x + 1, y) for x, y in centroids],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        regimes.fit_regimes(make_df(spark, "spread double, trend double", [(0.0, 0.0)]))


def test_arima_and_drift_handle_invalid_histories_consistently(spark):
    trend = [100 + 0.1 * i for i in range(30)]
    histories = [
        None,
        [],
        trend[:9],
        [*trend, None],
        [*trend, math.inf],
        trend,
        [5.0] * 10,
    ]
    df = make_df(spark, "id int, past_30 array<double>", list(enumerate(histories)))
    expected = list(enumerate([[], *[[math.nan] * 2] * 4, [103.0, 103.1], [5.0, 5.0]]))
    drift_df = df.withColumn(
        "forecast", forecasting.drift_forecast(df.past_30, horizon=2)
    )
    for result_df in (forecasting.with_arima_forecast(df, horizon=2), drift_df):
        assert is_close(collect_sorted_rows(result_df, "id", "forecast"), expected)


def test_overflow_fails_only_affected_row(spark):
    histories = [[1.7e308, -1.7e308] * 15, [2.0] * 30]
    df = make_df(spark, "id int, past_30 array<double>", list(enumerate(histories)))
    result_df = forecasting.with_arima_forecast(df, horizon=1)
    expected = [(0, [math.nan], None), (1, [2.0], {"p": 0, "d": 0, "q": 0})]
    assert is_close(
        collect_sorted_rows(result_df, "id", "forecast", "arima_order"), expected
    )


def test_solver_error_fails_only_affected_row(monkeypatch):
    def failing_forecast_batch(histories, lengths, horizon):
        if (histories == 3).any():
            raise np.linalg.LinAlgError
        return forecast_batch(histories, lengths, horizon)

    monkeypatch.setattr(forecasting, "forecast_batch", failing_forecast_batch)
    constant_histories = np.arange(1.0, 6.0)[:, None].repeat(32, axis=1)
    forecasts, _, errors = forecasting._fit_with_error_isolation(
        constant_histories, np.full(5, 32), 1
    )
    assert is_close(forecasts.ravel().tolist(), [1.0, 2.0, math.nan, 4.0, 5.0])
    assert [error is None for error in errors] == [True, True, False, True, True]


def test_garch_recovers_parameters_of_known_process(spark):
    variance, returns = 1.0, []
    for shock in np.random.default_rng(8).normal(size=20_000):
        returns.append(shock * math.sqrt(variance))
        variance = 0.05 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    returns_by_symbol = {"AAA": returns, "short": returns[:99], "flat": [0.0] * 200}
    df = make_series_df(
        spark,
        {symbol: dict(enumerate(r)) for symbol, r in returns_by_symbol.items()},
        RETURNS_SCHEMA,
    )
    assert collect_sorted_rows(fit_garch(df), "symbol", "alpha", "beta") == [
        ("AAA", 0.15, 0.8)
    ]


def test_seasonal_model_beats_naive_baseline_on_holdout(spark):
    rng = np.random.default_rng(9)
    seconds = np.arange(20_030)
    seasonality = 2e-3 * np.sin(math.tau * seconds / 60)
    closes = 50 * np.exp(
        2e-5 * seconds + seasonality + rng.normal(0, 2e-5, len(seconds)).cumsum()
    )
    train_seconds = [*np.flatnonzero(rng.random(19_999) < 0.5), 19_999]
    result_df = seasonal_trend_forecast(
        make_series_df(spark, {"AAA": {t: closes[t] for t in train_seconds}})
    )
    timestamps, forecasts = zip(*collect_sorted_rows(result_df, "t", "forecast_value"))
    assert list(timestamps) == [at(second) for second in seconds[20_000:]]
    holdout = closes[20_000:]
    assert abs(holdout - forecasts).mean() < 0.2 * abs(holdout - closes[19_999]).mean()


@pytest.mark.parametrize(
    "values", [[0.01] * 40, [0.01, -0.01] * 20, [0.3, 0.1, 0.4, 0.1, 0.5, 0.9]]
)
def test_autoregression_without_unique_solution_returns_null_coefficients(
    spark, values
):
    model_df = fit_autoregression(
        make_series_df(spark, {"AAA": dict(enumerate(values))}, RETURNS_SCHEMA)
    )
    assert collect_sorted_rows(model_df) == [
        (lag, None, len(values) - 5, None) for lag in range(6)
    ]


@pytest.mark.parametrize("spreads", [[0.1], [0.1, 2.0], [1.001, 1.002, 1.003]])
def test_regime_count_matches_distinct_points_up_to_three(spark, spreads):
    features_df = make_df(
        spark, "spread double, trend double", [(value, 0.3) for value in spreads * 3]
    )
    labelled_df = regimes.label_regimes(
        features_df, regimes.fit_regimes(features_df)
    ).distinct()
    expected = [(regime, spread, spread) for regime, spread in enumerate(spreads)]
    assert is_close(
        collect_sorted_rows(labelled_df, "regime", "spread", "centre_spread"), expected
    )


def test_window_with_stddev_overflow_does_not_affect_regime_centroids(spark):
    closes = {
        "AAA": dict.fromkeys(range(30), 5),
        "BBB": dict(enumerate([1e300, 1e-300] * 15)),
    }
    centroids_df = regimes.fit_regimes(
        regimes.compute_regime_features(make_series_df(spark, closes))
    )
    assert collect_sorted_rows(centroids_df) == [(0, 0.0, 0.0)]


def test_direction_features_have_no_lookahead_bias(spark):
    past_ticks = [
        make_tick(second / 2, 10.0 + second % 3, is_buyer_maker=second > 3)
        for second in range(8)
    ]

    def collect_examples(*future_ticks):
        examples_df = direction.build_direction_examples(
            make_df(spark, schemas.TICK, [*past_ticks, *future_ticks])
        )
        return collect_sorted_rows(
            examples_df.filter(examples_df.event_ts == at(4)),
            "went_up",
            *direction.FEATURES,
        )

    [up_row], [down_row] = collect_examples(make_tick(4, 99.0)), collect_examples(
        make_tick(4, 1.0), make_tick(5, 2.0)
    )
    assert (up_row[0], down_row[0]) == (True, False) and up_row[1:] == down_row[1:]
