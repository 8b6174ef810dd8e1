"""Test approximate and model-based queries against exact results and brute-force references."""

import json
import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.compare import assert_tables_equal, is_close
from tickloom.models.arima import forecast_batch
from tickloom.models.outliers import replace_outliers
from tickloom.operators.forecasting import with_arima_forecast
from tickloom.plans.catalog import QUERIES
from tickloom.plans.sql import step
from tickloom.schemas import TICK_FIELDS


@pytest.fixture
def run(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir).toArrow()


@pytest.fixture
def truth(sql):
    return lambda name: sql(step(name))


def index_by_key(table, *key_columns):
    rows = {
        tuple(row[column] for column in key_columns): row for row in table.to_pylist()
    }
    assert len(rows) == table.num_rows > 0
    return rows


def pair_rows_by_key(result, reference, *key_columns):
    """Return (actual, expected) row pairs matched by key. Both tables must have the same keys."""
    actual = index_by_key(result, *key_columns)
    expected = index_by_key(reference, *key_columns)
    assert actual.keys() == expected.keys()
    return [(actual[key], expected[key]) for key in actual]


def assert_plausible_forecasts(histories, forecasts):
    """Assert forecasts are finite, deterministic, flat for flat input, and mostly near its range."""
    seen, within_bounds = {}, []
    for history, forecast in zip(histories, forecasts):
        assert len(forecast) == 30 and np.isfinite(forecast).all()
        assert seen.setdefault(tuple(history), forecast) == forecast
        low, high = min(history), max(history)
        assert low < high or forecast == [low] * 30
        within_bounds.append(2 * low - high <= forecast[0] <= 2 * high - low)
    assert np.mean(within_bounds) >= 0.95


def assert_error_near_naive_baseline(result, closes):
    next_bars = index_by_key(closes, "symbol", "event_ts")
    errors = [
        abs(
            np.array([row["forecast"][0], row["past_30"][-1]]) / next_bars[key]["close"]
            - 1
        )
        for key, row in index_by_key(result, "symbol", "event_ts").items()
        if key in next_bars and next_bars[key]["close"] > 0
    ]
    model_error, naive_error = np.median(errors, axis=0)
    assert model_error <= 1.5 * naive_error


def assert_one_step_forecasts(actual: dict, closes: dict):
    """Assert each value is the one-step forecast from the 30 closes ending at its (symbol, time)."""
    second = timedelta(seconds=1)
    histories = np.array(
        [[closes[s, t - lag * second] for lag in range(29, -1, -1)] for s, t in actual]
    )
    lengths = np.full(len(actual), 30)
    expected, _ = forecast_batch(replace_outliers(histories, lengths), lengths, 1)
    assert list(actual.values()) == pytest.approx(expected[:, 0], rel=1e-6)


def test_encoded_tick_records_round_trip(run, truth):
    result = run("encode_tick_records")
    assert_tables_equal(result.drop(["record_value"]), truth("keyed_ticks"))
    for row in result.to_pylist():
        non_null_fields = {
            field: row[field] for field in TICK_FIELDS if row[field] is not None
        }
        assert json.loads(row["record_value"]) == non_null_fields


def test_latest_window_forecasts_match_backfill(run):
    backfilled = run("backfill_forecasts").sort_by("event_ts")
    latest_indices = {
        symbol: i for i, symbol in enumerate(backfilled["symbol"].to_pylist())
    }
    assert_tables_equal(
        run("newest_window_forecasts"), backfilled.take(list(latest_indices.values()))
    )


def test_stream_produces_bars_views_and_forecasts_for_selected_symbols(run, truth):
    result = run("stream_chosen_symbols")
    assert_tables_equal(result.drop(["next_forecast"]), truth("chosen_bars"))
    assert result["next_forecast"].is_null() == result["sma_30"].is_null()
    bars = index_by_key(result, "symbol", "event_ts")
    actual = {
        key: row["next_forecast"]
        for key, row in bars.items()
        if row["sma_30"] is not None
    }
    assert_one_step_forecasts(actual, {key: row["close"] for key, row in bars.items()})


def test_catch_up_drops_only_late_trades(run, truth):
    result = run("stream_feed_catch_up")
    assert_tables_equal(result.drop(["kept"]), truth("fed_trades"))
    assert all(
        r["fed"] - r["overdue"] <= r["kept"] <= r["fed"] for r in result.to_pylist()
    )


def test_fit_failure_log_contains_only_invalid_histories(run, truth):
    invalid_histories = truth("history_statuses").filter(
        pc.field("input_status") != "ok"
    )
    for row, source in pair_rows_by_key(
        run("stream_fit_failures"), invalid_histories, "history_id"
    ):
        assert (row["points"], row["forecast_status"]) == (
            source["points"],
            source["input_status"],
        )
        assert row["message"]


def test_feed_to_dashboard_matches_reference(run, truth):
    result = run("feed_to_dashboard")
    assert_tables_equal(result.drop(["next_forecast"]), truth("feed_summary"))
    assert result["next_forecast"].is_null() == result["forecast_ts"].is_null()
    actual = {
        (row["symbol"], row["forecast_ts"] - timedelta(seconds=1)): row["next_forecast"]
        for row in result.drop_null().to_pylist()
    }
    bars = index_by_key(truth("feed_closes"), "symbol", "event_ts")
    assert_one_step_forecasts(actual, {key: row["close"] for key, row in bars.items()})


def test_forecasts_valid_histories_and_rejects_invalid_ones(run, truth):
    histories, forecasts = [], []
    for row, source in pair_rows_by_key(
        run("forecast_histories"), truth("history_statuses"), "history_id"
    ):
        status = source["input_status"]
        assert (row["points"], row["input_status"]) == (source["points"], status)
        if status == "ok":
            histories.append(source["past_values"])
            forecasts.append(row["forecast"])
        else:
            assert is_close(
                row["forecast"], [] if status == "missing" else [math.nan] * 30
            )
    assert_plausible_forecasts(histories, forecasts)


def test_arima_beats_naive_baseline_on_holdout_set(run, truth):
    outcomes = Counter()
    for row, source in pair_rows_by_key(
        run("arima_holdout_scores"), truth("holdout_histories"), "history_id"
    ):
        values = np.array(source["past_values"])
        assert row["held_out"] == values[-5:].tolist()
        assert row["naive_mae"] == pytest.approx(abs(values[-5:] - values[-6]).mean())
        assert row["arima_mae"] == pytest.approx(
            abs(values[-5:] - row["predicted"]).mean()
        )
        outcomes[np.sign(row["naive_mae"] - row["arima_mae"])] += 1
    assert outcomes[1] > outcomes[-1]


def test_seasonal_model_beats_naive_baseline_on_holdout_hour(spark, sample_dir):
    scores = QUERIES["seasonal_holdout_scores"](spark, sample_dir).toArrow().to_pandas()
    assert (scores["model_error"] / scores["naive_error"]).median() < 0.75
    assert scores["coverage"].mean() >= 0.85


def test_latency_quantiles_are_within_rank_error_bound(run, truth):
    for row, exact in pair_rows_by_key(
        run("approx_latency_quantiles"), truth("sorted_delays"), "symbol"
    ):
        values = np.array(exact["delays"])
        assert (row["ticks"], row["max_ms"]) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            ranks = np.flatnonzero(values == row[f"p{percentile}_ms"]) + 1
            assert (
                abs(ranks - percentile / 100 * len(values)).min()
                <= 0.001 * len(values) + 1
            )
