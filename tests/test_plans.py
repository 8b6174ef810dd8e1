"""Tests for physical plan properties that determine cost at scale but do not show in results."""

import re

import pytest

from tickloom.plans.catalog import QUERIES
from tickloom.plans.inputs import SymbolSelection


@pytest.fixture
def plan_of(spark, awkward_dir):
    def get_final_plan(name, symbols=None):
        result_df = QUERIES[name](spark, SymbolSelection(awkward_dir, symbols))
        result_df.collect()
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return plan.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("drift_forecasts", 0),
        ("decode_ticks", 0),
        ("ohlcv_bars", 1),
        ("rolling_features", 2),
    ],
)
def test_core_queries_avoid_python_udfs_and_extra_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("Exchange ") == shuffles
    assert "Python" not in plan and "SinglePartition" not in plan


def test_bars_push_down_filters_and_partially_aggregate_before_shuffle(plan_of):
    pre_shuffle_plan = plan_of("ohlcv_bars").partition("Exchange ")[2]
    assert (
        "partial_" in pre_shuffle_plan
        and "PushedFilters: [IsNotNull(" in pre_shuffle_plan
    )
    assert "ingest_time" not in pre_shuffle_plan


@pytest.mark.parametrize(
    ("name", "topics"),
    [
        ("decode_ticks", 1),
        ("feed_health", 1),
        ("forecast_accuracy", 2),
        ("request_snapshots", 2),
    ],
)
def test_each_message_is_parsed_once(plan_of, name, topics):
    assert plan_of(name).count("from_json(") == topics


@pytest.mark.parametrize(
    "name",
    ["max_drawdown", "window_coverage", "exponential_average", "price_move_events"],
)
def test_blockwise_scans_read_archive_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_gap_timestamp_lookup_prefilters_ticks_before_shuffle(plan_of):
    lines = plan_of("trade_id_gaps").splitlines()
    [scan_index] = [
        n for n, line in enumerate(lines) if "FileScan" in line and "event_time" in line
    ]
    next_exchange_or_join = next(
        line for line in lines[scan_index::-1] if re.search("Exchange|Join", line)
    )
    assert "BroadcastHashJoin [_word" in next_exchange_or_join


def test_each_window_is_fitted_once(plan_of):
    assert plan_of("arima_walk_forward").count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name", ["rolling_features", "feed_health", "bar_revision_stats"]
)
def test_symbol_filter_is_applied_before_first_shuffle(plan_of, name):
    assert "AAA" in plan_of(name, symbols=("aaa",)).rpartition("Exchange ")[2]


def test_query_does_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    QUERIES["ohlcv_bars"](session, awkward_dir)
    assert session.conf.getAll == original_conf
