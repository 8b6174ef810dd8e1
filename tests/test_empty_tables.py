"""Test that queries with data-dependent logic handle empty input tables."""

import pytest

from tests.builders import write
from tickloom.plans.catalog import QUERIES
from tickloom.plans.inputs import SCHEMAS

EXPECTED_ROW_COUNTS = {
    "approx_distinct_trades": 1,
    "backfill_forecasts": 0,
    "correlated_symbol_groups": 0,
    "feed_to_dashboard": 0,
    "forecast_error_bands": 0,
    "ingest_capped_run": 0,
    "next_move_classifier": 0,
    "repair_stale_forecasts": 0,
    "return_autoregression": 6,
    "stream_chosen_symbols": 0,
    "stream_feed_catch_up": 0,
    "stream_fit_failures": 0,
    "stream_tail_results": 0,
    "upsert_bar_table": 0,
    "volatility_regimes": 0,
}


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_query_runs_on_empty_tables(spark, tmp_path, name):
    for table, schema in SCHEMAS.items():
        write(tmp_path / f"{table}.parquet", schema, [])
    assert (
        len(QUERIES[name](spark, str(tmp_path)).collect()) == EXPECTED_ROW_COUNTS[name]
    )
