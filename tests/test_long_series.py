"""Compare blockwise operators with sequential reference implementations on multi-block series."""

from itertools import combinations, pairwise

import numpy as np
import pytest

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
from tickloom.analytics.correlation import return_correlations
from tickloom.analytics.quality import trade_id_gaps
from tickloom.analytics.trends import exponential_average, price_move_events


@pytest.fixture(scope="module")
def closes():
    rng = np.random.default_rng(5)
    steps = np.arange(7000)
    price_patterns = {
        "wandering": 100 * np.exp(rng.normal(0, 2e-4, 7000).cumsum()),
        "creeping": 100 + 3e-5 * steps,
        "on the limit": np.where(steps % 2, 100.1, 100.0),
        "zigzag": 100 + 0.15 * np.abs(steps % 40 / 20 - 1),
        "spiky": rng.choice([1e-4, 5e3, 0, -1], 7000, p=[0.994, 0.002, 0.002, 0.002]),
    }
    dense = {
        name: dict(zip(steps - 100, values)) for name, values in price_patterns.items()
    }
    sparse = dict(zip(steps[:300] * 1500, price_patterns["wandering"][::20]))
    return dense | {"thin": sparse, "lone": {0: 1}}


@pytest.mark.parametrize("span", [30, 2])
def test_exponential_average_matches_recurrence(spark, closes, span):
    expected = []
    for symbol, points in sorted(closes.items()):
        average = None
        for second, close in points.items():
            average = (
                close
                if average is None
                else (2 * close + (span - 1) * average) / (span + 1)
            )
            expected.append((symbol, at(second), float(close), float(average)))
    assert is_close(
        collect_sorted_rows(exponential_average(make_series_df(spark, closes), span)),
        expected,
    )


def test_price_move_events_match_sequential_scan_per_symbol(spark, closes):
    expected = []
    for symbol, points in sorted(closes.items()):
        positive_closes = [
            (second, close) for second, close in points.items() if close > 0
        ]
        anchor_price = positive_closes[0][1]
        event_count = 0
        for second, close in positive_closes:
            change = (close - anchor_price) / anchor_price
            if abs(change) > 0.001 + 1e-12:
                event_count += 1
                expected.append(
                    (symbol, event_count, at(second), anchor_price, close, change)
                )
                anchor_price = close
    assert (
        collect_sorted_rows(price_move_events(make_series_df(spark, closes)))
        == expected
    )


def test_trade_id_gaps_match_sorted_ids_at_bitmap_word_boundaries(spark):
    near_zero = set(range(-130, 400)) - {
        -65,
        -64,
        -1,
        63,
        128,
        *range(192, 256),
        257,
        318,
    }
    ids = sorted({-(2**63), -(2**62), *near_zero, 2**63 - 3, 2**63 - 1})
    ticks_df = make_df(
        spark,
        schemas.TICK,
        [make_tick(time, trade_id=id) for id in ids for time in (1, 2)],
    )
    assert collect_sorted_rows(trade_id_gaps(ticks_df)) == [
        ("AAA", low + 1, high - 1, high - low - 1, at(2), at(1))
        for low, high in pairwise(ids)
        if high - low > 1
    ]


@pytest.mark.parametrize("tile_size", [256, 2])
def test_correlations_match_pairwise_pearson_for_any_tile_size(spark, tile_size):
    rng = np.random.default_rng(6)
    market_returns = dict(zip(range(-6000, 6000, 20), rng.normal(0, 1e-4, 600)))
    returns = {
        f"S{n}": {
            second: n * 1e-3 + (n - 2) * ret + rng.normal(0, 1e-4)
            for second, ret in market_returns.items()
            if rng.random() < 0.6
        }
        for n in range(5)
    }
    returns["rare"] = dict(list(market_returns.items())[:29])
    returns["early"] = {
        second: ret for second, ret in market_returns.items() if second < 100
    }
    returns["steady early"] = {
        s: 0.1 if s < 100 else ret for s, ret in market_returns.items()
    }

    expected = []
    for a, b in combinations(sorted(returns), 2):
        overlap = returns[a].keys() & returns[b].keys()
        aligned = np.array(
            [[returns[symbol][second] for second in overlap] for symbol in (a, b)]
        )
        if len(overlap) >= 30:
            pearson = (
                np.corrcoef(aligned)[0, 1] if np.ptp(aligned, axis=1).all() else None
            )
            expected.append((a, b, len(overlap), pearson))
    assert any(row[3] is None for row in expected)
    result_df = return_correlations(
        make_series_df(spark, returns, RETURNS_SCHEMA), tile_size=tile_size
    )
    assert is_close(collect_sorted_rows(result_df), expected)
