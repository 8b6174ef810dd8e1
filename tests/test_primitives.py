"""Compare skew-resistant primitives with the naive implementations they replace."""

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows, make_series_df
from tests.compare import assert_tables_equal
from tickloom.functions.times import bar_index
from tickloom.operators import ranking, scans
from tickloom.operators.components import connected_components
from tickloom.operators.joins import Lookup, bitmap_filter


@pytest.fixture
def skewed(spark):
    """Return a DataFrame dominated by one hot key, about half of whose rows share one value."""
    rng = Random(1)
    rows = [("hot", rng.choice([0.0, rng.lognormvariate(0, 9)])) for _ in range(3000)]
    rows += [
        ("odd", value) for value in (-math.inf, -1e308, 5e-324, 1e308, math.inf) * 5
    ]
    return make_df(spark, "key string, value double", [*rows, ("lone", 2.0)])


def test_bounded_windows_match_per_symbol_window(spark):
    rng = Random(2)
    closes = {
        second: rng.random() for second in range(-3000, 3000) if rng.random() < 0.9
    }
    bars_df = make_series_df(spark, {"AAA": closes, "BBB": {-1: 1, 0: 2}})

    def build_rolling_sum(window):
        return {"total": F.sum("close").over(window.rangeBetween(-40, 3))}

    expected_df = bars_df.withColumns(
        build_rolling_sum(Window.partitionBy("symbol").orderBy(bar_index()))
    )
    assert_tables_equal(
        scans.with_bounded_windows(bars_df, build_rolling_sum, behind=40, ahead=3),
        expected_df,
    )


@pytest.mark.parametrize("blocks", [(7,), (4, 5)])
def test_running_max_matches_per_group_window(spark, blocks):
    rng = Random(3)
    rows = [
        (
            rng.choice("ab"),
            position,
            rng.choice([None, position + rng.randint(-50, 50)]),
        )
        for position in rng.sample(range(-500, 500), 300)
    ]
    df = make_df(spark, "key string, place bigint, value bigint", rows)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_tables_equal(
        scans.running_max(
            df, ["key"], F.col("place"), {"best": F.col("value")}, blocks
        ),
        df.withColumn("best", F.max("value").over(preceding_window)),
    )


def test_row_numbers_and_top_rows_match_per_group_window(skewed):
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_sorted_rows(
        ranking.number_rows(skewed, ["key"], ["value"], "n")
    ) == collect_sorted_rows(expected_df)
    top_df = ranking.top_rows(skewed, ["key"], ["value"], 1700, "n")
    assert collect_sorted_rows(top_df) == collect_sorted_rows(
        expected_df.filter("n <= 1700")
    )


@pytest.mark.parametrize("block_rows", [1000, 20])
def test_row_numbering_is_consistent_for_regular_and_skewed_blocks(spark, block_rows):
    times_by_key = {"a": [*range(-25, 25), *[7] * 60], "b": [3, 900]}
    rows = [(key, time) for key, times in times_by_key.items() for time in times]
    df = make_df(spark, "key string, time bigint", rows)
    numbered_df = ranking.number_in_blocks(df, ["key"], ["time"], "n", 10, block_rows)
    expected = [
        (key, t, n)
        for key, times in times_by_key.items()
        for n, t in enumerate(sorted(times), 1)
    ]
    assert collect_sorted_rows(numbered_df) == expected


def test_quantiles_are_exact_across_multiple_passes(skewed):
    quantiles_df = ranking.exact_quantiles(
        skewed, ["key"], "value", [1, 50, 80, 100], sortable_rows=8
    )
    expected = []
    for key in ("hot", "lone", "odd"):
        values = [
            value
            for (value,) in collect_sorted_rows(
                skewed.filter(F.col("key") == key), "value"
            )
        ]
        ranks = {
            percentile: -(-percentile * len(values) // 100)
            for percentile in (1, 50, 80, 100)
        }
        expected += [
            (key, percentile, len(values), values[rank - 1])
            for percentile, rank in ranks.items()
        ]
    assert collect_sorted_rows(quantiles_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_standard_join(spark, skewed, how):
    lookup_df = make_df(
        spark, "key string, name string", [("hot", "x"), ("hot", "y"), ("none", None)]
    )
    salted_df = Lookup(lookup_df, max_bytes=0).join(skewed, ["key"], how)
    assert_tables_equal(salted_df, skewed.join(lookup_df, "key", how))
    plan = salted_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan


def test_bitmap_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bitmap_filter(spark.range(200_000), spark.range(0, 200_000, 10))
    match_count, total_count = filtered_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count("*")
    ).first()
    assert match_count == 20_000 and total_count < 20_500


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(4).sample(range(100, 160), 60)
    edges = [*zip(path_nodes, path_nodes[1:]), *[(50, leaf) for leaf in range(10, 50)]]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    roots = dict(
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
    )
    expected = (
        {2: 1, 3: 1}
        | dict.fromkeys(range(11, 51), 10)
        | dict.fromkeys(range(101, 160), 100)
    )
    assert roots == expected
