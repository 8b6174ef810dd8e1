import math
import random

import pytest
from pyspark.sql import functions as F

from tickloom.llm.top_k import quantise, top_k_search


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    return df.withColumns(
        {name: F.lit(name) for name in ("query_id", "score", "slice", "copy")}
    )


def brute_force(queries, rows, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vec)), i)
            for i, vec in rows
            if i != query_id
        ]
        hits += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(hits)


def run_top_k_search(spark, queries, rows, k: int, **options) -> list[tuple]:
    result_df = top_k_search(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), k, **options
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    "largest, options", [(2, {"slices": 3, "head": 1, "block_rows": 40}), (2**28, {})]
)
def test_search_matches_brute_force(spark, largest, options):
    rng = random.Random(largest)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(7)]) for i in range(-20, 180)
    ]
    rows += [(200 + i, rows[0][1]) for i in range(100)]
    rows += [(400, [0] * 7), (404, []), (408, [largest, 1])]
    queries = [row for row in rows if row[0] % 4 == 0]
    edge_cases = [
        (None, [1] * 7),
        (500, None),
        (504, [1, None]),
        (508, [2**40]),
        rows[4],
        (400, [-1]),
    ]
    actual = run_top_k_search(
        spark, queries + edge_cases, rows + edge_cases, 5, **options
    )
    assert actual == brute_force(queries, rows, 5)


def test_fewer_than_k_candidates_with_negative_scores(spark):
    rows = [(1, [3, 1]), (2, [-1, -1]), (3, [-2, 1])]
    assert run_top_k_search(spark, rows[:1], rows, 5) == [(1, 1, 2, -4), (1, 2, 3, -5)]


def test_empty_corpus(spark):
    assert run_top_k_search(spark, [(1, [1])], [], 5) == []


def test_quantise_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = F.array(*map(F.lit, [0.999, -0.001, math.nan, math.inf, 1e30, None]))
    assert spark.range(1).select(quantise(values, 256)).first()[0] == [
        255,
        -1,
        *[None] * 4,
    ]
