import random
import re
import tracemalloc
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_docs_df, sort_rows, make_mixed_corpus, random_text
from tickloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tickloom.llm.set_skipping import BlockIndex, RankedSets, find_similar_sets
from tickloom.llm.words import build_shingle_sets


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def build_adjacency_list(sets: list[set], threshold: Fraction) -> list[set[int]]:
    adjacency = [set() for _ in sets]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= threshold * (len(a) + len(b) - overlap):
            adjacency[i].add(j)
            adjacency[j].add(i)
    return adjacency


def brute_force(rows, width: int, threshold: Fraction) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    adjacency = build_adjacency_list(
        [set() if row[0] is None else s for row, s in zip(rows, sets)], threshold
    )

    def find_component_id(start: int):
        visited = frontier = {start}
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - visited
        ):
            visited = visited | frontier
        return min(rows[node][0] for node in visited)

    return [
        (row[0], len(sets[i]), find_component_id(i), len(adjacency[i]))
        for i, row in enumerate(rows)
    ]


def flatten_sets(sets) -> tuple[np.ndarray, np.ndarray]:
    return np.array([token for s in sets for token in s]), np.array(
        [len(s) for s in sets]
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(17, 20), Fraction(1)]),
)
def test_find_similar_sets_returns_all_similar_pairs(sets, threshold):
    actual = {
        set_id: set(matches)
        for set_id, _, matches in find_similar_sets(*flatten_sets(sets), threshold)
    }
    assert actual == {
        i: matches
        for i, matches in enumerate(build_adjacency_list(sets, threshold))
        if matches
    }


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAb\0é \t\r\x1c", "a" * 7, "b" * 8])).map("".join)
    ),
    st.integers(1, 3),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, sizes = build_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes))[:-1]]
    sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in sets for b in sets
    ]


def test_batch_shingling_matches_per_text_results_with_bounded_memory():
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(0, 600)) for _ in range(100)] + [
        "",
        "a b " * 50,
    ]
    expected = [build_shingle_sets(pa.array([text]), 5)[0] for text in texts] * 50
    batch = pa.array(texts * 50)
    tracemalloc.start()
    try:
        hashes, sizes = build_shingle_sets(batch, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes.tolist() == [len(doc_hashes) for doc_hashes in expected]
    assert np.array_equal(hashes, np.concatenate(expected))
    assert peak_bytes < 3 * hashes.nbytes


def test_block_index_prunes_candidates_by_token_position():
    probe = range(10)
    pruned = [20, 21, *range(6)]
    candidate = [22, *range(7)]
    sets = RankedSets(*flatten_sets([probe, pruned, candidate, *[range(6, 10)] * 3]))
    assert set(BlockIndex(sets, Fraction(3, 5)).candidates(0)) == {0, 2}


@pytest.mark.parametrize(
    "width, threshold, options",
    [(4, "0.85", {}), (5, "0.8", {"block_sets": 7, "bucket_bytes": 40_000})],
)
def test_components_and_degrees_match_brute_force(spark, width, threshold, options):
    rows = make_mixed_corpus(seed=width)
    joined_df = jaccard_join(
        make_docs_df(spark, rows), width, float(threshold), **options
    )
    assert sort_rows(joined_df.collect()) == sort_rows(
        brute_force(rows, width, Fraction(threshold))
    )


def test_drops_higher_doc_id_when_similarity_equals_threshold(spark):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (2, make_text("a", 24)),
        (1, make_text("a", 20)),
        (3, make_text("b", 24)),
        (4, make_text("b", 19)),
    ]
    docs = make_docs_df(
        spark, [*rows, rows[1], (None, rows[0][1]), (5, None), (6, None)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        1,
        3,
        4,
        5,
        6,
        None,
    ]


def test_empty_input(spark):
    assert jaccard_join(make_docs_df(spark, [])).collect() == []
