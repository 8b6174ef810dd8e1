import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_docs_df, sort_rows, make_mixed_corpus
from tickloom.llm.packing import pack_best_fit, build_packed_sequences
from tickloom.llm.words import bulk_word_count, word_count


def run_packing(spark, items, capacity: int, **options):
    docs = spark.createDataFrame(
        items, "doc_id long, length long, source string, cluster long"
    )
    columns = {name: F.col(name) for name in ("length", "source", "cluster")}
    return pack_best_fit(docs, capacity, **columns, **options).collect()


def group_by_bin(pieces) -> list[list]:
    bins = defaultdict(list)
    for piece in sorted((p for p in pieces if p.n_tokens), key=lambda p: p.bin_offset):
        bins[piece.bin_id].append(piece)
    return list(bins.values())


def random_items(count: int, max_length: int) -> list[tuple]:
    rng = random.Random(count)
    sources = ["hot", "hot", "a", "b", "c", None]
    clusters = [0, 0, 0, *range(1, 9), None]
    lengths = [rng.randint(1, max_length) for _ in range(count)]
    return [
        (n, size, rng.choice(sources), rng.choice(clusters))
        for n, size in enumerate(lengths)
    ]


@pytest.mark.parametrize("max_per_source", [1, 2])
def test_assigns_each_piece_to_best_fit_compatible_bin(spark, max_per_source):
    items, bins = random_items(300, 60), []
    counts = Counter(value for item in items for value in item[2:] if value is not None)
    for item in sorted(
        items, key=lambda item: -3 * item[1] - counts[item[2]] - counts[item[3]]
    ):
        _, size, source, cluster = item
        candidates = [
            bin_items
            for bin_items in bins
            if sum(other[1] for other in bin_items) + size <= 100
            and (
                source is None
                or [other[2] for other in bin_items].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [other[3] for other in bin_items])
        ]
        best_bin = max(
            candidates,
            key=lambda bin_items: sum(other[1] for other in bin_items),
            default=[],
        )
        bins = [bin_items for bin_items in bins if bin_items is not best_bin] + [
            [*best_bin, item]
        ]
    actual = group_by_bin(run_packing(spark, items, 100, max_per_source=max_per_source))
    assert sorted([p.doc_id for p in bin_pieces] for bin_pieces in actual) == sorted(
        [item[0] for item in bin_items] for bin_items in bins
    )


def test_bin_utilisation_stays_high_with_skewed_source(spark):
    rng = random.Random(0)
    sources = ["hot"] * 10 + list("abcdefghijklmnopqrst")
    items = [
        (n, int(rng.expovariate(1 / 500)), rng.choice(sources), n) for n in range(3000)
    ]
    bins = group_by_bin(run_packing(spark, items, 2048, max_per_source=2))
    assert sum(item[1] for item in items) / (2048 * len(bins)) > 0.98


def test_multi_pool_packing_preserves_tokens_and_satisfies_constraints(spark):
    edge_cases = [
        (None, 30, None, None),
        (-1, None, "a", 1),
        (-2, 0, "a", 1),
        (-3, 5000, "a", None),
    ]
    items = random_items(600, 250) + edge_cases + [(-4, 10, "b", 3)] * 2
    pieces = run_packing(spark, items, 100, pool_pieces=64)
    assert sort_rows((p.doc_id, p.start, p.n_tokens) for p in pieces) == sort_rows(
        (doc_id, start, min((length or 0) - start, 100))
        for doc_id, length, *_ in items
        for start in range(0, length or 1, 100)
    )
    assert {p.doc_id for p in pieces if p.bin_id is None} == {-1, -2}
    for bin_pieces in group_by_bin(pieces):
        ends = [p.bin_offset + p.n_tokens for p in bin_pieces]
        assert [p.bin_offset for p in bin_pieces] == [0, *ends[:-1]] and ends[-1] <= 100
        for name in ("source", "cluster"):
            assert set(
                Counter(p[name] for p in bin_pieces if p[name] is not None).values()
            ) <= {1}


def test_packed_sequences_concatenate_piece_tokens(spark):
    rows = make_mixed_corpus()[:40] + [(2000, None), (2001, " ")]
    docs = make_docs_df(spark, rows)
    text = F.col("text")
    pieces = pack_best_fit(
        docs, 64, length=word_count(text), source=docs.doc_id % 7, cluster=text
    )
    sequences = build_packed_sequences(pieces, docs, F.split("text", r"\s+")).collect()
    words = {doc_id: (text or "").split() for doc_id, text in rows}
    assert {row.bin_id: row.tokens for row in sequences} == {
        bin_pieces[0].bin_id: [
            word
            for p in bin_pieces
            for word in words[p.doc_id][p.start :][: p.n_tokens]
        ]
        for bin_pieces in group_by_bin(pieces.collect())
    }
    assert sum(len(row.tokens) for row in sequences) == sum(map(len, words.values()))


def test_word_count_functions_split_on_ascii_whitespace(spark):
    # The invalid UTF-8 is deliberate, synthetic test data.
    texts = [
        None,
        b"",
        b" \n",
        b"a",
        b"b",
        b" a\tb\x0bc\x0cd\re\nf ",
        b"\xe2 \xff\x80 \xf0\x9f",
    ]
    texts += ["a\xa0b\u2003c\x85d\x1ce\0f".encode(), b"word " * 300_000, b"last", b""]
    docs = spark.createDataFrame([(text,) for text in texts], "text binary").coalesce(1)
    text = F.col("text").cast("string")
    counts = docs.select(word_count(text), bulk_word_count(text)).collect()
    assert counts == [(len((text or b"").split()),) * 2 for text in texts]


def test_empty_input(spark):
    assert run_packing(spark, [], 100) == []
