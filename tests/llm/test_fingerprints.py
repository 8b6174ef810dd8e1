import hashlib
import random
import statistics

from pyspark.sql import functions as F

from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_docs_df,
    sort_rows,
    make_mixed_corpus,
    random_paragraphs,
)
from tickloom.llm.fingerprints import (
    delete,
    fingerprint,
    from_hex,
    insert,
    dice_similarity,
    to_hex,
)
from tickloom.llm.neighbours import with_next_row


def reference_lanes(text: str | None) -> list[int]:
    digests = [
        hashlib.sha512(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    return [sum(2 * digest[lane] - 255 for digest in digests) for lane in range(64)]


def fingerprint_literal(text: str | None):
    return fingerprint(F.lit(text))


def test_fingerprints_are_sums_of_paragraph_hashes(spark):
    rows = make_mixed_corpus()
    actual = make_docs_df(spark, rows).select(fingerprint("text")).collect()
    assert [row[0] for row in actual] == [reference_lanes(text) for _, text in rows]


def test_fingerprints_ignore_order_and_support_incremental_updates(spark):
    max_lanes = F.array_repeat(F.lit(2**31 - 1).cast("bigint"), 64)
    checks_df = spark.range(1).select(
        fingerprint_literal("a\nb\nc") == fingerprint_literal("c\r\n\na\nb\n"),
        fingerprint_literal("a\nb") != fingerprint_literal("a\nb\nb"),
        insert(fingerprint_literal("a\nb"), fingerprint_literal("c"))
        == fingerprint_literal("a\nc\nb"),
        delete(fingerprint_literal("a\nb\nb"), fingerprint_literal("b"))
        == fingerprint_literal("b\na"),
        delete(fingerprint_literal("a"), fingerprint_literal("a"))
        == fingerprint_literal(None),
        from_hex(to_hex(fingerprint_literal("a\nb"))) == fingerprint_literal("a\nb"),
        to_hex(insert(max_lanes, max_lanes)) == "FFFFFFFE" * 64,
        dice_similarity(fingerprint_literal(""), fingerprint_literal(None)) == 1,
        dice_similarity(fingerprint_literal("a\nb"), fingerprint_literal("b\na")) == 1,
        dice_similarity(fingerprint_literal("a"), fingerprint_literal("")) == 0,
    )
    assert list(checks_df.first()) == [True] * 10


def test_dice_similarity_estimates_fraction_of_shared_paragraphs(spark):
    rng, pairs = random.Random(2), []
    for n_shared in [0, 5, 9] * 30:
        shared_text = random_paragraphs(rng, n_shared)
        pairs.append(
            (
                n_shared,
                *(
                    f"{shared_text}\n{random_paragraphs(rng, 10 - n_shared)}"
                    for _ in "ab"
                ),
            )
        )
    pairs_df = spark.createDataFrame(pairs, "shared int, a string, b string")
    scores = pairs_df.select(
        "shared", dice_similarity(fingerprint("a"), fingerprint("b"))
    ).collect()
    for n_shared in (0, 5, 9):
        assert (
            abs(
                statistics.mean(score for n, score in scores if n == n_shared)
                - n_shared / 10
            )
            < 0.08
        )


def test_with_next_row_forms_single_cycle_across_range_partitions(spark):
    rows = make_mixed_corpus()
    ordered = sorted(
        (row for row in rows if row[0] is not None), key=lambda r: (r[0], r[1] or "")
    )
    expected = [
        (*row, *COLLIDING_COLUMNS, next_row)
        for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    expected += [(*row, *COLLIDING_COLUMNS, None) for row in rows if row[0] is None]
    result_rows = with_next_row(
        make_docs_df(spark, rows), "doc_id", "doc_id", "text"
    ).collect()
    actual = [(*row[:-1], row.next and tuple(row.next)) for row in result_rows]
    assert sort_rows(actual) == sort_rows(expected)


def test_with_next_row_handles_single_row_and_empty_input(spark):
    assert (
        with_next_row(make_docs_df(spark, [(5, "a")]), "doc_id", "text")
        .first()
        .next.text
        == "a"
    )
    assert (
        with_next_row(make_docs_df(spark, []), "doc_id", "text")
        .select(fingerprint("text"))
        .collect()
        == []
    )
