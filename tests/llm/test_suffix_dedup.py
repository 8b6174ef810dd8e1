import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_docs_df, sort_rows, make_mixed_corpus
from tickloom.llm.prefix_free import suffix_array
from tickloom.llm.suffix_dedup import remove_repeated_strings


def brute_force(rows, length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)

    def deduplicate_document(doc_id, data: bytes) -> tuple:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                mask[start : start + length] = b"x" * length
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        return (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"x+", mask)],
            deduped,
        )

    return [deduplicate_document(*row) for row in texts]


def run_suffix_dedup(spark, rows, length: int, **options) -> list[tuple]:
    result = remove_repeated_strings(
        make_docs_df(spark, rows), length, **options
    ).collect()
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abracadabra", b"a" * 8]),
        max_size=60,
    ),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_suffix_array_matches_naive_sort(parts, trigger_bytes, phrase_bytes):
    text = b"".join(parts)
    actual = suffix_array(np.frombuffer(text, np.uint8), trigger_bytes, phrase_bytes)
    assert actual.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@pytest.mark.parametrize(
    "length, options",
    [(50, {}), (50, {"group_copies": 2, "bucket_bytes": 40_000}), (9, {}), (1, {})],
)
def test_deduplication_matches_brute_force(spark, length, options):
    rows = make_mixed_corpus(seed=length)
    actual = run_suffix_dedup(spark, rows, length, **options)
    assert sort_rows(actual) == sort_rows(brute_force(rows, length))


def test_duplicate_requires_full_length_match_in_one_earlier_document(spark):
    rows = [(1, "abcde abcde"), (2, "fgh"), (3, "-bcde-cde-defg-"), (4, "e-cdabcd")]
    assert sorted(run_suffix_dedup(spark, rows, 4)) == [
        (1, 11, [], b"abcde abcde"),
        (2, 3, [], b"fgh"),
        (3, 15, [(1, 5)], b"--cde-defg-"),
        (4, 8, [(0, 8)], b""),
    ]


def test_empty_input(spark):
    assert run_suffix_dedup(spark, [], 50) == []
