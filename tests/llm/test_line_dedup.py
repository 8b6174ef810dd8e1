import random
from itertools import product

import pytest

from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_docs_df,
    sort_rows,
    make_mixed_corpus,
    random_text,
)
from tickloom.llm.line_dedup import remove_repeated_lines


def brute_force(rows, window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        lines = text.split("\n")
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\v\f"))
        ]
        deleted = set()
        for start, width in product(range(len(non_blank)), range(1, window + 1)):
            if start + width > len(non_blank):
                continue
            line_numbers, span = zip(*non_blank[start : start + width])
            if span in seen and (
                width == window or len(" ".join(span).encode().split()) > 50
            ):
                deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(span)
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
        results[doc_id, text] = doc_id, cleaned_text, len(deleted)
    return [results.get(row, (*row, 0)) for row in rows]


@pytest.mark.parametrize("window", [1, 3, 5])
def test_line_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    line_pool = ["a", "b", "c", "d", " a\r", ""]
    rows = make_mixed_corpus(seed=window)
    rows += [
        (2000 + n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))))
        for n in range(80)
    ]
    cleaned_df = remove_repeated_lines(
        make_docs_df(spark, rows), window, count_as="deleted"
    )
    actual = cleaned_df.select("doc_id", "text", "deleted").collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


def test_removes_one_and_two_line_duplicates_over_fifty_words(spark):
    rng = random.Random(8)
    over_limit, at_limit, head, tail, short_tail = (
        random_text(rng, n_words) for n_words in (51, 50, 25, 26, 25)
    )
    first_doc = f"{over_limit}\nfollows\n{at_limit}\nbetween\n{head}\n{tail}\nagain\n{head}\n{short_tail}"
    intra_doc_line = random_text(rng, 60)
    cases = [
        (first_doc, first_doc, 0),
        (over_limit, "", 1),
        (f"a\n {over_limit}\r\nb", "a\nb", 1),
        (f"{over_limit}\nfollows\nc", "c", 2),
        (f"{head}\n{tail}", "", 2),
        (f"d\n{head}\n\n{tail}\ne", "d\ne", 3),
        (f"{intra_doc_line}\nf\n{intra_doc_line}", f"{intra_doc_line}\nf", 1),
        *(
            (text, text, 0)
            for text in (at_limit, f"{head}\n{short_tail}", f"{head}\ng\n{tail}")
        ),
    ]
    docs = make_docs_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    cleaned_df = remove_repeated_lines(docs, count_as="deleted").orderBy("doc_id")
    assert cleaned_df.select("text", "deleted").collect() == [
        case[1:] for case in cases
    ]


def test_drops_only_emptied_documents_and_preserves_other_columns(spark):
    rows = [(1, "a\nb\nc"), (2, "a\n\nb\nc\n"), (3, "x\na\nb\nc\ny"), (4, "a\nb")]
    rows += [(5, ""), (6, None)]
    docs = make_docs_df(spark, rows)
    cleaned_df = remove_repeated_lines(docs, drop_emptied=True)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [rows[0], (3, "x\ny"), *rows[3:]]
    assert sort_rows(cleaned_df.collect()) == sort_rows(
        (*row, *COLLIDING_COLUMNS) for row in expected
    )


def test_empty_input(spark):
    assert remove_repeated_lines(make_docs_df(spark, [])).collect() == []
