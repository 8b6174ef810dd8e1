"""Test the built-in corpus queries on the sample tables against SQL and Python references."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from statistics import mean

import pyarrow.parquet as pq
import pytest

from tests.builders import write
from tests.compare import assert_tables_equal, create_duckdb_connection
from tests.llm import test_line_dedup, test_suffix_dedup
from tests.llm.corpora import sort_rows, random_text
from tests.llm.test_byte_bpe import tiktoken_encoding
from tests.llm.test_sharding import assert_contiguous_slots
from tickloom.llm import queries, statements
from tickloom.llm.__main__ import main
from tickloom.llm.byte_bpe import read_ranks


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture
def run(spark, sample_dir):
    return lambda query: query(spark, sample_dir).orderBy("doc_id").collect()


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["nearest_vectors", "similar_documents"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_tables_equal(
        query(spark, sample_dir),
        create_duckdb_connection(sample_dir).sql(statement).to_arrow_table(),
    )


def test_toxicity_predictions_are_accurate_on_holdout_set(run, sample_dir, texts):
    scored = {row.doc_id: row for row in run(queries.toxicity_scores)}
    assert all(
        scored[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id in texts
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = [label for label in labels if scored[label["doc_id"]].held_out]
    positive_rates = [
        mean(
            scored[label["doc_id"]].predicted
            for label in held_out
            if label["toxic"] == toxic
        )
        for toxic in (0, 1)
    ]
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.8


def test_secret_findings_match_reference_regexes(run, texts):
    keywords = "password|passwd|secret|token|api_?key"
    assign_re = rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_re, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    for row, text in zip(run(queries.secret_findings), texts.values(), strict=True):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        counts = Counter(span[1] for span in spans)
        serialized = ",".join(span[2] for span in spans)
        assert row[1:] == (
            counts[0],
            counts[1],
            counts[2],
            digest(serialized),
            serialized,
        )


def test_secret_assignment_spans_start_at_keyword(spark, tmp_path):
    # These are fake test credentials.
    hex_key = "0f" * 12
    access_key = "AKIA" + "X" * 16
    encoded = "cGFzc3dvcmQ9bWFkZS11cA=="
    cases = [
        ("password=made-up", (1, 0, 0), "assign:0:16", ""),
        (
            f"é\U0001f600 'my_API_key' : '{hex_key}'",
            (1, 0, 1),
            "assign:7:43,hex:19:43",
            "",
        ),
        (
            f"{hex_key} Secret: {access_key}",
            (1, 1, 1),
            "hex:0:24,assign:25:53,access:33:53",
            "",
        ),
        (f"token={encoded}", (1, 0, 0), "assign:0:30", ",encoded:6:30"),
        ("token=abcde passwd=abcdef", (1, 0, 0), "assign:12:25", ""),
        ("token=token :abcdef", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    rows = [(i, case[0]) for i, case in enumerate(cases)]
    write(tmp_path / "documents.parquet", "doc_id long, text string", rows)
    assert sorted(queries.secret_findings(spark, str(tmp_path)).collect()) == [
        (i, *counts, digest(base), base + extra)
        for i, (_, counts, base, extra) in enumerate(cases)
    ]


def test_repeated_strings_match_brute_force(run, texts):
    assert run(queries.repeated_strings) == [
        (doc_id, size, size - len(deduped), len(spans), digest(deduped))
        for doc_id, size, spans, deduped in test_suffix_dedup.brute_force(
            texts.items(), 50
        )
    ]


def test_repeated_lines_match_brute_force(run, texts):
    assert run(queries.repeated_lines) == test_line_dedup.brute_force(texts.items(), 3)


def test_shards_cover_all_documents_and_are_balanced_by_size(run, texts):
    assignments = run(queries.document_shards)
    sizes = Counter()
    for row, text in zip(assignments, texts.values(), strict=True):
        assert row[1:4] == (len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        sizes[row.shard] += row.size
    mean_size = sizes.total() / 40
    assert all(
        abs(sizes[i] - mean_size) <= max(r.size for r in assignments) + mean_size / 64
        for i in range(40)
    )
    assert_contiguous_slots(assignments)


def test_tokens_match_tiktoken(run, texts):
    reference_encoding = tiktoken_encoding(read_ranks())
    for row, text in zip(run(queries.token_round_trip), texts.values(), strict=True):
        token_ids = reference_encoding.encode_ordinary(text)
        assert row[1:] == (
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(text),
        )


def test_document_is_more_similar_to_edited_copy_than_to_next_document(run, texts):
    result = run(queries.edit_fingerprints)
    originals = list(texts.values())
    for row, text, next_text in zip(
        result, originals, originals[1:] + originals[:1], strict=True
    ):
        half = len(text) // 2
        assert row[1:3] == (
            len(text),
            digest(text[: len(text) - half] + next_text[:half]),
        )
    paragraph_multisets = {(*sorted(text.split("\n")),) for text in originals}
    assert len({row.fingerprint for row in result}) == len(paragraph_multisets)
    assert mean(row.near_edited for row in result) > 4 * mean(
        row.near_next for row in result
    )


def test_packing_preserves_token_counts_and_fills_bins(run, texts):
    chunks = run(queries.packed_documents)
    token_counts = Counter()
    for chunk in chunks:
        token_counts[chunk.doc_id] += chunk.n_tokens
    assert token_counts == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert (
        token_counts.total() / (2048 * len({chunk.bin_id for chunk in chunks})) > 0.97
    )


def test_packing_separates_near_duplicates_regardless_of_doc_id(spark, tmp_path):
    rng = random.Random(10)
    text = random_text(rng, 100)
    duplicates = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (None, f"a {text}"),
    ]
    unrelated = [
        (2, random_text(rng, 30)),
        (3, random_text(rng, 30)),
        (4, ""),
        (5, None),
    ]
    rows = [(*row, f"s{i}") for i, row in enumerate(duplicates + unrelated)]
    write(
        tmp_path / "documents.parquet", "doc_id long, text string, source string", rows
    )
    chunks = queries.packed_documents(spark, str(tmp_path)).collect()
    assert sort_rows(
        (chunk.doc_id, chunk.source, chunk.n_tokens) for chunk in chunks
    ) == sort_rows(
        (doc_id, source, len((text or "").split())) for doc_id, text, source in rows
    )
    bins = {chunk.bin_id for chunk in chunks if chunk.n_tokens >= 100}
    assert len(bins) == len(duplicates)
    assert {chunk.bin_id for chunk in chunks if chunk.n_tokens} == bins


@pytest.mark.parametrize("query", [queries.repeated_lines, queries.edit_fingerprints])
def test_native_queries_stay_in_the_jvm(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_cli_writes_one_row_per_document(spark, sample_dir, tmp_path, texts):
    main(["secret_findings", sample_dir, str(tmp_path / "found")], spark)
    assert pq.read_table(tmp_path / "found").num_rows == len(texts)
