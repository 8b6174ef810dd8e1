"""Stage-by-stage tests for the corpus pipeline. The toxic phrase and credential are synthetic."""

import random

import corpus_pipeline
from tests.builders import write
from tests.llm.corpora import apply_random_edits, random_paragraphs, random_text
from tickloom.sources.scratch import materialise

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def write_tables(sf_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (n, text, None, f"s{len(text or '') % 5}", len(text or "")) for n, text in texts
    ]
    write(sf_dir / "documents.parquet", DOCUMENT_SCHEMA, rows)
    write(
        sf_dir / "labels.parquet",
        LABEL_SCHEMA,
        [(n, None, label) for n, label in labels],
    )
    return str(sf_dir)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(5)
    texts = {
        n: random_paragraphs(rng, 4) + " you blockhead" * (n % 4 == 0)
        for n in range(120)
    }
    texts[200] = random_text(rng, 300)
    texts |= {
        201: apply_random_edits(rng, texts[200], 2),
        202: texts[1],
        203: f"own line\n{texts[2]}",
    }
    texts |= {204: f"password = made-up-value {random_text(rng, 3000)}"}
    texts |= {205: None, 206: "", 207: f"{texts[200]} more", None: "no id"}
    sf_dir = write_tables(
        tmp_path, list(texts.items()), [(n, int(n % 4 == 0)) for n in range(100)]
    )
    expected_drops = [range(0, 120, 4), [201, 202], [207], []]
    expected_edits = [
        {},
        {203: "own line"},
        {},
        {204: texts[204].replace("made-up-value", "[SECRET]")},
    ]

    docs = source_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for (_, stage), dropped_ids, edits in zip(
        corpus_pipeline.STAGES[:-1], expected_drops, expected_edits, strict=True
    ):
        docs = materialise(stage(spark, docs, sf_dir))
        texts = {n: text for n, text in texts.items() if n not in dropped_ids} | edits
        rows = docs.collect()
        assert (
            docs.dtypes == source_df.dtypes
            and {row.doc_id: row.text for row in rows} == texts
        )
        assert all(row.n_chars == len(row.text) for row in rows if row.text)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).collect()
    assert {piece.doc_id for piece in pieces} == texts.keys()
    assert sum(p.n_tokens for p in pieces) == sum(
        len((t or "").split()) for t in texts.values()
    )


def test_long_paragraph_duplicated_across_documents_is_packed_once(spark, tmp_path):
    rng = random.Random(6)
    texts = {
        n: random_paragraphs(rng, 4) + " you blockhead" * (n % 4 == 0)
        for n in range(100)
    }
    shared = random_text(rng, 60)
    texts |= {
        n: f"{random_text(rng, 100)}\n{shared}\n{random_text(rng, 100)}"
        for n in (200, 201)
    }
    texts[202] = shared
    sf_dir = write_tables(
        tmp_path, list(texts.items()), [(n, int(n % 4 == 0)) for n in range(100)]
    )
    pieces = corpus_pipeline.run(spark, sf_dir).filter("doc_id >= 200").collect()
    assert sorted((piece.doc_id, piece.n_tokens) for piece in pieces) == [
        (200, 260),
        (201, 200),
    ]


def test_detects_near_duplicates_after_line_dedup(spark, tmp_path):
    rng = random.Random(7)
    head = random_text(rng, 300)
    tail = random_text(rng, 100)
    short_text = random_text(rng, 20)
    texts = {1: f"{head}\n{tail}", 2: f"{head}\n{tail} more", 3: short_text}
    texts |= {
        4: f"{texts[1]}\n{short_text}",
        5: f"{texts[1]}\nall of these words are its own",
    }
    sf_dir = write_tables(tmp_path, [(0, texts[1]), *texts.items()], [])
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").filter("doc_id > 0")
    docs = materialise(corpus_pipeline.line_dedup(spark, docs, sf_dir))
    actual = (
        corpus_pipeline.near_duplicates(spark, docs, sf_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(actual) == [
        (1, texts[1]),
        (3, short_text),
        (5, "all of these words are its own"),
    ]


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
