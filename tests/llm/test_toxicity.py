"""Test the toxicity classifier on synthetic text containing placeholder insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_docs_df, make_mixed_corpus, random_text
from tickloom.llm.toxicity import drop_toxic, train_toxicity, with_toxicity

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def make_text_with_insults(rng: random.Random, insults: list[str]) -> str:
    return " ".join(
        [
            random_text(rng, rng.randint(5, 30)),
            *insults,
            random_text(rng, rng.randint(5, 30)),
        ]
    )


def make_labelled_examples(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    labels = [int(i % 5 == 0) for i in range(count)]
    return [
        (i, make_text_with_insults(rng, rng.choices(INSULTS, k=label)), label)
        for i, label in enumerate(labels)
    ]


def train_model(spark, rows, **options):
    labels = spark.createDataFrame(
        [(row[0], row[2]) for row in rows], "doc_id long, toxic int"
    )
    docs = make_docs_df(spark, [row[:2] for row in rows]).withColumn("toxic", F.lit(1))
    return train_toxicity(docs, labels, **options)


def scores(spark, model, texts) -> list[float]:
    docs = make_docs_df(spark, list(enumerate(texts)))
    return [row.score for row in with_toxicity(docs, model).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_examples(1, 400)
    edge_cases = [
        rows[0],
        (None, "blockhead", 0),
        (900, "blockhead", None),
        (901, None, 0),
    ]
    return train_model(spark, rows + edge_cases)


def test_classifier_is_accurate_on_holdout_set(spark, model):
    _, texts, labels = zip(*make_labelled_examples(2, 300))
    assert np.mean(np.round(scores(spark, model, texts)) == labels) >= 0.99


def test_classifier_generalises_to_unseen_misspellings(spark, model):
    rng = random.Random(3)
    pairs = [
        ["blokhead", "BLOCKHEEAD!"],
        ["nincompooop", "n1ncompoop"],
        ["scoundrl", "skoundrels"],
    ]
    assert (
        min(scores(spark, model, [make_text_with_insults(rng, pair) for pair in pairs]))
        > 0.5
    )


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(spark, model):
    rows = make_mixed_corpus()
    docs = make_docs_df(spark, [*rows, (5000, "you scoundrel")]).withColumn(
        "score", F.lit("old")
    )
    scored = with_toxicity(docs, model).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    assert drop_toxic(docs, model).collect() == docs.collect()[:-1]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    prefix = random_text(random.Random(4), 50_000)
    clean_score, toxic_score = scores(
        spark, model, [prefix, prefix + " blockhead" * 2000]
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize(
    "rows, options",
    [
        ([], {}),
        ([(1, "kind words", 0)], {}),
        (make_labelled_examples(1, 50), {"sample_bytes": 10}),
    ],
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows, options):
    actual = scores(
        spark, train_model(spark, rows, **options), ["blockhead", "kind words", None]
    )
    assert len(set(actual)) == 1 and actual[0] < 0.5
