"""Small synthetic corpora with exact duplicates, near-duplicates, boilerplate and edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa ñe zü".split()
# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row key range bucket runs lines size place text_hash _salt cell pool a.b".split()
)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def random_paragraphs(rng: random.Random, n_lines: int) -> str:
    return "\n".join(random_text(rng, rng.randint(3, 25)) for _ in range(n_lines))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_mixed_corpus(seed: int = 0) -> Rows:
    """Generate about 250 rows with shuffled ids, including each kind of edge case."""
    rng = random.Random(seed)
    footer = random_paragraphs(rng, 3)
    template = random_paragraphs(rng, 12)
    texts = [random_paragraphs(rng, rng.randint(1, 12)) for _ in range(40)]
    texts += [
        f"{random_paragraphs(rng, rng.randint(1, 6))}\n{footer}" for _ in range(60)
    ]
    texts += [apply_random_edits(rng, template, rng.randint(1, 4)) for _ in range(60)]
    texts += [texts[0]] * 40
    texts.append(random_paragraphs(rng, 12))
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    long_text = random_paragraphs(rng, 2000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        "a" * 70_000,
        "ab" * 200,
        "a" * 60,
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "one",
        "ONE",
        "two words",
        "Two\twords ",
        "É",
        "é",
    ]
    texts += ["nul\0byte " * 12, "\U0001f600  " * 30, "\U0001f600  " * 9]
    ids = rng.sample(range(-50, 1000), len(texts) - 1) + [2**62]
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[3],
        (None, texts[5]),
        (None, None),
        (ids[7], random_paragraphs(rng, 5)),
    ]


def make_docs_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with a null-safe key so they can be compared as multisets."""
    return sorted(map(tuple, rows), key=repr)
