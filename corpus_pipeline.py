"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``docs`` and keep ``n_chars`` in sync with the text. A document
whose input text is null or blank passes through as an empty piece.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.queries import pack_documents, read_table, train_toxicity_model
from tickloom.llm.secret_scan import redact_secrets
from tickloom.llm.shortened_copies import drop_near_duplicates_across_versions
from tickloom.llm.toxicity import drop_toxic
from tickloom.sources.scratch import materialise


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    return drop_toxic(
        docs, train_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 3+ lines or over 50 words, and drop documents this empties."""
    return _with_char_count(remove_repeated_lines(docs, drop_emptied=True))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, similarity >= 0.8).

    Documents that had lines removed are also compared using their original text from ``sf_dir``.
    """
    originals = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates_across_versions(
        docs, originals, shingle_words=5, threshold=0.8
    )


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials by replacing each with a placeholder."""
    return _with_char_count(redact_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into training sequences."""
    return pack_documents(docs)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
