"""Queries that run each corpus operator with production settings on the tables in a data directory.

The results are digests that are cheap to store and compare. The operators themselves return the
texts, ids and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import fingerprints
from tickloom.llm.byte_bpe import BytePairCodec, read_ranks
from tickloom.llm.jaccard_join import jaccard_join
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.neighbours import with_next_row
from tickloom.llm.packing import pack_best_fit
from tickloom.llm.secret_scan import PATTERN_KINDS, with_secrets
from tickloom.llm.sharding import with_shards
from tickloom.llm.suffix_dedup import remove_repeated_strings
from tickloom.llm.top_k import quantise, top_k_search
from tickloom.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from tickloom.llm.words import bulk_word_count, word_count


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out 20% for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~_is_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    return with_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree (Jaccard 0.85, 4-word shingles)."""
    return jaccard_join(_read_texts(spark, data_dir), shingle_words=4, threshold=0.85)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, plus pattern match counts and a digest.

    Pattern spans cover the full match, so an assignment span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return with_secrets(_read_texts(spark, data_dir), whole_assignments=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_strings(_read_texts(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches among all embeddings for every 50th one, quantised to 1/256 steps."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 size-balanced shards, counting 16 bytes of framing per document."""
    records = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 16).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded = with_shards(
        records,
        40,
        size=F.col("size"),
        group=F.col("text_hash"),
        identity=F.col("doc_id"),
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, read_ranks())
    encoded = _read_texts(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least 3 lines or more than 50 words from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, count_as="n_removed_lines")


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fingerprints after replacing each document's second half with the next's prefix."""
    docs = _read_texts(spark, data_dir).withColumn(
        "lanes", fingerprints.fingerprint("text")
    )
    half_length = F.shiftright("n_chars", 1)
    edited = F.concat(
        F.left("text", F.col("n_chars") - half_length), F.left("next.text", half_length)
    )
    return (
        with_next_row(docs, "doc_id", "text", "lanes")
        .withColumn("next", F.coalesce("next", F.struct("text", "lanes")))
        .withColumn("n_chars", F.length("text"))
        .withColumn("edited", edited)
        .withColumn("edited_lanes", fingerprints.fingerprint("edited"))
        .select(
            "doc_id",
            F.col("n_chars").cast("bigint"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.to_hex("lanes").alias("fingerprint"),
            fingerprints.to_hex("edited_lanes").alias("edited_fingerprint"),
            fingerprints.dice_similarity("lanes", "edited_lanes").alias("near_edited"),
            fingerprints.dice_similarity("lanes", "next.lanes").alias("near_next"),
        )
    )


def _pack_with_defaults(docs: DataFrame, length: Column, cluster: Column) -> DataFrame:
    return pack_best_fit(
        docs,
        2048,
        length=length,
        source=F.col("source"),
        cluster=cluster,
        max_per_source=2,
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack 2,048-word sequences, each with no duplicate texts and at most two pieces per source.

    Assumes near-duplicates have already been removed.
    """
    return _pack_with_defaults(docs, word_count(F.col("text")), F.xxhash64("text"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a position in the training sequences.

    Near-duplicates (Jaccard 0.8, 5-word shingles), direct or transitive, never share a sequence.
    """
    # Ids may be null or duplicated, so cluster on a non-null surrogate key.
    docs = read_table(spark, data_dir, "documents").withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    keyed_docs = docs.select(F.col("key").alias("doc_id"), "text")
    clusters = (
        jaccard_join(keyed_docs, shingle_words=5, threshold=0.8)
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.min("component_id").alias("cluster"))
    )
    doc_lengths = docs.select(
        "key", "doc_id", "source", bulk_word_count(F.col("text")).alias("words")
    )
    return _pack_with_defaults(
        doc_lengths.join(clusters, "key", "left"), F.col("words"), F.col("cluster")
    )
