"""Queries that ingest and inspect feed frames and tick records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import ingest
from tickloom.operators import frames, ticks
from tickloom.operators.symbols import default_symbols
from tickloom.plans.inputs import DataFolder
from tickloom.schemas import TICK_FIELDS, TRADE_FIELDS
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.topics import open_topic
from tickloom.streaming import ingest as streams
from tickloom.streaming.runner import StreamConfig, await_all


def _read_published_ticks(spark: SparkSession, topic: str) -> DataFrame:
    decoded = ticks.decode_tick_records(open_topic(spark, topic).read())
    string_columns = {
        name: F.col(name).cast("string") for name in ("record_key", "record_value")
    }
    return decoded.withColumns(string_columns)


def _read_published_frames(spark: SparkSession, topic: str) -> DataFrame:
    frame_id = F.col("record_offset").alias("frame_id")
    return _read_published_ticks(spark, topic).select(
        frame_id, "record_key", *TICK_FIELDS
    )


def ingest_trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream and return every frame, flagged as published or quarantined."""
    inputs = DataFolder(spark, data_dir)
    out_dir = create_scratch_folder(spark, "ingest")
    topic = f"{out_dir}/ticks"
    quarantine = f"{out_dir}/quarantine"
    config = StreamConfig(f"{out_dir}/progress", drain=True)
    await_all(
        streams.start_ingest(
            spark, inputs.path("trade_frames"), topic, quarantine, config
        )
    )

    published = _read_published_frames(spark, topic).withColumn(
        "published", F.lit(True)
    )
    quarantined = frames.normalise_frames(
        streams.open_frame_folder(spark, quarantine).read()
    )
    return published.union(
        quarantined.withColumn("published", F.lit(False)).select(*published.columns)
    )


def ingest_capped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ticks from the first 1,500 frames of each of the two default symbols."""
    inputs = DataFolder(spark, data_dir)
    topic = create_scratch_folder(spark, "ticks")
    symbols = default_symbols(inputs.read("symbol_universe"))
    ingest.ingest_capped(
        inputs.read("trade_frames"), topic, symbols, label="capped-run"
    )
    return _read_published_frames(spark, topic)


def inspect_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each streamed tick record with the short schema, returning payload and broker time."""
    inputs = DataFolder(spark, data_dir)
    out_dir = create_scratch_folder(spark, "inspection")
    table_path = f"{out_dir}/rows"
    config = StreamConfig(f"{out_dir}/progress", drain=True)
    topic = inputs.path("tick_records")
    await_all(
        *streams.start_inspection(spark, topic, config, table_path, preview=False)
    )
    return spark.read.schema(streams.INSPECTED_RECORD_SCHEMA).parquet(table_path)


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the tick records that contain a trade into typed rows with event and ingest times."""
    return ticks.timestamped_ticks(DataFolder(spark, data_dir).read("tick_records"))


def quarantine_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid tick records and return them with the reason and the invalid fields."""
    records = DataFolder(spark, data_dir).read("tick_records")
    quarantined = ingest.quarantine_ticks(
        records, create_scratch_folder(spark, "quarantine"), label="topic"
    )
    raw_value = F.col("record_value").cast("string").alias("raw_value")
    return quarantined.select("record_offset", "reason", "bad_fields", raw_value)


def encode_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive as keyed JSON and return each record with its decoded tick fields."""
    inputs = DataFolder(spark, data_dir)
    topic = create_scratch_folder(spark, "ticks")
    ingest.republish_ticks(inputs.read("ticks"), topic, label="archive")
    return _read_published_ticks(spark, topic).select(
        "record_key", "record_value", *TICK_FIELDS
    )


def first_trades_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 trades of each symbol in the archive."""
    return ticks.first_trades(DataFolder(spark, data_dir).trades())


def stream_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream, dropping redelivered trades."""
    inputs = DataFolder(spark, data_dir)
    out_dir = create_scratch_folder(spark, "distinct-trades")
    topic = f"{out_dir}/ticks"
    config = StreamConfig(f"{out_dir}/progress", drain=True)
    await_all(
        streams.start_trade_deduplication(
            spark, inputs.path("tick_records"), topic, config
        )
    )
    return _read_published_ticks(spark, topic).select(*TRADE_FIELDS)
