"""Ingestion streams: frame parsing, trade deduplication and record inspection."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas, settings
from tickloom.operators.frames import normalise_frames, to_trade_records
from tickloom.operators.ticks import encode_ticks, inspect_records, ticks_from_records
from tickloom.sources.deliveries import BatchFolder
from tickloom.sources.scratch import cached
from tickloom.sources.topics import read_folder_stream, open_topic
from tickloom.streaming import runner
from tickloom.streaming.portions import start_chunked_stream
from tickloom.streaming.runner import StreamConfig

INSPECTED_RECORD_SCHEMA = (
    "record_offset bigint, record_key string, symbol string, price double, quantity double, "
    "payload_time bigint, event_ts timestamp, broker_ts timestamp"
)


def open_frame_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Open a folder of trade frames: either the captured feed or its quarantine."""
    return BatchFolder(spark, path, schemas.TRADE_FRAME)


def start_ingest(
    spark: SparkSession,
    frames_path: str,
    tick_topic: str,
    quarantine_path: str,
    run: StreamConfig,
    wait_for_consumers: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Publish trade frames as ticks and quarantine all other frames unchanged.

    The quarantine uses the source schema, so it can be reprocessed after a fix.
    ``wait_for_consumers`` is called before each batch to let consumers apply backpressure.
    """
    topic = open_topic(spark, tick_topic)
    quarantine = open_frame_folder(spark, quarantine_path)
    topic.create()
    quarantine.create()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        wait_for_consumers()
        is_rejected = ~F.col("is_trade")
        pruned_df = normalise_frames(batch_df).withColumn(
            "payload", F.when(is_rejected, F.col("payload"))
        )
        with cached(pruned_df) as normalised_df:
            topic.publish(to_trade_records(normalised_df), batch_label)
            quarantine.append(
                normalised_df.filter(is_rejected).select(*batch_df.columns), batch_label
            )

    folder = open_frame_folder(spark, frames_path)
    if run.subscription.max_per_batch:
        return start_chunked_stream(folder, "frame_id", run, process_batch)
    frames = read_folder_stream(folder, "frame_id", run.subscription, run.progress)
    return runner.start_foreach_batch(frames, run, process_batch)


def start_trade_deduplication(
    spark: SparkSession,
    tick_topic: str,
    output_topic: str,
    run: StreamConfig,
    lateness_seconds: int = settings.LATENESS_SECONDS,
) -> StreamingQuery:
    """Deduplicate trades and publish them to ``output_topic``.

    Duplicates match on every field except ``ingest_time``. Once a trade is more than
    ``lateness_seconds`` behind the latest one, it is evicted from state and no longer accepted.

    A streaming ``dropDuplicates`` would shuffle every duplicate of a trade to one task. An
    aggregation combines them map-side; a trade is new if it has only been seen in the current batch.
    """
    ticks = ticks_from_records(runner.read_topic_stream(spark, tick_topic, run))
    watermarked_df = runner.with_expiry_watermark(
        ticks, F.timestamp_millis("event_time"), lateness_seconds
    )
    new_trades = (
        watermarked_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*schemas.TRADE_FIELDS, "expiry")
        .agg(
            F.min("ingest_time").alias("ingest_time"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
    )
    return runner.start_publishing(
        encode_ticks(new_trades), output_topic, run, mode="update"
    )


def start_inspection(
    spark: SparkSession,
    tick_topic: str,
    run: StreamConfig,
    table_path: str | None = None,
    preview: bool = True,
) -> list[StreamingQuery]:
    """Decode every record with the short schema and write to the console, a table, or both."""
    decoded_df = inspect_records(runner.read_topic_stream(spark, tick_topic, run))
    start_fns = []
    if table_path:
        start_fns.append(
            partial(runner.start_appending, decoded_df, table_path, run.part("table"))
        )
    if preview:
        start_fns.append(partial(runner.start_preview, decoded_df, run.part("preview")))
    return runner.start_all(*start_fns)
