"""Helpers to configure, start and await streaming queries."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import is_local
from tickloom.sources.files import Location
from tickloom.sources.topics import Subscription, open_topic

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_COMMON_CONF = {
    # Merge sessions before the shuffle, which otherwise sends all of a symbol's rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # To support chained stateful operators, Spark filters late rows by the previous batch's
    # watermark. Queries here have at most one, so they can enforce the current watermark.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
# Use RocksDB because the state for a large backlog does not fit on the heap.
_CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The local filesystem already has atomic renames and checksums; Spark's defaults duplicate both.
_LOCAL_DISK_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Held while a query starts, so that one thread does not unset another's temporary config.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location (``progress``), trigger and source options for a streaming query.

    With ``drain`` the query processes all available data and stops. Otherwise it runs until stopped,
    triggering a micro-batch every ``interval_seconds``, or as fast as possible if that is unset.
    """

    progress: str
    drain: bool = False
    interval_seconds: float | None = None
    subscription: Subscription = Subscription()

    def part(self, name: str) -> StreamConfig:
        """Return a copy with its own checkpoint subdirectory, for one of several queries or sources."""
        return StreamConfig(
            f"{self.progress}/{name}",
            self.drain,
            self.interval_seconds,
            self.subscription,
        )

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.drain:
            return {"availableNow": True}
        return {
            "processingTime": f"{round(1000 * (self.interval_seconds or 0))} milliseconds"
        }


def read_topic_stream(
    spark: SparkSession, location: str, run: StreamConfig
) -> DataFrame:
    """Read a topic's records as a stream."""
    return open_topic(spark, location).follow(run.subscription, run.progress)


def with_expiry_watermark(rows: DataFrame, event_ts: Column, seconds: int) -> DataFrame:
    """Add a watermarked ``expiry`` column for state keyed by the timestamp ``event_ts``.

    Spark evicts state at or before the watermark. ``expiry`` is one microsecond after
    ``event_ts``, so a row is evicted only when it is more than ``seconds`` behind the latest.
    """
    expiry = F.timestamp_micros(F.unix_micros(event_ts) + 1)
    return rows.withColumn("expiry", expiry).withWatermark(
        "expiry", f"{seconds} seconds"
    )


def start_foreach_batch(
    rows: DataFrame,
    run: StreamConfig,
    batch_handler: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, batch_label)`` for every micro-batch.

    A retried batch gets the same label. Labels are unique across streams and sort in batch order
    within a stream.
    """
    stream_id_file = Location(rows.sparkSession, run.progress) / "stream-id"
    stream_id = stream_id_file.remember(lambda: uuid.uuid4().hex)
    writer = rows.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: batch_handler(
            batch_df, f"{stream_id}.{batch_id:012d}"
        )
    )
    return _start_query(rows.sparkSession, writer, run)


def start_publishing(
    records: DataFrame, location: str, run: StreamConfig, mode: str = "append"
) -> StreamingQuery:
    """Publish a stream of keyed records to a topic."""
    topic = open_topic(records.sparkSession, location)
    topic.create()
    return start_foreach_batch(records, run, topic.publish, mode)


def start_appending(
    rows: DataFrame, path: str, run: StreamConfig, *partition_by: str
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    writer = rows.writeStream.format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start_query(rows.sparkSession, writer, run)


def start_preview(rows: DataFrame, run: StreamConfig, count: int = 5) -> StreamingQuery:
    """Print the first ``count`` rows of every micro-batch, untruncated."""
    writer = rows.writeStream.format("console").options(numRows=count, truncate=False)
    return _start_query(rows.sparkSession, writer, run)


def start_all(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start several queries. If one fails to start, stop those already started and re-raise."""
    queries: list[StreamingQuery] = []
    try:
        for start_fn in start_fns:
            queries.append(start_fn())
    except BaseException:
        _stop_all(queries)
        raise
    return queries


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        _stop_all(queries)


def _stop_all(queries: list[StreamingQuery] | tuple[StreamingQuery, ...]) -> None:
    for query in queries:
        query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, run: StreamConfig
) -> StreamingQuery:
    defaults = dict(_COMMON_CONF)
    if not is_local(spark):
        defaults.update(_CLUSTER_CONF)
    else:
        # Each shuffle partition has its own state files, so the default 200 is excessive locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        if Location(spark, run.progress).is_on_local_disk():
            defaults.update(_LOCAL_DISK_CONF)
    with _temporary_conf_defaults(spark, defaults):
        return (
            writer.option("checkpointLocation", run.progress)
            .trigger(**run.trigger())
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, conf: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, conf[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
