"""Topics of keyed records, backed by Kafka or by a folder of Parquet files.

Both backends expose ``record_offset, record_key, record_value, broker_ts``, so jobs can use them
interchangeably.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.sources.deliveries import BatchFolder
from tickloom.sources.files import Location

# Kafka producer settings: acks from all replicas, idempotent retries and a short batching delay.
PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "5",
}

# The low bits of a folder topic's offsets identify the task that wrote the record.
_TASK_BITS = 22
# Kafka offsets are only unique per partition, so the low bits of record_offset hold the partition.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class Subscription:
    """Read options for a streaming source.

    ``starting`` applies to the first start only; a restart resumes from the checkpoint.
    ``fail_on_data_loss=False`` continues when unread records have been deleted. ``max_per_batch``
    limits a batch to that many records, in arrival order; without it a backlog is processed in one
    batch, so that none of it is dropped as late.
    """

    starting: str = "earliest"
    fail_on_data_loss: bool = True
    max_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.starting not in ("earliest", "latest"):
            raise ValueError(
                f"starting must be 'earliest' or 'latest', not {self.starting!r}"
            )
        if self.max_per_batch is not None and self.max_per_batch < 1:
            raise ValueError(
                f"max_per_batch must be at least 1, not {self.max_per_batch}"
            )


def read_folder_stream(
    folder: BatchFolder,
    offset_col: str,
    subscription: Subscription,
    checkpoint_dir: str,
) -> DataFrame:
    """Read a folder as a stream. ``offset_col`` must increase in arrival order.

    ``max_per_batch`` is rejected because Spark can only rate-limit a file source by whole files,
    which are not time-ordered: the first would advance the watermark and drop rows in the others.
    """
    if subscription.max_per_batch:
        raise ValueError(
            f"{folder.root.path} is a folder, which cannot be followed in limited batches; "
            "use a Kafka topic, or work off the backlog with catch-up"
        )
    stream_df = folder.read_stream(
        ignoreMissingFiles=not subscription.fail_on_data_loss
    )
    if subscription.starting == "earliest":
        return stream_df

    def get_latest_offset() -> str:
        max_offset = folder.read().agg(F.max(offset_col)).first()[0]
        return "" if max_offset is None else str(max_offset)

    start_after = (
        Location(stream_df.sparkSession, checkpoint_dir) / "attached-after"
    ).remember(get_latest_offset)
    return (
        stream_df.filter(F.col(offset_col) > int(start_after))
        if start_after
        else stream_df
    )


class FolderTopic:
    """A topic stored as Parquet. Each batch label is published exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = BatchFolder(spark, path, schemas.RECORD)

    def create(self) -> None:
        """Create the topic so that consumers can subscribe before anything is published."""
        self._folder.create()

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return self._folder.read()

    def follow(self, subscription: Subscription, checkpoint_dir: str) -> DataFrame:
        """Stream the records. The starting offset for ``latest`` is saved in ``checkpoint_dir``."""
        return read_folder_stream(
            self._folder, "record_offset", subscription, checkpoint_dir
        )

    def publish(self, records: DataFrame, batch_label: str) -> None:
        """Append records, generating the offset and broker timestamp columns if missing."""
        self.create()
        columns = records.columns
        offset = (
            F.col("record_offset") if "record_offset" in columns else self._new_offset()
        )
        broker_ts = (
            F.col("broker_ts") if "broker_ts" in columns else F.current_timestamp()
        )
        output_df = records.select(
            offset.alias("record_offset"),
            F.col("record_key").cast("binary"),
            F.col("record_value").cast("binary"),
            broker_ts.alias("broker_ts"),
        )
        self._folder.append(output_df, batch_label)

    def next_offset(self) -> int:
        """Return the latest batch's highest offset plus one, or 0 if there is none."""
        offsets = self._folder.read_newest().select("record_offset")
        last = offsets.orderBy(F.desc("record_offset")).first()
        return last.record_offset + 1 if last else 0

    def _new_offset(self) -> Column:
        # monotonically_increasing_id stores the row number in its low 33 bits. Moving the task ID
        # to the low bits instead keeps the offset range of a small batch small.
        row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        return (
            F.shiftleft(row_in_task, _TASK_BITS)
            + F.spark_partition_id()
            + self.next_offset()
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once. Result consumers deduplicate by keeping the highest offset per
    symbol and timestamp, which is safe because a symbol's records share one partition.
    """

    def __init__(self, spark: SparkSession, url: str):
        parts = urlsplit(url)
        self._spark = spark
        self._name = parts.path.strip("/")
        if not parts.netloc or not self._name:
            raise ValueError(f"expected kafka://host:port/topic, not {url!r}")
        self._client = {f"kafka.{key}": value for key, value in parse_qsl(parts.query)}
        self._client["kafka.bootstrap.servers"] = parts.netloc

    def create(self) -> None:
        """No-op: Kafka topics are created on the broker."""

    def read(self) -> DataFrame:
        reader = self._spark.read.format("kafka").options(
            **self.read_options(Subscription())
        )
        return self.as_records(reader.load())

    def follow(self, subscription: Subscription, checkpoint_dir: str) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(
            **self.read_options(subscription)
        )
        return self.as_records(reader.load())

    def publish(self, records: DataFrame, batch_label: str) -> None:
        self.as_kafka_rows(records).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(self, subscription: Subscription) -> dict[str, str]:
        options = {
            **self._client,
            "subscribe": self._name,
            "startingOffsets": subscription.starting,
            "failOnDataLoss": str(subscription.fail_on_data_loss).lower(),
            # A hot symbol skews one Kafka partition; this splits it across several tasks.
            "minPartitions": str(self._spark.sparkContext.defaultParallelism),
        }
        if subscription.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(subscription.max_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        return {**PRODUCER_OPTIONS, **self._client, "topic": self._name}

    @staticmethod
    def as_records(kafka_df: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the common record schema."""
        offset = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
        records = kafka_df.select(offset, "key", "value", "timestamp")
        return records.toDF(*schemas.names(schemas.RECORD))

    @staticmethod
    def as_kafka_rows(records: DataFrame) -> DataFrame:
        """Select the key and value for the Kafka sink. The broker assigns offset and timestamp."""
        return records.select("record_key", "record_value").toDF("key", "value")


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name[?client.setting=value]`` or a path."""
    if str(location).startswith("kafka://"):
        return KafkaTopic(spark, location)
    return FolderTopic(spark, location)
