"""An append-only Parquet folder written in atomic, labelled batches."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.files import Location, OwnedFolder

_LABEL = "_label"


class BatchFolder:
    """A single-writer folder that supports batch and streaming reads.

    Each batch is committed by an atomic rename, and each label is committed at most once.
    This makes appends from ``foreachBatch`` idempotent when a micro-batch is retried.

    Batches are numbered consecutively and each label has a marker, so the writer only needs a
    few existence checks. It never lists the folder, regardless of its size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self.root = Location(spark, path)
        self._schema = schema
        self._markers = self.root / "_labels"
        self._seen = 0

    def create(self) -> None:
        """Create the folder so readers can start before the first batch is committed."""
        self.root.ensure_folder()

    def read(self) -> DataFrame:
        """Read all committed batches and any other Parquet files in the folder."""
        return self._read(self.root)

    def read_newest(self) -> DataFrame:
        """Read the latest batch, or the whole folder if no batch has been committed."""
        return self._read(self._delivery(self._count()) if self._count() else self.root)

    def read_stream(self, **options: object) -> DataFrame:
        """Read the folder as a stream, passing ``options`` to Spark's file source."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.options(recursiveFileLookup=True, **options).parquet(
            self.root.path
        )

    def holds(self, label: str) -> bool:
        """Return whether a batch has been committed under ``label``."""
        return (self._markers / label).exists() or label == self._newest_label()

    def append(self, df: DataFrame, label: str) -> None:
        """Commit ``df`` as a batch, unless it is empty or ``label`` is already committed.

        ``df`` is always evaluated, because a stateful streaming query only commits its state
        when the micro-batch is consumed.
        """
        if not re.fullmatch(r"\w[\w.-]*", label):
            raise ValueError(
                f"a label is a word that may hold '.' and '-', not {label!r}"
            )
        staging_dir = OwnedFolder(self.root, f"_draft-{uuid.uuid4().hex}")
        try:
            # An empty batch creates no partition folder, so detecting it needs no extra action.
            writer = df.withColumn("delivery", F.lit("rows")).write.partitionBy(
                "delivery"
            )
            writer.mode("append").parquet(staging_dir.path)
            partition_dir = staging_dir / "delivery=rows"
            if partition_dir.exists() and not self.holds(label):
                # The latest batch acts as its own marker, so one rename commits data and label.
                if previous_label := self._newest_label():
                    (self._markers / previous_label).ensure_folder()
                (partition_dir / _LABEL).create_text(label)
                partition_dir.rename_to(self._delivery(self._count() + 1))
        finally:
            staging_dir.remove()

    def _delivery(self, batch_number: int) -> Location:
        return self.root / f"{batch_number:012d}"

    def _count(self) -> int:
        """Find the latest batch number by exponential search from the last known batch."""
        step = 1
        while step:
            if self._delivery(self._seen + step).exists():
                self._seen += step
                step *= 2
            else:
                step //= 2
        return self._seen

    def _newest_label(self) -> str | None:
        batch_count = self._count()
        return (
            (self._delivery(batch_count) / _LABEL).read_text() if batch_count else None
        )

    def _read(self, folder: Location) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(folder.path)
