"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local
from tickloom.sources.files import Location, OwnedFolder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    scratch_root = Location(spark, _get_scratch_root(spark))
    folder = OwnedFolder(scratch_root, f"tickloom-{purpose}-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    return _create_folder(spark, purpose).path


def materialise(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates lineage and freezes values that depend on partitioning. Unlike ``checkpoint()``,
    it preserves column pruning, predicate pushdown and accurate size statistics for join planning.
    ``compression`` overrides the session's Parquet codec.
    """
    return IterationCheckpoint().advance(rows, compression)


class IterationCheckpoint:
    """A checkpoint for iterative jobs. Each state replaces the last and may be derived from it."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def advance(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Checkpoint ``rows``, delete the previous checkpoint and return the new state."""
        folder = _create_folder(rows.sparkSession, "stage")
        rows.write.mode("append").parquet(folder.path, compression=compression)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
