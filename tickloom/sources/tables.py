"""Versioned Parquet output tables with atomic overwrites.

Overwriting Parquet in place deletes the old data before the new data is committed, and cannot read
from the path being overwritten. Instead, each write goes to a new ``version=N`` folder and is
committed by adding an index file that maps each partition to its current version. An interrupted
write leaves the table unchanged, and unaffected partitions are not copied.

Versions are stored under ``_versions``, which Spark's file listing ignores. Reading the table's
folder as plain Parquet therefore finds no data, rather than duplicate rows from every version.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.joins import bitmap_split
from tickloom.sources.files import Location, OwnedFolder

_INDEX_FILE = "_index.json"
# Number of writes for which superseded files are retained, so in-flight reads can finish.
GRACE_WRITES = 10


class Table:
    """A single-writer table, optionally partitioned by a date, number or simple string column.

    New rows are rebalanced so that small partitions get one file each and large partitions are
    split across multiple tasks.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._root = Location(spark, path) / "_versions"
        self._partition_by = partition_by
        self._own_versions: dict[str, OwnedFolder] = {}
        self._recently_live: deque[set[str]] = deque(maxlen=GRACE_WRITES)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._index() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Partition pruning applies as usual."""
        index = self._index()
        if index is None:
            raise FileNotFoundError(f"no table has been written to {self._root.path}")
        schema = StructType.fromJson(index["schema"])
        paths = [
            f"{self._root.path}/{version}/{partition}"
            for partition, version in index["parts"].items()
        ]
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(*null_cols)
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self,
        rows: DataFrame,
        also_clear: Iterable[object] = (),
        keep: DataFrame | None = None,
    ) -> list[str]:
        """Overwrite the partitions present in ``rows``, or the whole table if unpartitioned.

        Partitions in ``also_clear`` are overwritten even if ``rows`` has no data for them.
        ``keep`` holds existing rows from the overwritten partitions to copy without a shuffle.
        Returns the written partition values as strings.
        """
        index = self._index() or {"partition_by": self._partition_by, "parts": {}}
        if index["partition_by"] != self._partition_by:
            raise ValueError(f"{self._root.path} is divided by {index['partition_by']}")
        version, folder = self._new_version()
        written_partitions = self._write(rows, keep, folder)

        cleared_partitions = {f"{self._partition_by}={value}" for value in also_clear}
        partition_versions = {
            partition: stored_version
            for partition, stored_version in index["parts"].items()
            if partition not in cleared_partitions
        }
        partition_versions.update(dict.fromkeys(written_partitions, version))
        index.update(schema=rows.schema.jsonValue(), parts=partition_versions)
        (folder / _INDEX_FILE).create_text(json.dumps(index))

        self._release_own_versions({version, *partition_versions.values()})
        return [name.partition("=")[2] for name in written_partitions if name]

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ) -> None:
        """Rewrite the partitions affected by ``updates`` as ``combine(existing + updates)``.

        If ``combine`` operates per key, pass ``keys`` so existing rows with other keys can skip it.
        """
        if not self.exists():
            self.replace(combine(updates))
            return
        candidates, unaffected = self._affected_by(updates, keys)
        self.replace(
            combine(candidates.select(*updates.columns).union(updates)), keep=unaffected
        )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates``, replacing any existing rows that match on ``keys``."""
        candidates, unaffected = self._affected_by(updates, keys)
        unmatched = candidates.join(updates, list(keys), "left_anti")
        self.replace(updates.unionByName(unmatched), keep=unaffected)

    def unused_versions(self) -> list[str]:
        """List unreferenced version folders. Those from earlier runs need separate cleanup."""
        current_version = self._current_version()
        if current_version is None:
            return []
        live_versions = set(self._index()["parts"].values())
        older_versions = [
            version
            for version in self._root.names("version=*")
            if version < current_version
        ]
        return [
            (self._root / version).path
            for version in older_versions
            if version not in live_versions
        ]

    def _affected_by(
        self, updates: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split affected partitions into rows whose keys may match ``updates``, and the rest."""
        existing = self.read()
        if self._partition_by:
            affected_partitions = (
                updates.select(self._partition_by).distinct().collect()
            )
            existing = existing.filter(
                F.col(self._partition_by).isin([row[0] for row in affected_partitions])
            )
        return (
            bitmap_split(existing, updates.select(*keys)) if keys else (existing, None)
        )

    def _current_version(self) -> str | None:
        versions_desc = reversed(self._root.names("version=*"))
        return next(
            (
                name
                for name in versions_desc
                if (self._root / name / _INDEX_FILE).exists()
            ),
            None,
        )

    def _index(self) -> dict | None:
        version = self._current_version()
        return (
            json.loads((self._root / version / _INDEX_FILE).read_text())
            if version
            else None
        )

    def _new_version(self) -> tuple[str, OwnedFolder]:
        last_version = self._root.last_name("version=*") or "version=0"
        version = f"version={int(last_version.partition('=')[2]) + 1:09d}"
        self._own_versions[version] = OwnedFolder(self._root, version)
        return version, self._own_versions[version]

    def _write(
        self, rows: DataFrame, keep: DataFrame | None, folder: OwnedFolder
    ) -> list[str]:
        partition_cols = [self._partition_by] if self._partition_by else []
        if partition_cols:
            rows = rows.hint("rebalance", *partition_cols)
        if keep is not None:
            rows = rows.unionByName(keep)
        rows.write.partitionBy(partition_cols).mode("append").parquet(folder.path)
        return folder.names(f"{self._partition_by}=*") if partition_cols else [""]

    def _release_own_versions(self, live_versions: set[str]) -> None:
        self._recently_live.append(live_versions)
        for version in self._own_versions.keys() - set().union(*self._recently_live):
            self._own_versions.pop(version).remove()


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` with ``Table.replace`` and return the whole table."""
    table = Table(rows.sparkSession, path, partition_by)
    table.replace(rows)
    return table.read()
