"""Tests for tables, batch folders, topics and scratch storage."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_sorted_rows
from tickloom.sources import scratch, tables
from tickloom.sources.deliveries import BatchFolder
from tickloom.sources.files import Location
from tickloom.sources.tables import Table
from tickloom.sources.topics import FolderTopic, KafkaTopic, Subscription, open_topic

ROW_SCHEMA = "day int, value int"


def failing(rows):
    return rows.withColumn("value", F.raise_error("lost executor").cast("int"))


def test_table_replaces_only_written_or_cleared_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, "day")
    assert table.replace(make_df(spark, ROW_SCHEMA, [(1, 10), (2, 20), (3, 30)])) == [
        "1",
        "2",
        "3",
    ]
    unchanged_files = [file for file in table.read().inputFiles() if "day=1" in file]
    table.replace(make_df(spark, ROW_SCHEMA, [(2, 21)]), also_clear=[3])
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [(1, 10), (2, 21)]
    assert unchanged_files and set(unchanged_files) < set(table.read().inputFiles())


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = Table(spark, tmp_path, "day")
    updates_df = make_df(spark, ROW_SCHEMA, [(1, 11)])
    table.replace(make_df(spark, ROW_SCHEMA, [(1, 10)]))
    with pytest.raises(Exception, match="lost executor"):
        table.merge(updates_df, failing)
    assert collect_sorted_rows(table.read()) == [(1, 10)]
    table.merge(
        updates_df, lambda rows: rows.groupBy("day").agg(F.max("value").alias("value"))
    )
    assert collect_sorted_rows(table.read()) == [(1, 11)]


def test_direct_parquet_read_of_rewritten_table_fails_instead_of_duplicating_rows(
    spark, tmp_path
):
    for _ in range(2):
        tables.replace_table(make_df(spark, ROW_SCHEMA, [(1, 10)]), tmp_path, "day")
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_merge_combines_only_incoming_keys_without_shuffling_other_rows(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path, "day")
    captured = {}
    table.replace(
        make_df(spark, ROW_SCHEMA, [(1, value) for value in range(50)] + [(2, 0)])
    )
    original_replace = table.replace

    def combine(rows):
        captured["combined"] = collect_sorted_rows(rows)
        return rows.distinct()

    def spy_replace(rows, keep):
        captured["plan"] = keep._jdf.queryExecution().executedPlan().toString()
        return original_replace(rows, keep=keep)

    monkeypatch.setattr(table, "replace", spy_replace)
    table.merge(make_df(spark, ROW_SCHEMA, [(1, 7), (1, 50)]), combine, ["value"])
    assert captured["combined"] == [(1, 7), (1, 7), (1, 50)]
    assert "Exchange" not in captured["plan"].partition("FileScan")[0]
    assert collect_sorted_rows(table.read()) == [(1, value) for value in range(51)] + [
        (2, 0)
    ]


def test_empty_table_preserves_schema_and_partitioning(spark, tmp_path):
    empty_df = make_df(spark, ROW_SCHEMA, [])
    stored_df = tables.replace_table(empty_df, tmp_path, "day")
    assert stored_df.isEmpty() and stored_df.dtypes == empty_df.dtypes
    with pytest.raises(ValueError, match="divided by day"):
        Table(spark, tmp_path).replace(empty_df)


def test_writer_removes_only_its_own_outdated_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "GRACE_WRITES", 2)
    tables.replace_table(make_df(spark, ROW_SCHEMA, [(1, 0)]), tmp_path)
    versions_dir = tmp_path / "_versions"
    (versions_dir / "notes.txt").write_text("not the table's")
    table = Table(spark, tmp_path)
    for value in range(4):
        table.replace(make_df(spark, ROW_SCHEMA, [(1, value)]))
    retained_versions = [f"version={version:09d}" for version in (1, 4, 5)]
    assert sorted(path.name for path in versions_dir.iterdir()) == [
        "notes.txt",
        *retained_versions,
    ]
    assert [Path(path).name for path in table.unused_versions()] == retained_versions[
        :2
    ]


def test_batch_append_is_atomic_and_idempotent_per_label(spark, tmp_path):
    folder = BatchFolder(spark, tmp_path, ROW_SCHEMA)
    df = make_df(spark, ROW_SCHEMA, [(1, 10)])
    with pytest.raises(Exception, match="lost executor"):
        folder.append(failing(df), "first")
    folder.append(df.limit(0), "empty")
    for label in ("first", "first", "second"):
        folder.append(df, label)
    assert collect_sorted_rows(folder.read()) == [(1, 10)] * 2
    assert not folder.holds("empty")


def test_publish_does_not_list_previous_batches(spark, tmp_path, monkeypatch):
    record_df = make_df(spark, "record_key string, record_value string", [("k", "{}")])
    FolderTopic(spark, tmp_path).publish(record_df, "first")
    for batch_number in range(2, 1001):
        (tmp_path / f"{batch_number:012d}").symlink_to(tmp_path / f"{1:012d}")
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    monkeypatch.setattr(
        Location, "_matches", lambda *_: pytest.fail("a folder was listed")
    )

    topic = FolderTopic(spark, tmp_path)
    for label in ("second", "first", "second"):
        topic.publish(record_df, label)
    assert len(exists_calls) < 80
    assert max(path.name for path in tmp_path.glob("0*")) == f"{1001:012d}"


def test_offsets_are_unique_and_increase_across_batches(spark, tmp_path):
    for label in "ab":
        records_df = make_df(
            spark, "record_key string, record_value string", [(label, "{}")] * 50
        )
        open_topic(spark, tmp_path).publish(records_df, label)
    published_df = FolderTopic(spark, tmp_path).read()
    offsets, keys = zip(
        *collect_sorted_rows(published_df, "record_offset", "record_key")
    )
    assert len(set(offsets)) == 100 and list(keys) == [b"a"] * 50 + [b"b"] * 50


def test_retried_tasks_publish_each_record_exactly_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    records_df = make_df(
        spark, "record_key string, record_value string", [("k", "{}")] * 50
    )
    FolderTopic(spark, tmp_path).publish(
        records_df.mapInArrow(fail_on_first_attempt, records_df.schema), "retried"
    )
    offsets = collect_sorted_rows(FolderTopic(spark, tmp_path).read(), "record_offset")
    assert len(offsets) == len(set(offsets)) == 50


def test_kafka_url_is_parsed_into_connector_options(spark):
    # The broker addresses are placeholders; no connection is opened.
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/ticks?security.protocol=SSL&retries=9"
    )
    read_options = topic.read_options(
        Subscription("latest", fail_on_data_loss=False, max_per_batch=7)
    )
    assert read_options.items() >= {
        ("kafka.bootstrap.servers", "one:9092,two:9092"),
        ("kafka.security.protocol", "SSL"),
        ("subscribe", "ticks"),
        ("startingOffsets", "latest"),
        ("failOnDataLoss", "false"),
        ("maxOffsetsPerTrigger", "7"),
    }
    expected_write_options = {
        ("topic", "ticks"),
        ("kafka.acks", "all"),
        ("kafka.retries", "9"),
    }
    assert topic.write_options().items() >= expected_write_options
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_rows_map_to_records_and_back(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_rows = [
        (b"k", b"v", 3, 17, at(0)),
        (b"k", b"v", 4, 17, at(1)),
        (b"k", b"v", 3, 18, at(2)),
    ]
    records_df = KafkaTopic.as_records(make_df(spark, schema, kafka_rows))
    offsets, timestamps = zip(
        *collect_sorted_rows(records_df, "record_offset", "broker_ts")
    )
    assert len(set(offsets)) == 3 and timestamps == (at(0), at(1), at(2))
    assert (
        collect_sorted_rows(KafkaTopic.as_kafka_rows(records_df), "key", "value")
        == [(b"k", b"v")] * 3
    )


def test_iteration_checkpoint_deletes_previous_state_after_advancing(spark):
    checkpoint = scratch.IterationCheckpoint()
    first_df = checkpoint.advance(make_df(spark, ROW_SCHEMA, [(1, 10)]))
    second_df = checkpoint.advance(first_df.withColumn("value", F.col("value") + 1))
    assert collect_sorted_rows(second_df) == [(1, 11)]
    assert not any(Location(spark, file).exists() for file in first_df.inputFiles())


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = scratch.materialise(make_df(spark, ROW_SCHEMA, [(1, 10)])).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.master": "yarn"}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark, "stage")
