import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_docs_df,
    sort_rows,
    make_mixed_corpus,
    random_text,
)
from tickloom.llm.sharding import with_shards, write_shards


def run_sharding(docs, num_shards: int, **options):
    size = F.octet_length("text")
    group = F.col("text")
    identity = F.col("doc_id")
    return with_shards(
        docs, num_shards, size=size, group=group, identity=identity, **options
    )


def assert_contiguous_slots(assignments) -> None:
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_skewed_group_and_colocates_small_groups(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(5, 40)) for _ in range(1500)]
    texts = texts * 2 + [random_text(rng, 30)] * 1500
    docs = make_docs_df(spark, list(enumerate(texts)))
    assignments = run_sharding(docs, 10, ranges_per_shard=32).collect()

    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += len(row.text.encode())
    mean_size = sizes.total() / 10
    tolerance = max(len(text.encode()) for text in texts) + 2 * mean_size / 32
    assert all(abs(sizes[shard] - mean_size) <= tolerance for shard in range(10))
    assert_contiguous_slots(assignments)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in assignments}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        texts[-1]
    ]
    repartitioned_assignments = run_sharding(
        docs.repartition(3), 10, ranges_per_shard=32
    ).collect()
    assert sort_rows(repartitioned_assignments) == sort_rows(assignments)


def test_edge_case_rows_are_all_sharded_and_written_in_slot_order(spark, tmp_path):
    rows = make_mixed_corpus() + [(7, "the same row")] * 200
    sharded_df = run_sharding(
        make_docs_df(spark, rows).withColumn("slot", F.lit("old")), 6
    )
    assignments = sharded_df.collect()
    assert sort_rows(row[:-2] for row in assignments) == sort_rows(
        (*row, *COLLIDING_COLUMNS) for row in rows
    )
    assert_contiguous_slots(assignments)

    write_shards(
        sharded_df.select("doc_id", "text", "shard", "slot"), str(tmp_path / "shards")
    )
    for shard, count in Counter(row.shard for row in assignments).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_empty_input(spark):
    assert run_sharding(make_docs_df(spark, []), 4).collect() == []
