"""Shards of near equal size, cut at sampled splitters.

Records are ordered by the hash of their group, which shuffles the corpus and puts a group's records
side by side. A sample, drawn in proportion to size, gives quantiles that cut this order into many
ranges per shard. The ranges are measured exactly, overfull ones are sampled and cut again, and
consecutive ranges are then gathered into shards. Only the sample and one row per range, neither of
which grows with the data, are ever collected.
"""

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.carried import unpack_row, pack_row
from tickloom.session import register_pickle_by_value, get_parallelism
from tickloom.sources.scratch import materialise

RANGES_PER_SHARD = 128
_SAMPLES_PER_RANGE = 16
# Keys are a group's and a record's hash in hex. This character sorts after every hex digit.
_HASH_DIGITS = 16
_MAX_KEY_SENTINEL = "~"


def with_shards(
    rows: DataFrame,
    shards: int,
    *,
    size: Column,
    group: Column,
    identity: Column,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add ``shard``, from 0 to ``shards - 1``, and ``slot``, gapless from 0 in each shard.

    A shard's total ``size`` differs from the mean by at most the largest record plus two of its
    ``ranges_per_shard`` ranges. Records of one ``group`` share a shard unless their range is
    overfull; then they are told apart by ``identity``. Rows that are equal in both stay together,
    like one large record, but get slots of their own. Null is a group and an identity like any
    other, and a null or smaller size counts as 1. The result does not depend on how ``rows`` is
    partitioned; with few records, shards may stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    register_pickle_by_value()
    spark = rows.sparkSession
    key = F.concat(
        *(F.lpad(F.hex(F.xxhash64(c)), _HASH_DIGITS, "0") for c in (group, identity))
    )
    weight = F.greatest(size, F.lit(1)).cast("bigint")
    records = materialise(rows.select(key.alias("key"), weight.alias("size")))
    splitters, ranges = _compute_ranges(
        records, max(shards * ranges_per_shard, get_parallelism(spark))
    )

    middles = (ranges["size"].cumsum() - ranges["size"] / 2) / ranges["size"].sum()
    ranges["shard"] = (middles * shards).astype("int32").clip(upper=shards - 1)
    ranges["first_slot"] = ranges.groupby("shard")["rows"].cumsum() - ranges["rows"]
    plan = spark.createDataFrame(
        pa.Table.from_pandas(ranges[["range", "shard", "first_slot"]])
    )

    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    return (
        rows.select(pack_row(rows), key.alias("key"))
        .withColumn("range", _range_index(splitters))
        .join(F.broadcast(plan), "range")
        .select(*unpack_row(rows, {"shard": F.col("shard"), "slot": slot}))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new folder per shard, whose files hold its rows in slot order when read by name."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_ranges(records: DataFrame, wanted: int) -> tuple[list[str], pd.DataFrame]:
    """Splitters between which nothing divisible is overfull, and each range's exact totals."""
    target = (records.agg(F.sum("size")).first()[0] or 1) / wanted
    groups = records.withColumn("cut", F.substring("key", 1, _HASH_DIGITS))
    splitters = sorted(_sample_range_bounds(groups, target, seed=0))
    for seed in count(1):
        placed = records.withColumn("range", _range_index(splitters))
        totals = placed.groupBy("range").agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        ranges = totals.toArrow().sort_by("range").to_pandas()
        overfull = ranges.query("size - largest > 2 * @target and low != high")
        if overfull.empty:
            return splitters, ranges
        crowded = placed.where(F.col("range").isin(overfull["range"].tolist()))
        finer = _sample_range_bounds(
            crowded.withColumn("cut", F.col("key")), target, seed
        )
        # Cutting off the last key makes headway even if the sample does not.
        splitters = sorted({*splitters, *finer, *overfull["high"]})


def _sample_range_bounds(records: DataFrame, target: float, seed: int) -> set[str]:
    """Values of ``cut`` about ``target`` bytes apart. A heavier value gets a range of its own."""
    spacing = target / _SAMPLES_PER_RANGE
    draw = F.pmod(F.xxhash64("key", F.lit(seed)), 1 << 40) / (1 << 40)
    sample = (
        records.where(draw * spacing < F.col("size"))
        .groupBy("cut")
        .agg(F.sum(F.greatest("size", F.lit(round(spacing)))).alias("weight"))
        .toArrow()
        .sort_by("cut")
        .to_pandas()
    )
    quantiles = np.diff(sample["weight"].cumsum() // target, prepend=0)
    return {
        *sample["cut"][quantiles > 0],
        *sample["cut"][quantiles > 1] + _MAX_KEY_SENTINEL,
    }


def _range_index(splitters: list[str]) -> Column:
    """How many splitters do not exceed ``key``."""
    bounds = np.array(splitters, f"S{2 * _HASH_DIGITS + 1}")

    def search(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False).astype(bounds.dtype)
        return pa.array(np.searchsorted(bounds, keys, "right"))

    return F.zeroifnull(F.arrow_udf(search, "long")("key"))
