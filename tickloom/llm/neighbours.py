"""A distributed ``lead`` over a global ordering of the table."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.carried import get_packed_column, unpack_row, pack_row
from tickloom.session import get_parallelism

_RANGES_PER_TASK = 16


def with_next_row(df: DataFrame, order_by: str, *columns: str) -> DataFrame:
    """Add a ``next`` struct with the following row's ``columns``, wrapping from last to first.

    Rows are sorted by the integer column ``order_by``, with ties broken by ``columns``. The table
    is range-partitioned on sampled bounds, and the first row of each range is replicated to the
    previous range, so only one shuffle is needed. Rows with a null ``order_by`` are excluded from
    the ordering and get a null ``next``.
    """
    sort_key = F.col(order_by).cast("bigint")
    range_starts = _sample_range_bounds(df.select(sort_key.alias("place")))
    bounds = F.from_json(F.lit(json.dumps(range_starts)), "array<bigint>")
    null_range_id = -1 - F.pmod(F.hash(*columns), F.lit(len(range_starts)))
    range_id = F.when(sort_key.isNull(), null_range_id).otherwise(
        _find_floor_bound(bounds, len(range_starts), sort_key)
    )

    original = F.struct(F.col("home").alias("range"), F.lit(False).alias("lent"))
    previous_range_id = F.pmod(F.col("home") - 1, len(range_starts))
    replica = F.struct(previous_range_id.alias("range"), F.lit(True).alias("lent"))
    is_range_start = F.col("place") == F.get(bounds, "home")
    copies = F.when(is_range_start, F.array(original, replica)).otherwise(
        F.array(original)
    )

    values = F.struct(*(get_packed_column(df, name).alias(name) for name in columns))
    range_window = Window.partitionBy("range").orderBy("lent", "place", "values")
    # Repartition before adding "values", which duplicates other columns, to reduce shuffle size.
    return (
        df.select(pack_row(df), sort_key.alias("place"), range_id.alias("home"))
        .select("row", "place", F.inline(copies))
        .repartition(get_parallelism(df.sparkSession), "range")
        .withColumn("values", values)
        .withColumn("next", F.lead("values").over(range_window))
        .filter(~F.col("lent"))
        .select(
            *unpack_row(df, {"next": F.when(F.col("place").isNotNull(), F.col("next"))})
        )
    )


def _sample_range_bounds(sort_keys: DataFrame) -> list[int]:
    """Return the minimum key and a uniform sample of about ``_RANGES_PER_TASK`` keys per task."""
    count, min_key = sort_keys.agg(F.count("place"), F.min("place")).first()
    stride = count // (_RANGES_PER_TASK * get_parallelism(sort_keys.sparkSession)) + 1
    sample = (
        sort_keys.dropna()
        .filter(F.pmod(F.xxhash64("place"), F.lit(stride)) == 0)
        .distinct()
    )
    return sorted({min_key or 0, *(row.place for row in sample.collect())})


def _find_floor_bound(bounds: Column, num_bounds: int, sort_key: Column) -> Column:
    """Binary search the sorted ``bounds`` for the index of the last bound <= ``sort_key``."""
    steps = F.lit([1 << bit for bit in reversed(range(num_bounds.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds, index + step) <= sort_key, index + step
        ).otherwise(index),
    )
