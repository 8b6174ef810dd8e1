"""Replay a stored topic in several batches to see how a stream behaves over time.

Reading a backlog in one batch produces no late ticks, revisions or restarts. Splitting it into
batches reproduces them. Every record is delivered exactly once and unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ranking import exact_quantiles
from tickloom.operators.ticks import decode_tick_records
from tickloom.sources.scratch import materialise
from tickloom.sources.topics import open_topic


def split_by_offset(records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split evenly in offset order: record i of n goes to batch ``ceil(num_batches * i / n)``."""
    # Quantiles taken in descending order give the starting offset of each batch.
    inverted_offsets = records.select(F.bitwise_not("record_offset").alias("value"))
    quantiles = exact_quantiles(
        inverted_offsets, [], "value", range(1, num_batches + 1), out_of=num_batches
    )
    start_offsets = (
        sorted(~row.value for row in quantiles.collect()) or [0] * num_batches
    )
    return _split_at_boundaries(records, "record_offset", start_offsets[1:])


def split_by_event_time(tick_records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split into roughly equal batches in event-time order, so that no tick is late."""
    event_time = F.zeroifnull("event_time").alias("event_time")
    timestamped_df = materialise(
        decode_tick_records(tick_records).select(*tick_records.columns, event_time)
    )
    percentiles = [i / num_batches for i in range(num_batches)]
    start_times = (
        timestamped_df.agg(F.percentile_approx("event_time", percentiles)).first()[0]
        or [0] * num_batches
    )
    return [
        batch_df.drop("event_time")
        for batch_df in _split_at_boundaries(
            timestamped_df, "event_time", start_times[1:]
        )
    ]


def _split_at_boundaries(
    df: DataFrame, split_col: str, boundaries: list[int]
) -> list[DataFrame]:
    conditions: list[Column] = [F.col(split_col) >= boundary for boundary in boundaries]
    condition_pairs = zip([F.lit(True), *conditions], [*conditions, F.lit(False)])
    return [
        df.filter(gte_lower & ~gte_upper) for gte_lower, gte_upper in condition_pairs
    ]


def replay(batches: Sequence[DataFrame], topic: str, drain: Callable[[], None]) -> None:
    """Publish each batch to ``topic`` and call ``drain``, which runs a job until it is idle."""
    for batch_number, records in enumerate(batches, start=1):
        open_topic(records.sparkSession, topic).publish(
            records, f"replay.{batch_number}"
        )
        drain()
