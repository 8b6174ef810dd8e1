"""Parse and filter exchange trade frames, the raw messages received from the feed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.messages import (
    evaluate_once,
    to_json_message,
    with_parsed_message,
)
from tickloom.functions.numbers import parse_decimal
from tickloom.operators.ranking import top_rows
from tickloom.operators.ticks import all_not_null

# The exchange's keys t and T are ambiguous under Spark's case-insensitive name resolution, so a
# cast renames the fields by position.
_NAMED_TRADE_SCHEMA = (
    "struct<symbol string, price string, quantity string, event_time bigint, trade_time bigint, "
    "trade_id bigint, is_buyer_maker boolean>"
)


def normalise_frames(frames: DataFrame) -> DataFrame:
    """Add ``record_key``, the eight tick fields and ``is_trade`` to every frame.

    Missing or unparseable fields become null and make ``is_trade`` false.
    ``ingest_time`` comes from the recorded receive time, so replays are deterministic.
    """
    message = F.col("message").cast(_NAMED_TRADE_SCHEMA)
    trade = message.withField("price", parse_decimal(message.price)).withField(
        "quantity", parse_decimal(message.quantity)
    )
    return (
        with_parsed_message(frames, F.col("payload"), schemas.EXCHANGE_TRADE)
        .withColumn("trade", evaluate_once(trade))
        .select(
            *frames.columns,
            F.lower("subscription").alias("record_key"),
            "trade.*",
            F.unix_millis("received_at").alias("ingest_time"),
        )
        .withColumn("is_trade", all_not_null(schemas.TRADE_FIELDS))
    )


def to_trade_records(normalised_frames: DataFrame) -> DataFrame:
    """Convert valid trade frames to tick records, using the frame id as the offset."""
    return normalised_frames.filter("is_trade").select(
        F.col("frame_id").alias("record_offset"),
        "record_key",
        to_json_message(schemas.TICK_FIELDS).alias("record_value"),
    )


def first_frames(frames: DataFrame, symbols: Iterable[str], limit: int) -> DataFrame:
    """Return the first ``limit`` frames, valid or not, per given subscription (case-insensitive).

    Only ids are ranked. Each subscription's cutoff id is then used as a scan filter, so payloads
    are not shuffled and files past the highest cutoff are skipped.
    """
    key = F.lower("subscription")
    selected = frames.filter(key.isin([F.lower(F.lit(symbol)) for symbol in symbols]))
    ids = selected.select(key.alias("key"), "frame_id")
    first_ids = top_rows(ids, ["key"], ["frame_id"], limit, "place")
    cutoff_ids = dict(first_ids.groupBy("key").agg(F.max("frame_id")).collect())
    if not cutoff_ids:
        return frames.filter(F.lit(False))
    cutoff_map = F.map_from_arrays(
        F.lit(list(cutoff_ids)), F.lit(list(cutoff_ids.values()))
    )
    frame_id = F.col("frame_id")
    return selected.filter(
        (frame_id <= max(cutoff_ids.values())) & (frame_id <= cutoff_map[key])
    )
