"""Validate ticks and convert them to and from keyed JSON records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas, settings
from tickloom.functions.messages import (
    json_string,
    evaluate_once,
    to_json_message,
    with_parsed_message,
)
from tickloom.functions.times import from_epoch_ms, is_epoch_ms
from tickloom.operators.ranking import top_rows


def all_not_null(fields: list[str]) -> Column:
    """Return whether all ``fields`` are non-null, in a form that allows Parquet filter pushdown."""
    return F.expr(" and ".join(f"`{field}` is not null" for field in fields))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that can be aggregated into bars. Only ``ingest_time`` may be null.

    Duplicates, unusual symbols and non-positive prices are kept as the exchange reported them.
    """
    return ticks.filter(
        all_not_null(schemas.TRADE_FIELDS) & is_epoch_ms(F.col("event_time"))
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize ticks as records keyed by lower-case symbol, with the non-null fields as JSON."""
    return ticks.select(
        F.lower("symbol").alias("record_key"),
        to_json_message(schemas.TICK_FIELDS).alias("record_value"),
    )


def decode_tick_records(records: DataFrame) -> DataFrame:
    """Add the eight tick fields to each record, flagging valid JSON objects as ``readable``.

    A field with the wrong JSON type becomes null, including a symbol that is not a string.
    """
    decoded = with_parsed_message(
        records, F.col("record_value").cast("string"), schemas.TICK_MESSAGE
    )
    is_readable = F.col("message").isNotNull().alias("readable")
    flattened = decoded.select(*records.columns, "message.*", is_readable)
    return flattened.withColumn("symbol", evaluate_once(json_string(F.col("symbol"))))


def ticks_from_records(records: DataFrame) -> DataFrame:
    """Decode tick records and return the valid ticks with their ``record_offset``."""
    return valid_ticks(decode_tick_records(records)).select(
        "record_offset", *schemas.TICK_FIELDS
    )


def timestamped_ticks(records: DataFrame) -> DataFrame:
    """Decode trades, converting event and ingest time to timestamps. Either may be null."""
    required_fields = [field for field in schemas.TRADE_FIELDS if field != "event_time"]
    return (
        decode_tick_records(records)
        .filter(all_not_null(required_fields))
        .select(
            "record_offset",
            *required_fields,
            from_epoch_ms(F.col("event_time")).alias("event_ts"),
            from_epoch_ms(F.col("ingest_time")).alias("ingest_ts"),
        )
    )


def rejected_tick_records(records: DataFrame) -> DataFrame:
    """Return the records that ``ticks_from_records`` drops, with ``reason`` and ``bad_fields``."""
    decoded = decode_tick_records(records)
    decoded = decoded.withColumn("event_time", from_epoch_ms(F.col("event_time")))
    null_field_names = [
        F.when(F.col(field).isNull(), field) for field in schemas.TRADE_FIELDS
    ]
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("bad_fields") == "event_time", "no_event_time")
        .otherwise("invalid")
    )
    return (
        decoded.filter(~all_not_null(schemas.TRADE_FIELDS))
        .withColumn("bad_fields", F.concat_ws(",", *null_field_names))
        .select(*records.columns, reason.alias("reason"), "bad_fields")
    )


def inspect_records(records: DataFrame) -> DataFrame:
    """Parse each record with the short four-field schema, returning payload and broker time."""
    decoded = with_parsed_message(
        records, F.col("record_value").cast("string"), schemas.SHORT_TICK
    )
    return decoded.select(
        "record_offset",
        F.col("record_key").cast("string"),
        "message.symbol",
        "message.price",
        "message.quantity",
        F.col("message.timestamp").alias("payload_time"),
        from_epoch_ms(F.col("message.timestamp")).alias("event_ts"),
        "broker_ts",
    )


def first_trades(
    ticks: DataFrame, limit: int = settings.FIRST_TRADES_LIMIT
) -> DataFrame:
    """Return each symbol's first ``limit`` valid ticks, with ``trade_no`` in exchange order."""
    order = [
        "event_time",
        "trade_id",
        "price",
        "quantity",
        "trade_time",
        "is_buyer_maker",
    ]
    return top_rows(
        ticks, ["symbol"], [*order, F.asc_nulls_last("ingest_time")], limit, "trade_no"
    )
