"""Encode, decode and validate the records of the bar and forecast topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.messages import (
    evaluate_once,
    to_json_message,
    with_parsed_message,
)
from tickloom.functions.times import parse_instant
from tickloom.operators.symbols import Universe
from tickloom.operators.ticks import all_not_null

RESULT_KEY = ["symbol", "event_ts"]


def encode_results(df: DataFrame) -> DataFrame:
    """Serialize bars or forecasts as records keyed by symbol, with the whole row as JSON."""
    return df.select(
        F.col("symbol").alias("record_key"),
        to_json_message(df.columns).alias("record_value"),
    )


def _decode(
    records: DataFrame, schema: str, time_col: Column, allow_nan: bool
) -> DataFrame:
    json_text = F.col("record_value").cast("string")
    return (
        with_parsed_message(records, json_text, schema, allow_nan=allow_nan)
        .select(
            *records.columns,
            "message.*",
            F.col("message").isNotNull().alias("readable"),
        )
        .withColumn("event_ts", evaluate_once(parse_instant(time_col)))
    )


def decode_bars(records: DataFrame) -> DataFrame:
    """Parse each record, adding the bar fields as published and a ``readable`` flag."""
    return _decode(records, schemas.BAR_MESSAGE, F.col("event_ts"), allow_nan=False)


def decode_forecasts(records: DataFrame, *, features: bool = False) -> DataFrame:
    """Parse each record, adding the forecast fields as published and a ``readable`` flag.

    If ``event_ts`` is missing or empty, fall back to ``window_end_time``, which older publishers
    use. Features make up half of a message, so they are parsed only if ``features`` is set.
    """
    schema = schemas.FEATURE_MESSAGE if features else schemas.FORECAST_MESSAGE
    raw_ts = F.when(F.col("event_ts") != "", F.col("event_ts")).otherwise(
        F.col("window_end_time")
    )
    return _decode(records, schema, raw_ts, allow_nan=True).drop("window_end_time")


def _routing_symbol(symbol: Column) -> Column:
    return F.when(symbol != "", F.upper(symbol))


def _validate_records(decoded: DataFrame, required_fields: list[str]) -> DataFrame:
    is_valid = (F.col("symbol") != "") & all_not_null([*RESULT_KEY, *required_fields])
    return decoded.withColumns(
        {"usable": is_valid, "symbol": _routing_symbol(F.col("symbol"))}
    )


def validate_bars(records: DataFrame) -> DataFrame:
    """Decode bar records, upper-case the symbol and flag valid rows as ``usable``.

    A valid bar has a symbol, a timestamp and all four prices.
    """
    return _validate_records(decode_bars(records), schemas.PRICE_FIELDS)


def validate_forecasts(records: DataFrame, *, features: bool = False) -> DataFrame:
    """Decode forecast records, upper-case the symbol and flag valid rows as ``usable``.

    A valid forecast has a symbol, a timestamp and a ``forecast`` array.
    """
    return _validate_records(decode_forecasts(records, features=features), ["forecast"])


def filter_valid(validated: DataFrame) -> DataFrame:
    """Keep the ``usable`` records, dropping the validation flags and the raw key and value."""
    return validated.filter("usable").drop(
        "usable", "readable", "record_key", "record_value"
    )


def keep_raw_if_rejected(validated: DataFrame, is_rejected: Column) -> DataFrame:
    """Null out the raw value unless the record is rejected, to reduce the cost of caching."""
    return validated.withColumn(
        "record_value", F.when(is_rejected, F.col("record_value"))
    )


def valid_bars(records: DataFrame) -> DataFrame:
    """Return the valid bar records, including revisions and duplicates."""
    return filter_valid(validate_bars(records))


def valid_forecasts(records: DataFrame, *, features: bool = False) -> DataFrame:
    """Return the valid forecast records, including revisions and duplicates."""
    return filter_valid(validate_forecasts(records, features=features))


def last_revisions(results: DataFrame) -> DataFrame:
    """Deduplicate by symbol and event time, keeping the highest-offset record with its nulls."""
    value_columns = [column for column in results.columns if column not in RESULT_KEY]
    latest_values = [
        F.max_by(column, "record_offset").alias(column) for column in value_columns
    ]
    return results.groupBy(*RESULT_KEY).agg(*latest_values)


def routing_status() -> Column:
    """Return a record's rejection reason, or ``kept`` if it is accepted.

    Requires the ``readable``, ``symbol`` and ``listed`` columns.
    """
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(~F.col("listed"), "unlisted")
        .otherwise("kept")
    )


def union_result_topics(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union bars and forecasts, adding a ``topic`` column that identifies the source."""
    return bars.withColumn("topic", F.lit("bars")).unionByName(
        forecasts.withColumn("topic", F.lit("forecasts")), allowMissingColumns=True
    )


def route_records(records: DataFrame, universe: Universe) -> DataFrame:
    """Add the ``symbol`` parsed from each record's value, and its routing ``status``."""
    payload = F.col("record_value").cast("string")
    decoded = with_parsed_message(
        records, payload, schemas.SYMBOL_MESSAGE, allow_nan=True
    ).select(
        *records.columns,
        _routing_symbol(F.col("message.symbol")).alias("symbol"),
        F.col("message").isNotNull().alias("readable"),
    )
    flagged = universe.mark_listed(decoded)
    return flagged.select(*records.columns, "symbol", routing_status().alias("status"))
