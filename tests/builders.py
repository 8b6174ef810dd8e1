"""Builders for small test inputs. All symbols, trades and malformed messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas

# A UTC midnight that is also a block boundary for every blockwise operator.
T0 = 86_400 * 19_712
CLOSES_SCHEMA = "symbol string, event_ts timestamp, close double"
RETURNS_SCHEMA = "symbol string, event_ts timestamp, log_return double"


def epoch_ms(second: float) -> int:
    """Return the time ``second`` seconds after T0 in epoch milliseconds."""
    return T0 * 1000 + round(second * 1000)


def at(second: float) -> datetime:
    """Return the UTC datetime ``second`` seconds after T0."""
    return datetime.fromtimestamp(T0, UTC) + timedelta(seconds=float(second))


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write(path: Path, schema: str, rows: list) -> str:
    """Write the rows to a new Parquet file in the directory ``path``."""
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        path / f"{len(list(path.iterdir())):04d}.parquet",
    )
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows as tuples, with timestamps as timezone-aware datetimes."""
    selected_df = df.select(*(columns or df.columns))
    table = selected_df.orderBy(*selected_df.columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def make_tick(second: float, price: float = 10.0, **fields) -> dict:
    time_ms = epoch_ms(second)
    return {
        "symbol": "AAA",
        "price": price,
        "quantity": 1.0,
        "event_time": time_ms,
        "trade_time": time_ms,
        "trade_id": time_ms,
        "is_buyer_maker": False,
        "ingest_time": time_ms + 40,
        **fields,
    }


def bar(second: float, close: float = 10.0, **fields) -> dict:
    prices = dict.fromkeys(schemas.PRICE_FIELDS, close)
    return {
        "symbol": "AAA",
        "event_ts": at(second).isoformat(),
        **prices,
        "vol": 1.0,
        **fields,
    }


def make_forecast(second: float, values: list | None, **fields) -> dict:
    return {
        "symbol": "AAA",
        "event_ts": at(second).isoformat(),
        "forecast": values,
        **fields,
    }


def make_exchange_payload(tick: dict) -> str:
    """Serialise a tick in the exchange's JSON wire format."""
    field_by_key = dict(zip("spqETtm", schemas.TRADE_FIELDS))
    message = {key: tick[field] for key, field in field_by_key.items()}
    decimals = {key: repr(message[key]) for key in "pq" if message[key] is not None}
    return json.dumps({"e": "trade", "M": True, **message, **decimals})


def make_records(messages: list, first_offset: int = 0) -> list[tuple]:
    """Build topic records from dicts, raw strings or None."""
    payloads = [
        json.dumps(message) if isinstance(message, dict) else message
        for message in messages
    ]
    return [
        (offset, b"key", None if payload is None else payload.encode(), at(offset))
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_topic_df(
    spark: SparkSession, messages: list, first_offset: int = 0
) -> DataFrame:
    return make_df(spark, schemas.RECORD, make_records(messages, first_offset))


def make_series_df(
    spark: SparkSession, values: dict[str, dict[int, float]], schema=CLOSES_SCHEMA
) -> DataFrame:
    """Build a DataFrame with one row per symbol and second from ``{symbol: {second: value}}``."""
    rows = [
        (symbol, at(second), float(value))
        for symbol, points in values.items()
        for second, value in points.items()
    ]
    return make_df(spark, schema, rows)
