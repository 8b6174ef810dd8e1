"""Explicit DDL schemas for all tables and JSON messages. Schema inference is never used."""

# Tables.
TRADE_FRAME = (
    "frame_id bigint, subscription string, received_at timestamp, payload string"
)
RECORD = (
    "record_offset bigint, record_key binary, record_value binary, broker_ts timestamp"
)
QUARANTINED_RECORD = f"{RECORD}, reason string, bad_fields string"
ROUTED_RECORD = f"topic string, {RECORD}, symbol string, status string"
PRICE_HISTORY = (
    "history_id bigint, symbol string, event_ts timestamp, past_values array<double>"
)
SYMBOL_UNIVERSE = "list_pos bigint, symbol string"
VIEW_REQUEST = (
    "request_id bigint, requested_at timestamp, cause string, is_paused boolean, "
    "symbols array<string>"
)
BAR = (
    "symbol string, event_ts timestamp, open double, high double, low double, close double, "
    "vol double"
)
FEATURES = (
    "symbol string, event_ts timestamp, last_bar_ts timestamp, past_30 array<double>, "
    "sma_30 double, vol_30 double"
)

# The archive and the tick topic share the same tick fields.
TICK = (
    "symbol string, price double, quantity double, event_time bigint, trade_time bigint, "
    "trade_id bigint, is_buyer_maker boolean, ingest_time bigint"
)

# JSON messages. Timestamps are read as strings so that an explicit time zone can be required.
EXCHANGE_TRADE = "s string, p string, q string, E bigint, T bigint, t bigint, m boolean"
# A string field would coerce numbers and objects to strings. A variant preserves the JSON type.
TICK_MESSAGE = TICK.replace("symbol string", "symbol variant")
SHORT_TICK = "symbol string, price double, quantity double, timestamp bigint"
SYMBOL_MESSAGE = "symbol string"
BAR_MESSAGE = (
    "symbol string, event_ts string, open double, high double, low double, close double, "
    "vol double, trades bigint"
)
FORECAST_MESSAGE = (
    "symbol string, event_ts string, window_end_time string, forecast array<double>"
)
FEATURE_MESSAGE = (
    f"{FORECAST_MESSAGE}, past_30 array<double>, sma_30 double, vol_30 double"
)


def names(schema: str) -> list[str]:
    """Return the column names of a DDL schema defined in this module."""
    return [field.split()[0] for field in schema.split(",")]


TICK_FIELDS = names(TICK)
# Fields that describe the trade itself. All are required for a tick to be included in a bar.
TRADE_FIELDS = [name for name in TICK_FIELDS if name != "ingest_time"]
PRICE_FIELDS = ["open", "high", "low", "close"]
BAR_FIELDS = names(BAR)
FORECAST_FIELDS = ["symbol", "event_ts", "past_30", "sma_30", "vol_30", "forecast"]
PUBLISHED_FORECAST_FIELDS = [*FORECAST_FIELDS, "forecast_status"]
