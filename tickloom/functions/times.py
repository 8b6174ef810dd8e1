"""Timestamp expressions. All use epoch arithmetic and are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Supported timestamp range (years 1 to 9999), in epoch milliseconds.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def is_epoch_ms(epoch_ms: Column) -> Column:
    """Check whether ``epoch_ms`` is within the supported timestamp range."""
    return epoch_ms.between(_FIRST_MS, _LAST_MS)


def from_epoch_ms(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or return null if out of range."""
    return F.when(is_epoch_ms(epoch_ms), F.timestamp_millis(epoch_ms))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or a UTC offset; otherwise return null."""
    with_seconds = F.overlay(text, F.lit(":00"), len("yyyy-mm-ddThh:mm") + 1, 0)
    timestamp = F.coalesce(
        text.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)


def period_end(epoch_ms: Column, seconds: int | Column) -> Column:
    """Return the end of the epoch-aligned period ``[start, end)`` containing ``epoch_ms``."""
    period_ms = F.lit(seconds).cast("bigint") * 1000
    return F.timestamp_millis(epoch_ms - F.pmod(epoch_ms, period_ms) + period_ms)


def add_seconds(timestamp: Column | str, seconds: int | Column) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    offset_micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def bar_index(bar_seconds: int = 1) -> Column:
    """Return a bar's period index since the epoch. Adjacent periods have consecutive indices."""
    return floor_div(F.unix_seconds("event_ts"), bar_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def trade_date(bar_end: Column | str = "event_ts", bar_seconds: int = 1) -> Column:
    """Return a bar's UTC start date. A bar ending at midnight belongs to the previous day."""
    return utc_date(add_seconds(bar_end, -bar_seconds))
