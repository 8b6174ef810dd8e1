"""The symbol universe: the configured list of symbols, normalised to upper case."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.operators.joins import BROADCAST_BYTES, Lookup


class Universe:
    """The configured symbols, deduplicated case-insensitively."""

    def __init__(self, entries: DataFrame, max_broadcast_bytes: int = BROADCAST_BYTES):
        self.symbols = entries.select(F.upper("symbol").alias("symbol")).distinct()
        self._lookup = Lookup(
            self.symbols.withColumn("listed", F.lit(True)), max_broadcast_bytes
        )
        self.size = self._lookup.count

    def keep_listed(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``symbol``, which must be upper case, is in the universe."""
        return self._lookup.join(df, ["symbol"], "left_semi")

    def mark_listed(self, df: DataFrame) -> DataFrame:
        """Add a ``listed`` flag for universe membership. ``symbol`` must be upper case."""
        joined = self._lookup.join(df, ["symbol"], "left")
        return joined.withColumn("listed", F.col("listed").isNotNull())


def default_symbols(
    entries: DataFrame, count: int = settings.DEFAULT_SYMBOL_COUNT
) -> list[str]:
    """Return the default selection: the first ``count`` symbols in the configured list."""
    return [entry.symbol for entry in entries.orderBy("list_pos").take(count)]


def is_selected(symbol_col: Column | str, symbols: Iterable[str] | None) -> Column:
    """Return whether ``symbol_col`` is in ``symbols``, ignoring case. None matches every row."""
    if symbols is None:
        return F.lit(True)
    return F.upper(symbol_col).isin([F.upper(F.lit(symbol)) for symbol in symbols])


def select_symbols(df: DataFrame, symbols: Iterable[str] | None) -> DataFrame:
    """Filter rows to the given symbols, ignoring case."""
    return df.filter(is_selected("symbol", symbols))


def select_ticks(ticks: DataFrame, symbols: Iterable[str] | None) -> DataFrame:
    """Filter ticks to ``symbols`` and upper-case the symbol. A no-op if ``symbols`` is None."""
    if symbols is None:
        return ticks
    return select_symbols(ticks, symbols).withColumn("symbol", F.upper("symbol"))
