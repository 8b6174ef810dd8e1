"""Read the input tables of a data folder, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators import results
from tickloom.operators.bars import closing_bars
from tickloom.operators.features import log_returns
from tickloom.operators.symbols import Universe, is_selected
from tickloom.operators.ticks import valid_ticks
from tickloom.sources.scratch import create_scratch_folder

SCHEMAS = {
    "trade_frames": schemas.TRADE_FRAME,
    "ticks": schemas.TICK,
    "seasonal_ticks": schemas.TICK,
    "tick_records": schemas.RECORD,
    "bar_records": schemas.RECORD,
    "forecast_records": schemas.RECORD,
    "price_histories": schemas.PRICE_HISTORY,
    "view_requests": schemas.VIEW_REQUEST,
    "symbol_universe": schemas.SYMBOL_UNIVERSE,
}


@dataclass(frozen=True)
class SymbolSelection:
    """A data folder with a symbol filter. Pass it instead of a path to filter a query's inputs."""

    folder: str
    symbols: tuple[str, ...] | None = None


class DataFolder:
    """Reader for a folder of input tables, with the preprocessing that many queries share.

    A table may be a single Parquet file or a folder of them.
    """

    def __init__(self, spark: SparkSession, folder: str | SymbolSelection):
        selection = (
            folder if isinstance(folder, SymbolSelection) else SymbolSelection(folder)
        )
        self._spark = spark
        self._folder = str(selection.folder).rstrip("/")
        self._symbols = selection.symbols

    def path(self, table: str) -> str:
        """Return the table's path, or write a filtered copy and return its path for a selection."""
        if self._symbols is None:
            return f"{self._folder}/{table}.parquet"
        filtered_path = create_scratch_folder(self._spark, "selection")
        self.read(table).write.mode("append").parquet(filtered_path)
        return filtered_path

    def read(self, table: str) -> DataFrame:
        df = self._spark.read.schema(SCHEMAS[table]).parquet(
            f"{self._folder}/{table}.parquet"
        )
        return df if self._symbols is None else _filter_symbols(df, self._symbols)

    def universe(self) -> Universe:
        return Universe(self.read("symbol_universe"))

    def trades(self) -> DataFrame:
        """Return the valid ticks in the archive."""
        return valid_ticks(self.read("ticks"))

    def closes(self) -> DataFrame:
        """Compute one-second closing prices from the archive."""
        return closing_bars(self.trades())

    def returns(self) -> DataFrame:
        """Compute one-second log returns from the archive."""
        return log_returns(self.closes())

    def published_bars(self) -> DataFrame:
        """Return the valid bar records, including revisions."""
        return results.valid_bars(self.read("bar_records"))

    def published_forecasts(self, *, features: bool = False) -> DataFrame:
        """Return the valid forecast records, including revisions."""
        return results.valid_forecasts(self.read("forecast_records"), features=features)


def _filter_symbols(df: DataFrame, symbols: tuple[str, ...]) -> DataFrame:
    if "symbols" in df.columns:
        return df.withColumn(
            "symbols", F.filter("symbols", lambda s: is_selected(s, symbols))
        )
    if "record_value" in df.columns:
        payload_symbol = F.get_json_object(
            F.col("record_value").cast("string"), "$.symbol"
        )
        return df.filter(is_selected(payload_symbol, symbols))
    return df.filter(
        is_selected("symbol" if "symbol" in df.columns else "subscription", symbols)
    )
