"""Market analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import correlation, market, sketches, trends
from tickloom.jobs import archive
from tickloom.plans.inputs import DataFolder
from tickloom.sources.scratch import create_scratch_folder


def vwap_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP and buy versus sell volume per symbol and minute."""
    return market.order_flow(DataFolder(spark, data_dir).trades())


def universe_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed symbol's trade count and last price for every trading minute."""
    data = DataFolder(spark, data_dir)
    return market.universe_grid(data.trades(), data.universe())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten symbols with the largest relative price move in each minute."""
    return market.top_movers(DataFolder(spark, data_dir).trades())


def realised_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realised volatility from one-second returns."""
    return market.realised_volatility(DataFolder(spark, data_dir).returns())


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seconds at which the close crosses its 30-bar moving average."""
    return market.average_crossovers(DataFolder(spark, data_dir).closes())


def off_band_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes and bad prints over four standard deviations from the preceding 30-bar mean."""
    return market.off_band_trades(DataFolder(spark, data_dir).trades())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown."""
    return market.max_drawdown(DataFolder(spark, data_dir).closes())


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its 30-bar exponential moving average (no full window required)."""
    return trends.exponential_average(DataFolder(spark, data_dir).closes())


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever the close has moved over 0.1% since the symbol's previous event."""
    return trends.price_move_events(DataFolder(spark, data_dir).closes())


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate one-second returns for symbol pairs with at least 30 overlapping seconds."""
    return correlation.return_correlations(DataFolder(spark, data_dir).returns())


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of symbols linked by correlations of at least 0.6."""
    return correlation.correlated_groups(DataFolder(spark, data_dir).returns())


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's trade size quantiles, per day and overall."""
    trades = DataFolder(spark, data_dir).trades()
    return archive.summarise_trade_sizes(
        trades, create_scratch_folder(spark, "trade-sizes")
    )


def approx_busy_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price levels that account for roughly 2% or more of a symbol's daily trades."""
    return sketches.busy_price_levels(DataFolder(spark, data_dir).trades())
