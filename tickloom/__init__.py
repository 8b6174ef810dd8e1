"""Market data analytics on Spark: OHLCV bar aggregation, forecasting and dashboard views."""

__version__ = "0.1.0"
