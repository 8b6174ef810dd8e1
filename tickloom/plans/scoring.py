"""Queries that evaluate published forecasts against published bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import scoring
from tickloom.operators.results import last_revisions
from tickloom.plans.inputs import DataFolder


def _load_latest_revisions(
    spark: SparkSession, data_dir: str, *, features: bool = False
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    forecasts = data.published_forecasts(features=features)
    return last_revisions(forecasts), last_revisions(data.published_bars())


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published forecast errors with a no-change baseline, per symbol and step."""
    return scoring.forecast_accuracy(*_load_latest_revisions(spark, data_dir))


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 80th and 95th percentiles of relative forecast error per step."""
    return scoring.error_bands(*_load_latest_revisions(spark, data_dir))


def forecast_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the profit and loss of trading in each forecast's direction for one bar."""
    return scoring.trading_backtest(*_load_latest_revisions(spark, data_dir))


def forecast_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of failed and constant forecasts per symbol and day."""
    return scoring.failure_rates(
        last_revisions(DataFolder(spark, data_dir).published_forecasts())
    )


def audit_published_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each published forecast's input history matches the final published bars."""
    return scoring.audit_histories(
        *_load_latest_revisions(spark, data_dir, features=True)
    )
