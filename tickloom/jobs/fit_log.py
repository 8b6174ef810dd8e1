"""Persistent log of failed model fits, so every NaN forecast can be traced to its cause."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.deliveries import BatchFolder

log = logging.getLogger(__name__)

FAILED_FIT_SCHEMA = (
    "history_id bigint, symbol string, event_ts timestamp, points int, forecast_status string, "
    "message string, history array<double>"
)


class FitLog:
    """Records failed fits from ``with_arima_forecast`` output, which should be cached or stored.

    Fit and failure counts for each batch are also reported through Python's logging module.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = BatchFolder(spark, path, FAILED_FIT_SCHEMA)
        self._folder.create()

    def read(self) -> DataFrame:
        """Return all logged failures. ``history_id`` is null for rolling-window fits."""
        return self._folder.read()

    def record(
        self, forecasts: DataFrame, label: str, history_col: str = "past_30"
    ) -> None:
        """Append the failures of a micro-batch. The write is idempotent per ``label``."""
        if _log_fit_counts(forecasts, label):
            self._folder.append(_select_failed_fits(forecasts, history_col), label)

    def record_unless_known(
        self, forecasts: DataFrame, history_col: str = "past_30"
    ) -> None:
        """Append the failures of a batch job, skipping those logged by an earlier run."""
        label = f"run-{uuid.uuid4().hex}"
        if _log_fit_counts(forecasts, label):
            self._folder.append(
                _select_failed_fits(forecasts, history_col).subtract(self.read()), label
            )


def _log_fit_counts(forecasts: DataFrame, label: str) -> int:
    fit_count, failure_count = forecasts.agg(
        F.count("*"), F.count_if(F.col("forecast_status") != "ok")
    ).first()
    level = logging.WARNING if failure_count else logging.INFO
    log.log(level, "batch %s: %d fits, %d failed", label, fit_count, failure_count)
    return failure_count


def _select_failed_fits(forecasts: DataFrame, history_col: str) -> DataFrame:
    history_id = (
        F.col("history_id") if "history_id" in forecasts.columns else F.lit(None)
    )
    return forecasts.filter(F.col("forecast_status") != "ok").select(
        history_id.cast("bigint").alias("history_id"),
        "symbol",
        "event_ts",
        F.array_size(history_col).alias("points"),
        "forecast_status",
        "message",
        F.col(history_col).alias("history"),
    )
