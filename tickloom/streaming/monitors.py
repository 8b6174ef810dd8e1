"""Monitoring streams: symbol inactivity alerts and forecast error scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import settings
from tickloom.functions.numbers import is_finite
from tickloom.operators.joins import explode_salts
from tickloom.operators.results import RESULT_KEY, valid_bars, valid_forecasts
from tickloom.streaming import runner
from tickloom.streaming.bars import read_tick_stream, with_event_watermark
from tickloom.streaming.runner import StreamConfig

INACTIVITY_GAP_SECONDS = 30
# A forecast lags its bar by the watermark delay plus the model fitting time.
SCORING_WAIT_SECONDS = 300

INACTIVITY_ALERT_SCHEMA = (
    "symbol string, alert_ts timestamp, first_tick_ts timestamp, last_tick_ts timestamp, "
    "ticks bigint"
)
FORECAST_SCORE_SCHEMA = (
    "forecast_offset bigint, bar_offset bigint, symbol string, event_ts timestamp, "
    "predicted double, actual double, abs_error double"
)


def start_inactivity_alerts(
    spark: SparkSession,
    tick_topic: str,
    table_path: str,
    run: StreamConfig,
    gap_seconds: int = INACTIVITY_GAP_SECONDS,
    lateness_seconds: int = settings.LATENESS_SECONDS,
) -> StreamingQuery:
    """Append an alert when a previously active symbol has no trades for ``gap_seconds``.

    Activity is tracked with session windows. Ticks from other symbols advance the watermark past
    the session's end, so a symbol that never trades again is still reported.
    """
    sessions = (
        with_event_watermark(read_tick_stream(spark, tick_topic, run), lateness_seconds)
        .groupBy("symbol", F.session_window("event_ts", f"{gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("first_ms"),
            F.max("event_time").alias("last_ms"),
            F.count("*").alias("ticks"),
        )
    )
    alerts = sessions.select(
        "symbol",
        F.col("session_window.end").alias("alert_ts"),
        F.timestamp_millis("first_ms").alias("first_tick_ts"),
        F.timestamp_millis("last_ms").alias("last_tick_ts"),
        "ticks",
    )
    return runner.start_appending(alerts, table_path, run)


def start_forecast_scoring(
    spark: SparkSession,
    forecast_topic: str,
    bar_topic: str,
    table_path: str,
    run: StreamConfig,
    wait_seconds: int = SCORING_WAIT_SECONDS,
    forecast_salts: int = 1,
    bar_salts: int = 1,
) -> StreamingQuery:
    """Append the absolute error of each forecast's first value against every revision of its bar.

    Either side of the stream-stream join may arrive first. A record stays in state until both
    topics have advanced ``wait_seconds`` past its event time.

    Each symbol and timestamp normally has few records. For a skewed feed, salt the join key to
    spread the state across partitions: forecasts hash to one of ``forecast_salts`` rows and bars
    to one of ``bar_salts`` columns, so each pair matches exactly once. The cost is that each side
    is replicated in state once per salt of the other. The salt counts must not change for an
    existing checkpoint.
    """

    def prepare_join_input(df: DataFrame, offset_col: str, value: Column) -> DataFrame:
        watermarked_df = runner.with_expiry_watermark(
            df, F.col("event_ts"), wait_seconds
        )
        return watermarked_df.select(
            *RESULT_KEY, "expiry", F.col("record_offset").alias(offset_col), value
        )

    def compute_salt(offset_col: str, num_salts: int) -> Column:
        return F.pmod(F.hash(offset_col), F.lit(num_salts))

    forecasts = runner.read_topic_stream(
        spark, forecast_topic, run.part("forecast-source")
    )
    predicted = F.get("forecast", 0).alias("predicted")
    predictions = (
        prepare_join_input(valid_forecasts(forecasts), "forecast_offset", predicted)
        .filter(is_finite(F.col("predicted")))
        .withColumn("row", compute_salt("forecast_offset", forecast_salts))
        .withColumn("column", explode_salts(bar_salts))
        .drop("event_ts")
    )
    bars = runner.read_topic_stream(spark, bar_topic, run.part("bar-source"))
    actuals = (
        prepare_join_input(
            valid_bars(bars), "bar_offset", F.col("close").alias("actual")
        )
        .withColumn("row", explode_salts(forecast_salts))
        .withColumn("column", compute_salt("bar_offset", bar_salts))
    )
    scores = predictions.join(actuals, ["symbol", "expiry", "row", "column"]).select(
        "forecast_offset",
        "bar_offset",
        "symbol",
        "event_ts",
        "predicted",
        "actual",
        F.abs(F.col("predicted") - F.col("actual")).alias("abs_error"),
    )
    return runner.start_appending(scores, table_path, run)
