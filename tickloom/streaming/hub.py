"""The analytics entry point: live bars and forecasts from one tick topic."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.settings import AnalysisConfig
from tickloom.streaming.bars import start_live_bars
from tickloom.streaming.features import start_forecasts
from tickloom.streaming.runner import StreamConfig, await_all, start_all


def start_hub(
    spark: SparkSession,
    tick_topic: str,
    bar_topic: str,
    forecast_topic: str,
    run: StreamConfig,
    analysis: AnalysisConfig = AnalysisConfig(),
    fit_log_path: str | None = None,
) -> list[StreamingQuery]:
    """Start the bar and forecast queries with separate checkpoints, so slow fits never block bars.

    To continue after the source has deleted unread records, set ``fail_on_data_loss=False`` on
    ``run.subscription``.
    """
    bar_config = run.part("bars")
    forecast_config = run.part("forecasts")
    return start_all(
        lambda: start_live_bars(spark, tick_topic, bar_topic, bar_config, analysis),
        lambda: start_forecasts(
            spark, tick_topic, forecast_topic, forecast_config, analysis, fit_log_path
        ),
    )


def run_hub(
    spark: SparkSession,
    tick_topic: str,
    bar_topic: str,
    forecast_topic: str,
    run: StreamConfig,
    analysis: AnalysisConfig = AnalysisConfig(),
    fit_log_path: str | None = None,
) -> None:
    """Run the bar and forecast queries until they terminate. If either fails, stop the other."""
    await_all(
        *start_hub(
            spark, tick_topic, bar_topic, forecast_topic, run, analysis, fit_log_path
        )
    )
