"""Backfill from a backlog of frames that is too large for one micro-batch."""

from dataclasses import replace

from pyspark.sql import SparkSession

from tickloom import settings
from tickloom.settings import AnalysisConfig
from tickloom.sources.topics import Subscription, open_topic
from tickloom.streaming.bars import start_live_bars
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.runner import StreamConfig, await_all


def run_backfill(
    spark: SparkSession,
    frames_path: str,
    tick_topic: str,
    quarantine_path: str,
    bar_topic: str,
    checkpoint_dir: str,
    batch_limit: int = settings.CATCH_UP_FRAMES,
    analysis: AnalysisConfig = AnalysisConfig(),
) -> None:
    """Run ingest and live bars over the backlog, at most ``batch_limit`` frames at a time, then stop.

    Ingest publishes in arrival order and waits for the bar job before each batch, so the limit
    applies to both jobs. A tick is dropped only if it would also have been late in a live run, and
    the state never holds more than one batch of bars.

    Checkpoints are stored in ``ingest`` and ``bars`` under ``checkpoint_dir``. A rerun resumes from
    the first unfinished batch, and the live jobs can continue from the same checkpoints.
    """
    open_topic(spark, tick_topic).create()
    run = StreamConfig(checkpoint_dir, drain=True)

    def build_bars() -> None:
        await_all(
            start_live_bars(spark, tick_topic, bar_topic, run.part("bars"), analysis)
        )

    ingest_config = replace(
        run.part("ingest"), subscription=Subscription(max_per_batch=batch_limit)
    )
    await_all(
        start_ingest(
            spark, frames_path, tick_topic, quarantine_path, ingest_config, build_bars
        )
    )
    build_bars()
