"""Batch jobs that publish, quarantine or route records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas, settings
from tickloom.operators.frames import first_frames, normalise_frames, to_trade_records
from tickloom.operators.results import union_result_topics, route_records
from tickloom.operators.symbols import Universe
from tickloom.operators.ticks import encode_ticks, rejected_tick_records
from tickloom.sources.deliveries import BatchFolder
from tickloom.sources.scratch import cached
from tickloom.sources.topics import open_topic


def ingest_capped(
    frames: DataFrame,
    tick_topic: str,
    symbols: Sequence[str],
    limit: int = settings.FRAMES_PER_RUN,
    *,
    label: str,
) -> None:
    """Publish the trades in the first ``limit`` frames of each symbol.

    ``label`` identifies the run. Writes to a folder topic are idempotent per label.
    """
    records = to_trade_records(normalise_frames(first_frames(frames, symbols, limit)))
    open_topic(frames.sparkSession, tick_topic).publish(records, label)


def republish_ticks(ticks: DataFrame, tick_topic: str, *, label: str) -> None:
    """Republish archived ticks, including invalid ones, once per ``label``."""
    open_topic(ticks.sparkSession, tick_topic).publish(encode_ticks(ticks), label)


def quarantine_ticks(
    records: DataFrame, quarantine_dir: str, *, label: str
) -> DataFrame:
    """Quarantine invalid tick records with a rejection reason and return all quarantined rows."""
    folder = BatchFolder(
        records.sparkSession, quarantine_dir, schemas.QUARANTINED_RECORD
    )
    folder.append(rejected_tick_records(records), label)
    return folder.read()


def route_results(
    bar_records: DataFrame,
    forecast_records: DataFrame,
    universe: Universe,
    output_dir: str,
    *,
    label: str,
) -> DataFrame:
    """Append records of listed symbols to ``kept`` and the rest to ``rejected``; return both."""
    accepted_sink, rejected_sink = (
        BatchFolder(
            bar_records.sparkSession, f"{output_dir}/{name}", schemas.ROUTED_RECORD
        )
        for name in ("kept", "rejected")
    )
    with cached(
        route_records(union_result_topics(bar_records, forecast_records), universe)
    ) as routed:
        accepted_sink.append(routed.filter(F.col("status") == "kept"), label)
        rejected_sink.append(routed.filter(F.col("status") != "kept"), label)
    return accepted_sink.read().union(rejected_sink.read())
