"""Stream a folder in chunks with a bounded row count, in arrival order.

Spark's file source only reads whole files, in no useful order. This stream reads just the offsets
and file paths of new rows. Each micro-batch is split into offset ranges, and each range is read
from the files that contain it, with the range filter pushed down to the scan.
"""

from collections.abc import Callable
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.numbers import floor_div
from tickloom.operators.ranking import number_rows
from tickloom.sources.deliveries import BatchFolder
from tickloom.sources.files import Location
from tickloom.sources.topics import read_folder_stream
from tickloom.streaming.runner import StreamConfig, start_foreach_batch


def start_chunked_stream(
    folder: BatchFolder,
    offset_col: str,
    run: StreamConfig,
    chunk_handler: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call ``chunk_handler(df, label)`` on chunks of up to the subscription's ``max_per_batch`` rows.

    ``offset_col`` must be unique and non-null. A restart resumes from the first unfinished chunk,
    with the same label; a changed limit takes effect from the next micro-batch.
    """
    spark = folder.root.spark
    subscription = run.subscription
    stream_df = read_folder_stream(
        folder, offset_col, replace(subscription, max_per_batch=None), run.progress
    )
    reader = spark.read.schema(stream_df.schema)
    reader = reader.option("ignoreMissingFiles", not subscription.fail_on_data_loss)

    def process_in_chunks(batch_df: DataFrame, batch_label: str) -> None:
        state_dir = Location(spark, run.progress) / "portions" / batch_label
        limit = int(
            (state_dir / "limit").remember(lambda: str(subscription.max_per_batch))
        )
        for min_offset, max_offset, files in _plan_chunks(batch_df, limit):
            if not (done_marker := state_dir / f"done.{min_offset}").exists():
                source_df = reader.parquet(*map(unquote, files))
                chunk_handler(
                    source_df.filter(F.col(offset_col).between(min_offset, max_offset)),
                    f"{batch_label}.{min_offset}",
                )
                done_marker.ensure_folder()

    offsets = stream_df.select(
        F.col(offset_col).alias("place"), F.col("_metadata.file_path").alias("file")
    )
    return start_foreach_batch(offsets, run, process_in_chunks)


def _plan_chunks(offsets: DataFrame, limit: int) -> list[Row]:
    """Return the min offset, max offset and source files for each chunk of up to ``limit`` rows."""
    numbered_df = offsets.withColumn("number", F.lit(1))
    if offsets.count() > limit:
        numbered_df = number_rows(offsets, [], ["place"], "number")
    chunks = numbered_df.groupBy(floor_div(F.col("number") - 1, limit).alias("portion"))
    bounds = chunks.agg(F.min("place"), F.max("place"), F.collect_set("file"))
    return sorted(bounds.drop("portion").collect())
