"""Data quality metrics for the captured data: completeness, timeliness and consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas, settings
from tickloom.functions.numbers import floor_div, bitmap_word_agg, word_and_bit
from tickloom.functions.times import bar_index, from_epoch_ms, period_end, utc_date
from tickloom.operators.frames import normalise_frames
from tickloom.operators.joins import bitmap_filter
from tickloom.operators.scans import ID_BLOCKS, SECOND_BLOCKS, running_max
from tickloom.operators.ticks import valid_ticks
from tickloom.sources.scratch import materialise

ALLOWANCES_SECONDS = (0, 1, 5, 30, 120)
_STALL_BLOCK_MS = 10_000


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by symbol and trade id, keeping the earliest ingested record.

    ``copies`` is the record count per key, and ``conflicting`` flags keys whose trade fields differ.
    """
    trade_cols = ["event_time", "price", "quantity", "trade_time", "is_buyer_maker"]
    sort_key = F.struct(F.col("ingest_time").isNull(), "ingest_time", *trade_cols)
    return (
        ticks.groupBy("trade_id", "symbol")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            (F.min(F.struct(*trade_cols)) != F.max(F.struct(*trade_cols))).alias(
                "conflicting"
            ),
        )
        .select("*", "first.*")
        .select(*schemas.TICK_FIELDS, "copies", "conflicting")
    )


def trade_id_gaps(ticks: DataFrame) -> DataFrame:
    """Find ranges of missing trade ids, with the event times before and after each gap.

    Any tick with a symbol and a trade id counts as captured, even if its other fields are invalid.
    The archive is scanned twice to avoid a sort: the first pass finds gaps in bitmaps of the ids,
    and the second shuffles only the ticks that may border a gap to get their timestamps. The
    saving is greatest when there are few gaps.
    """
    keyed_ticks = ticks.filter(
        F.col("symbol").isNotNull() & F.col("trade_id").isNotNull()
    ).select(F.upper("symbol").alias("symbol"), "trade_id", "event_time")
    gaps = materialise(_find_id_gaps(keyed_ticks))
    boundary_ids = gaps.select(
        "symbol", F.explode(F.array("before", "after")).alias("trade_id")
    )
    boundary_times = (
        bitmap_filter(keyed_ticks, boundary_ids)
        .groupBy("symbol", "trade_id")
        .agg(F.array(F.min("event_time"), F.max("event_time")))
    )
    first_missing = F.col("before") + 1
    return (
        gaps.join(
            boundary_times.toDF("symbol", "before", "before_ms"), ["symbol", "before"]
        )
        .join(boundary_times.toDF("symbol", "after", "after_ms"), ["symbol", "after"])
        .select(
            "symbol",
            first_missing.alias("first_missing"),
            (F.col("after") - 1).alias("last_missing"),
            F.try_subtract("after", first_missing).alias("missing"),
            from_epoch_ms(F.array_max("before_ms")).alias("before_ts"),
            from_epoch_ms(F.array_min("after_ms")).alias("after_ts"),
        )
    )


def _find_id_gaps(ticks: DataFrame) -> DataFrame:
    """Return the ids ``before`` and ``after`` each gap, using 64-bit bitmaps built map-side."""
    word, bit = word_and_bit(F.col("trade_id"))
    bitmaps = ticks.groupBy("symbol", word.alias("word")).agg(
        bitmap_word_agg(bit).alias("bits")
    )

    bits = F.col("bits")
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    run_ends = bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    run_boundaries = (
        bitmaps.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.getbit(run_starts.bitwiseOR(run_ends), "bit") == 1)
        .select(
            "symbol",
            (F.col("word") * 64 + F.col("bit")).alias("after"),
            (F.getbit(run_starts, "bit") == 1).alias("starts_run"),
        )
    )
    after_id = F.col("after")
    return (
        running_max(
            run_boundaries, ["symbol"], after_id, {"before": after_id}, ID_BLOCKS
        )
        .filter(F.col("starts_run") & (F.col("before") + 1 < after_id))
        .select("symbol", "before", "after")
    )


def window_coverage(
    bars: DataFrame,
    lookback: int = settings.LOOKBACK,
    bar_seconds: int = settings.BAR_SECONDS,
) -> DataFrame:
    """Summarise runs of consecutive bars, gaps and complete lookback windows per symbol.

    This is a gaps-and-islands problem. Each bar emits +1 at its start and -1 at its end. These
    cancel between adjacent bars, so the remaining boundaries alternately start a run and a gap.
    """
    bar_idx = bar_index(bar_seconds)
    boundaries = (
        bars.select(
            "symbol", F.explode(F.create_map(bar_idx, F.lit(1), bar_idx + 1, F.lit(-1)))
        )
        .groupBy("symbol", F.col("key").alias("edge"))
        .agg(F.sum("value").alias("opens"))
        .filter(F.col("opens") != 0)
    )
    boundary = F.col("edge")
    intervals = running_max(
        boundaries, ["symbol"], boundary, {"previous": boundary}, SECOND_BLOCKS
    )
    length = boundary - F.col("previous")
    run_length = F.when(F.col("opens") < 0, length).otherwise(0)
    # Null before the first run, where least() skips the null and returns lookback - 1.
    gap_length = F.when(F.col("opens") > 0, length).otherwise(0)
    return intervals.groupBy("symbol").agg(
        F.sum(run_length).alias("bars"),
        F.count_if(run_length > 0).alias("runs"),
        F.max(run_length).alias("longest_run"),
        F.max(gap_length).alias("longest_gap"),
        F.sum(run_length + F.least(gap_length, F.lit(lookback - 1))).alias("windows"),
        F.sum(F.greatest(run_length - (lookback - 1), F.lit(0))).alias(
            "complete_windows"
        ),
    )


def lateness_tradeoff(
    ticks: DataFrame, watermark_delays: Sequence[int] = ALLOWANCES_SECONDS
) -> DataFrame:
    """Count the ticks and bars a streaming job could drop for each watermark delay, in seconds.

    ``ticks`` must include ``record_offset``, the arrival order. A tick is late if its one-second
    bar ended at least the delay before the maximum event time seen so far across all symbols.
    """
    late_counts = [
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            F.count_if(F.col("overdue_ms") >= seconds * 1000).alias("late"),
        )
        for seconds in watermark_delays
    ]
    per_bar = _with_lateness_ms(ticks).groupBy("symbol", "event_ts")
    bars = per_bar.agg(
        F.count("*").alias("ticks"), F.array(*late_counts).alias("outcomes")
    )
    return (
        bars.select("symbol", "ticks", F.inline("outcomes"))
        .groupBy("symbol", "allowance_seconds")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum("late").alias("late_ticks"),
            F.count_if(F.col("late") > 0).alias("bars_hit"),
            F.count_if(F.col("late") == F.col("ticks")).alias("bars_lost"),
        )
    )


def count_feed_and_late_trades(
    frames: DataFrame, watermark_delay: int = settings.LATENESS_SECONDS
) -> DataFrame:
    """Count the feed's trades per bar, and how many of them a streaming job may drop as late."""
    trades = valid_ticks(normalise_frames(frames)).withColumnRenamed(
        "frame_id", "record_offset"
    )
    late_count = F.count_if(F.col("overdue_ms") >= watermark_delay * 1000)
    per_bar = _with_lateness_ms(trades).groupBy("symbol", "event_ts")
    return per_bar.agg(F.count("*").alias("fed"), late_count.alias("overdue"))


def _with_lateness_ms(ticks: DataFrame) -> DataFrame:
    """Return each tick's bar and lateness: the maximum prior event time minus the bar's end."""
    arrivals = materialise(ticks.select("record_offset", "symbol", "event_time"))
    time = F.col("event_time")
    with_max_time = running_max(
        arrivals, [], F.col("record_offset"), {"front": time}, ID_BLOCKS
    )
    bar_end = period_end(time, 1)
    lateness_ms = F.col("front") - F.unix_millis(bar_end)
    return with_max_time.select(
        "symbol", bar_end.alias("event_ts"), lateness_ms.alias("overdue_ms")
    )


def bar_revision_stats(bar_records: DataFrame) -> DataFrame:
    """Count revisions and unchanged resends among each symbol's valid bar records.

    A bar can be published any number of times, so the comparison runs in two stages: first between
    consecutive records within each block of offsets, then between consecutive blocks.
    """
    ohlcv = F.struct(*schemas.PRICE_FIELDS, "vol")
    partial_stats = bar_records.select(
        "symbol",
        "event_ts",
        F.col("record_offset").alias("position"),
        ohlcv.alias("first"),
        ohlcv.alias("last"),
        "broker_ts",
        F.lit(1).alias("records"),
        F.lit(0).alias("revisions"),
    )
    for block in (floor_div(F.col("position"), ID_BLOCKS[0]), F.lit(0)):
        partial_stats = _merge_block_revision_stats(
            partial_stats.withColumn("block", block)
        )
    return partial_stats.groupBy("symbol").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("bars"),
        F.sum("revisions").alias("revisions"),
        F.sum(F.col("records") - F.col("revisions") - 1).alias("resends"),
        F.count_if(F.col("first.close") != F.col("last.close")).alias("close_changed"),
        F.max(F.unix_millis("broker_ts") - F.unix_millis("event_ts")).alias(
            "max_settle_ms"
        ),
    )


def _merge_block_revision_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge partial aggregates per bar and block, counting a change between two as a revision."""
    group_keys = ["event_ts", "symbol", "block"]
    previous_ohlcv = F.lag("last").over(
        Window.partitionBy(*group_keys).orderBy("position")
    )
    return (
        partial_stats.withColumn("changed", previous_ohlcv != F.col("first"))
        .groupBy(*group_keys)
        .agg(
            F.min_by("first", "position").alias("first"),
            F.max_by("last", "position").alias("last"),
            F.max_by("broker_ts", "position").alias("broker_ts"),
            F.sum("records").alias("records"),
            (F.sum("revisions") + F.count_if("changed")).alias("revisions"),
        )
        .withColumnRenamed("block", "position")
    )


def feed_health(
    frames: DataFrame, slow_ms: int = settings.LATENESS_SECONDS * 1000
) -> DataFrame:
    """Report normalised frame counts and the longest stall per subscription and day.

    A stall falls either within a ten-second block, which has few enough distinct milliseconds to
    collect into an array, or between two blocks of the same day. This lets the frames be parsed
    and aggregated only once.
    """
    ingest_time = F.col("ingest_time")
    latency_ms = F.when(
        F.col("is_trade"), ingest_time.cast("double") - F.col("event_time")
    )
    counts = {
        "frames": F.count("*"),
        "bad_frames": F.count_if(~F.col("is_trade")),
        "slow_frames": F.count_if(latency_ms > slow_ms),
        "early_frames": F.count_if(latency_ms < 0),
    }
    blocks = frames.groupBy(
        floor_div(ingest_time, _STALL_BLOCK_MS).alias("block"),
        F.col("record_key").alias("subscription"),
        utc_date("received_at").alias("feed_date"),
    ).agg(
        *[count.alias(name) for name, count in counts.items()],
        F.sort_array(F.collect_set(ingest_time)).alias("times"),
    )
    gaps = F.transform("times", lambda time, i: time - F.get("times", i - 1))
    blocks = blocks.withColumns(
        {
            "first": F.array_min("times"),
            "last": F.array_max("times"),
            "inner": F.array_max(gaps),
        }
    ).drop("times")

    day_keys = ["subscription", "feed_date"]
    block_gap = F.col("first") - F.lag("last").over(
        Window.partitionBy(*day_keys).orderBy("block")
    )
    return (
        blocks.withColumn("stall", F.greatest("inner", block_gap, F.lit(0)))
        .groupBy(*day_keys)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.max("stall").alias("longest_stall_ms"),
        )
    )
