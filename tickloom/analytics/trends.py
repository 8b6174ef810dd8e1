"""Stateful indicators over a symbol's full history: exponential moving average and price moves."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.messages import evaluate_once
from tickloom.functions.times import bar_index
from tickloom.operators.recurrences import (
    compute_block_start_states,
    pack_blocks,
    make_block_udf,
)
from tickloom.operators.scans import BLOCK_SLOTS, block_index

MOVE_THRESHOLD = 0.001
# Added to the threshold so that rounding never turns a move of exactly that size into an event.
_MOVE_TOLERANCE = 1e-12
# Caps the natural log of the weights within a block, keeping them well below overflow.
_MAX_LOG_WEIGHT = 150


def exponential_average(bars: DataFrame, span: int = settings.LOOKBACK) -> DataFrame:
    """Add ``ema_30``, an EMA that is seeded with each symbol's first close and ignores time gaps.

    After ``k`` bars of a block, the EMA is ``decay ** k`` times its value at the block start plus
    a weighted sum of the block's closes, so a running sum can replace the recurrence.
    """
    if span < 2:
        raise ValueError(f"span must be at least 2, not {span}")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_seconds = min(BLOCK_SLOTS, int(_MAX_LOG_WEIGHT / -math.log(decay)))

    block_window = Window.partitionBy("symbol", "block").orderBy("event_ts")
    cum_decay = F.col("kept")
    weighted_sum = F.col("own")
    weighted_bars = (
        bars.withColumn("block", block_index(bar_index(), block_seconds))
        .withColumn("kept", F.pow(F.lit(decay), F.row_number().over(block_window)))
        .withColumn(
            "own",
            alpha * cum_decay * F.sum(F.col("close") / cum_decay).over(block_window),
        )
        .withColumn(
            "opening", F.first(F.struct("event_ts", "close")).over(block_window)
        )
    )
    transition = F.struct(
        cum_decay, weighted_sum, F.col("opening.close").alias("first_close")
    )
    summaries = weighted_bars.groupBy("symbol", "block").agg(
        F.max_by(transition, "event_ts").alias("summary")
    )
    is_first_bar = F.col("state").isNull() & (
        F.col("event_ts") == F.col("opening.event_ts")
    )
    ema = cum_decay * F.coalesce("state", "opening.close") + weighted_sum
    return weighted_bars.join(
        compute_block_start_states(summaries, _advance_ema, "double"),
        ["symbol", "block"],
    ).select(
        *bars.columns,
        F.when(is_first_bar, F.col("close")).otherwise(ema).alias("ema_30"),
    )


def _advance_ema(average: float | None, block: dict[str, float]) -> float:
    return (
        block["kept"] * (block["first_close"] if average is None else average)
        + block["own"]
    )


def price_move_events(bars: DataFrame, threshold: float = MOVE_THRESHOLD) -> DataFrame:
    """Emit an event when a positive close moves more than ``threshold`` relative to the anchor.

    The anchor is the previous event's close. A block's starting anchor only determines which bar
    is its first event, and few bars qualify. Each block summary lists those candidates with the
    end state that each one leads to.
    """
    limit = threshold + _MOVE_TOLERANCE
    blocks = pack_blocks(bars.filter(F.col("close") > 0), "close")
    closes = F.col("points.value")

    transitions_udf = make_block_udf(
        partial(_candidate_transitions, limit=limit),
        "array<struct<entry double, anchor double, events bigint>>",
    )
    start_states = compute_block_start_states(
        blocks.withColumn("summary", transitions_udf(closes)),
        partial(_advance_state, limit=limit),
        "struct<anchor double, events bigint>",
    )

    event_indices_udf = make_block_udf(
        partial(_find_event_indices, limit=limit), "array<int>"
    )
    events = (
        blocks.join(start_states, ["symbol", "block"])
        .withColumn("entered", F.coalesce("state.anchor", F.get(closes, 0)))
        .withColumn("places", evaluate_once(event_indices_udf(closes, "entered")))
        .select("*", F.posexplode("places").alias("nth", "place"))
    )
    point = F.get("points", "place")
    anchor = F.coalesce(
        F.get("points", F.get("places", F.col("nth") - 1))["value"], "entered"
    )
    return events.select(
        "symbol",
        (F.zeroifnull("state.events") + F.col("nth") + 1).alias("event_no"),
        point["event_ts"].alias("event_ts"),
        anchor.alias("anchor"),
        point["value"].alias("close"),
        ((point["value"] - anchor) / anchor).alias("change"),
    )


def _exceeds_move_threshold(close, anchor: float, limit: float):
    return abs((close - anchor) / anchor) > limit


def _find_next_event(
    closes: np.ndarray, start: int, anchor: float, limit: float
) -> int | None:
    offsets = _exceeds_move_threshold(closes[start:], anchor, limit).nonzero()[0]
    return start + int(offsets[0]) if len(offsets) else None


def _find_event_indices(closes: np.ndarray, anchor: float, limit: float) -> list[int]:
    indices = []
    index = _find_next_event(closes, 0, anchor, limit)
    while index is not None:
        indices.append(index)
        index = _find_next_event(closes, index + 1, closes[index], limit)
    return indices


def _candidate_transitions(closes: np.ndarray, limit: float) -> list[dict]:
    """Return the final anchor and event count for each bar that could be a block's first event.

    A candidate sets a new high or low, and all earlier bars lie within ``limit`` of some anchor.
    """
    high = np.maximum.accumulate(closes[:-1])
    low = np.minimum.accumulate(closes[:-1])
    is_new_extreme = (closes[1:] > high) | (closes[1:] < low)
    # Allow a small tolerance: an extra candidate is never selected, but a missing one is an error.
    fits_band = high * (1 - limit) <= low * (1 + limit) * (1 + 1e-9)
    candidate_indices = [0, *(np.flatnonzero(is_new_extreme & fits_band) + 1).tolist()]

    outcomes: dict[int, tuple[float, int]] = {}
    for index in candidate_indices:
        path = []
        while index is not None and index not in outcomes:
            path.append(index)
            index = _find_next_event(closes, index + 1, closes[index], limit)
        anchor, event_count = (
            (closes[path[-1]], 0) if index is None else outcomes[index]
        )
        for extra_events, visited_index in enumerate(reversed(path), start=1):
            outcomes[visited_index] = anchor, event_count + extra_events
    return [
        {
            "entry": closes[index],
            "anchor": outcomes[index][0],
            "events": outcomes[index][1],
        }
        for index in candidate_indices
    ]


def _advance_state(state: dict | None, outcomes: list[dict], limit: float) -> dict:
    state = state or {"anchor": outcomes[0]["entry"], "events": 0}
    for outcome in outcomes:
        if _exceeds_move_threshold(outcome["entry"], state["anchor"], limit):
            return {
                "anchor": outcome["anchor"],
                "events": state["events"] + outcome["events"],
            }
    return state
