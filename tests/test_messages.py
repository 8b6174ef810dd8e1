"""Tests for parsing frames, tick records and result records. Malformed messages are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    bar,
    make_forecast,
    make_df,
    epoch_ms,
    make_exchange_payload,
    collect_sorted_rows,
    make_tick,
    make_topic_df,
)
from tests.compare import is_close
from tickloom import schemas
from tickloom.functions.numbers import floor_div, format_price, parse_decimal
from tickloom.functions.times import parse_instant
from tickloom.operators import frames, results, ticks
from tickloom.operators.symbols import Universe, default_symbols, select_symbols


def apply(spark, column_fn, data_type, cases):
    input_df = make_df(spark, f"place int, value {data_type}", list(enumerate(cases)))
    outputs = collect_sorted_rows(
        input_df.select("place", column_fn(F.col("value")).alias("result"))
    )
    return dict(zip(cases, (result for _, result in outputs)))


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    cases = {"42000.50": 42000.5, "-1.6e+02": -160.0, ".5": 0.5, "5.": 5.0, "+7": 7.0}
    cases |= dict.fromkeys(
        ["", "12,5", "1.2.3", "NaN", "Infinity", "1d", "0x1p3", "1e999", None]
    )
    assert apply(spark, parse_decimal, "string", cases) == cases


def test_parse_instant_requires_valid_timestamp_with_timezone(spark):
    midnight = [
        "00:00:00Z",
        "00:00:00.000Z",
        "05:30:00+05:30",
        "02:00:00+0200",
        "01:00:00+01",
    ]
    cases = {f"2023-12-21T{text}": at(0) for text in [*midnight, "00:00Z"]}
    cases |= {"2023-12-20T20:00:00.25-04:00": at(0.25)}
    cases |= dict.fromkeys(
        ["2023-12-21T00:00:00", "2023-12-21", "2023-02-30T00:00:00Z", "now", ""]
    )
    assert apply(spark, parse_instant, "string", cases) == cases


def test_format_price_rounds_decimal_representation_half_up(spark):
    cases = {
        2.675: "2.68",
        0.125: "0.13",
        1234567.0: "1234567.00",
        -1.005: "-1.01",
        None: None,
    }
    cases |= {math.nan: "nan", math.inf: "inf", -math.inf: "-inf"}
    assert apply(spark, format_price, "double", cases) == cases


def test_floor_division_is_exact_for_negative_and_large_integers(spark):
    cases = {value: value // 1000 for value in (-1001, -1000, -1, 0, 999, 2**63 - 1)}
    assert apply(spark, lambda value: floor_div(value, 1000), "bigint", cases) == cases


def test_frame_keys_are_case_sensitive(spark):
    payload = '{"e":"x","s":"AAA","p":"42000.50","q":0.25,"E":123,"T":120,"t":7,"m":false,"M":true}'
    frames_df = make_df(spark, schemas.TRADE_FRAME, [(1, "Aaa", at(0.0019), payload)])
    assert collect_sorted_rows(
        frames.normalise_frames(frames_df), "record_key", *schemas.TICK_FIELDS
    ) == [("aaa", "AAA", 42000.5, 0.25, 123, 120, 7, False, epoch_ms(0.001))]


def test_malformed_frames_count_towards_frame_limit(spark):
    valid = make_exchange_payload(make_tick(0))
    messages = [
        ("AAA", valid),
        ("aaa", "ping"),
        ("CCC", valid),
        ("AAA", valid),
        ("bbb", valid),
    ]
    rows = [
        (frame_id, symbol, at(0), payload)
        for frame_id, (symbol, payload) in enumerate(messages)
    ]
    frames_df = make_df(spark, schemas.TRADE_FRAME, rows)
    assert collect_sorted_rows(
        frames.first_frames(frames_df, ["Aaa", "BBB"], 2), "frame_id"
    ) == [(0,), (1,), (4,)]
    assert frames.first_frames(frames_df, ["other"], 2).isEmpty()


def test_decoding_requires_single_complete_json_object(spark):
    payload = json.dumps(make_tick(0))
    truncated = [payload[:length] for length in range(len(payload))]
    suffixes = [
        "x",
        "}",
        "]",
        payload,
        f",{payload}",
        ",null",
        ",null] junk",
        ',{"_seal":0}] junk',
    ]
    suffixed = [payload + suffix for suffix in suffixes]
    other_invalid = [None, "null", "17", f"[{payload}]", payload.replace('"', "'")]
    decoded_df = ticks.decode_tick_records(
        make_topic_df(spark, [f" {payload}\n", *truncated, *suffixed, *other_invalid])
    )
    assert collect_sorted_rows(
        decoded_df.filter("readable or symbol is not null"), "record_offset"
    ) == [(0,)]


def test_each_record_is_parsed_as_tick_or_rejected_with_reason(spark):
    records_df = make_topic_df(
        spark,
        [
            make_tick(0, 100_000, ingest_time=None),
            make_tick(0, -1.0, symbol=""),
            make_tick(0, "1.5", is_buyer_maker="true"),
            make_tick(0, "NaN", trade_id=1.0),
            make_tick(0, event_time=None),
            make_tick(0, event_time=epoch_ms(0) * 10**6),
            "[]",
        ],
    )
    assert collect_sorted_rows(
        ticks.ticks_from_records(records_df), "record_offset"
    ) == [(0,), (1,)]
    rejected_df = ticks.rejected_tick_records(records_df)
    assert collect_sorted_rows(
        rejected_df, "record_offset", "reason", "bad_fields"
    ) == [
        (2, "invalid", "price,is_buyer_maker"),
        (3, "invalid", "price,trade_id"),
        (4, "no_event_time", "event_time"),
        (5, "no_event_time", "event_time"),
        (6, "unreadable", ",".join(schemas.TRADE_FIELDS)),
    ]


def test_symbol_must_be_json_string(spark):
    symbols = ["123", "true", 123, True, {"a": 1}, ["AAA"], 1.5, None]
    records_df = make_topic_df(
        spark, [make_tick(0, symbol=symbol) for symbol in symbols]
    )
    assert collect_sorted_rows(ticks.ticks_from_records(records_df), "symbol") == [
        ("123",),
        ("true",),
    ]
    rejected_rows = collect_sorted_rows(
        ticks.rejected_tick_records(records_df), "reason", "bad_fields"
    )
    assert rejected_rows == [("invalid", "symbol")] * 6


def test_non_finite_values_are_valid_json_only_when_quoted(spark):
    quoted = json.dumps(make_forecast(0, ["NaN"], note='a "NaN" \\ Inf' * 2000))
    unquoted = [
        json.dumps(make_forecast(0, [value]))
        for value in (math.nan, math.inf, -math.inf)
    ]
    records_df = make_topic_df(spark, [quoted, *unquoted])
    assert collect_sorted_rows(
        results.valid_forecasts(records_df), "record_offset"
    ) == [(0,)]
    universe = Universe(make_df(spark, schemas.SYMBOL_UNIVERSE, [(1, "AAA")]))
    statuses = collect_sorted_rows(
        results.route_records(records_df, universe), "status"
    )
    assert statuses == [("kept",), *[("unreadable",)] * 3]


def test_probe_message_is_inspected_but_excluded_from_ticks(spark):
    probe_df = make_topic_df(
        spark, [{"price": 50000, "quantity": 0.1, "timestamp": 1234}]
    )
    inspected_df = ticks.inspect_records(probe_df).withColumn(
        "ms", F.unix_millis("event_ts")
    )
    assert collect_sorted_rows(inspected_df, "symbol", "price", "ms") == [
        (None, 50000.0, 1234)
    ]
    assert ticks.timestamped_ticks(probe_df).isEmpty()


def test_event_ts_falls_back_to_legacy_field_only_when_missing_or_empty(spark):
    timestamps = [at(1).isoformat(), None, "", "soon"]
    messages = [
        make_forecast(0, [], event_ts=ts, window_end_time=at(2).isoformat())
        for ts in timestamps
    ]
    valid_df = results.valid_forecasts(make_topic_df(spark, messages))
    assert collect_sorted_rows(valid_df, "record_offset", "event_ts") == [
        (0, at(1)),
        (1, at(2)),
        (2, at(2)),
    ]


def test_forecast_serialisation_round_trips_nan_and_null(spark):
    values = [1e-300, math.nan, None, math.inf]
    schema = "symbol string, event_ts timestamp, forecast array<double>"
    [(key, payload)] = collect_sorted_rows(
        results.encode_results(make_df(spark, schema, [("öko", at(1), values)]))
    )
    assert (
        key == "öko" and json.loads(payload)["event_ts"] == "2023-12-21T00:00:01.000Z"
    )
    decoded_rows = collect_sorted_rows(
        results.valid_forecasts(make_topic_df(spark, [payload])), "symbol", "forecast"
    )
    assert is_close(decoded_rows, [("ÖKO", values)])


def test_last_revisions_keeps_latest_valid_record_including_nulls(spark):
    messages = [bar(1, 5.0), bar(1, 6.0, vol=None, symbol="aaa"), bar(1, "7.0")]
    latest_df = results.last_revisions(
        results.valid_bars(make_topic_df(spark, messages))
    )
    assert collect_sorted_rows(latest_df, "symbol", "close", "vol") == [
        ("AAA", 6.0, None)
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_routing_is_identical_with_and_without_broadcast(spark, max_broadcast_bytes):
    universe_df = make_df(spark, schemas.SYMBOL_UNIVERSE, [(1, "aaa"), (2, "AAA")])
    records_df = make_topic_df(
        spark, [{"symbol": "Aaa"}, {"symbol": " AAA"}, {"symbol": ""}, {}, "ping"]
    )
    routed_df = results.route_records(
        records_df, Universe(universe_df, max_broadcast_bytes)
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(routed_df, "record_offset", "status")
    ]
    assert statuses == ["kept", "unlisted", "no_symbol", "no_symbol", "unreadable"]


def test_default_symbols_are_first_two_universe_entries(spark):
    universe_df = make_df(
        spark, schemas.SYMBOL_UNIVERSE, [(9, "CCC"), (2, "bbb"), (1, "AAA")]
    )
    df = make_df(spark, "symbol string", [("aaa",), ("BBB",), ("CCC",), (None,)])
    assert collect_sorted_rows(select_symbols(df, default_symbols(universe_df))) == [
        ("BBB",),
        ("aaa",),
    ]
