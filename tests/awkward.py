"""Generate a small, seeded synthetic dataset that is dense in edge cases.

Trading sessions cross midnight, block boundaries and the epoch; ids and offsets cross their block
boundaries; a third of the ticks duplicate one tick; and many messages are deliberately malformed.
"""

import json
import math
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

from tests.builders import (
    T0,
    at,
    bar,
    make_forecast,
    make_exchange_payload,
    make_tick,
    write,
)
from tickloom import schemas

# Per-second trade probability. The last two symbols sort differently in UTF-8 and UTF-16.
SYMBOL_ACTIVITY = {
    "AAA": 1,
    "FLAT": 1,
    "TWIN": 1,
    "ÖKO": 0.8,
    "aaa": 0.2,
    " AAA": 0.1,
    "": 0.3,
}
SYMBOL_ACTIVITY |= {"THIN": 0.02, "ｚ": 0.9, "𝔘": 0.9}
SESSIONS = [(-T0, 8), (-50, 100), (4096 - 35, 75), (3 * 86_400 + 17, 70)]
LISTED_SYMBOLS = ["aaa", "öko", "AAA", "Flat", "twin", "thin", "IDLE", "𝔘"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    "[]",
    "{}",
    '"text"',
    "ping",
    "{'symbol': 'AAA'}",
]


def write_tables(output_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    bars, forecasts = _generate_bars_and_forecasts(rng)
    tables = {
        "ticks": (schemas.TICK, _generate_ticks(rng)),
        "tick_records": (
            schemas.RECORD,
            _generate_topic_records(rng, _generate_ticks(rng)),
        ),
        "trade_frames": (schemas.TRADE_FRAME, _generate_frames(rng)),
        "bar_records": (schemas.RECORD, _generate_topic_records(rng, bars)),
        "forecast_records": (schemas.RECORD, _generate_topic_records(rng, forecasts)),
        "price_histories": (schemas.PRICE_HISTORY, _generate_histories(rng)),
        "view_requests": (schemas.VIEW_REQUEST, _generate_requests(rng)),
        "symbol_universe": (schemas.SYMBOL_UNIVERSE, list(enumerate(LISTED_SYMBOLS))),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write(output_dir / f"{name}.parquet", schema, rows[part::3])
    return str(output_dir)


def _session_seconds() -> list[int]:
    return [
        second for start, length in SESSIONS for second in range(start, start + length)
    ]


def _generate_ticks(rng: Random) -> list[dict]:
    trade_ids = dict(
        zip(
            SYMBOL_ACTIVITY,
            [(1 << 40) - 90, (1 << 16) - 70, -40, *[5] * len(SYMBOL_ACTIVITY)],
        )
    )
    prices = dict.fromkeys(SYMBOL_ACTIVITY, 100.0)
    ticks = []
    for second in _session_seconds():
        market_move = rng.gauss(0, 0.05)
        for symbol, trade_prob in SYMBOL_ACTIVITY.items():
            symbol_move = rng.gauss(0, 0.02)
            prices[symbol] += symbol_move + market_move * (
                symbol in ("AAA", "TWIN", "𝔘")
            )
            for _ in range(rng.randint(1, 3) * (rng.random() < trade_prob)):
                trade_ids[symbol] += rng.choice([0, 1, 1, 1, 1, 1, 2, 7])
                price = 1.005 if symbol == "FLAT" else round(prices[symbol], 3)
                tick = make_tick(
                    second + rng.choice([0, 0, 0.5, 0.999]),
                    rng.choices([price, 0.0, -price, 9 * price], [600, 1, 1, 2])[0],
                    symbol=symbol,
                    trade_id=trade_ids[symbol],
                    quantity=rng.choice([0.0, 1e-5, 0.25, 3.0]),
                    is_buyer_maker=rng.random() < 0.5,
                )
                delay_ms = rng.choices([40, -3, 5000, 5001, 150_000], [40, 1, 1, 1, 1])[
                    0
                ]
                tick["ingest_time"] = tick["event_time"] + max(
                    delay_ms, -tick["event_time"]
                )
                ticks.append(tick)
    ticks += [ticks[len(ticks) // 2]] * (len(ticks) // 2)
    ticks.sort(key=lambda tick: tick["ingest_time"])
    for field in schemas.TICK_FIELDS * 3:
        index = rng.randrange(len(ticks))
        ticks.insert(index, {**ticks[index], field: None})
    return [*ticks, dict.fromkeys(schemas.TICK_FIELDS)]


def _inject_malformed_payloads(rng: Random, payloads: list[str]) -> list[str | None]:
    payloads = list(payloads)
    malformed = list(MALFORMED_PAYLOADS)
    for text in rng.sample(payloads, 8):
        stringified = {key: str(value) for key, value in json.loads(text).items()}
        malformed += [
            text[: rng.randrange(len(text))],
            f"{text}x",
            text * 2,
            f"[{text}]",
        ]
        malformed += [json.dumps(stringified), f"\n {text}\n"]
    for text in malformed:
        payloads.insert(rng.randrange(len(payloads)), text)
    return payloads


def _positions(rng: Random, count: int) -> list[int]:
    positions = [(1 << 40) - (1 << 20)]
    while len(positions) < count:
        positions.append(positions[-1] + rng.choices([1, 3, 1 << 17], [90, 8, 2])[0])
    return positions


def _generate_topic_records(rng: Random, messages: list[dict]) -> list[tuple]:
    payloads = _inject_malformed_payloads(
        rng, [json.dumps(message) for message in messages]
    )
    return [
        (
            offset,
            rng.choice([b"aaa", None]),
            None if payload is None else payload.encode(),
            at(300 * index // len(payloads) + rng.choice([0, 0, -2, 0.000001])),
        )
        for index, (offset, payload) in enumerate(
            zip(_positions(rng, len(payloads)), payloads)
        )
    ]


def _generate_frames(rng: Random) -> list[tuple]:
    payloads = _inject_malformed_payloads(
        rng, [make_exchange_payload(tick) for tick in _generate_ticks(rng)]
    )
    subscriptions = rng.choices(
        ["AAA", "aaa", "ÖKO", " aaa"], [50, 30, 19, 1], k=len(payloads)
    )
    timestamps = [at(rng.uniform(-400, 400)) for _ in payloads]
    return list(
        zip(_positions(rng, len(payloads)), subscriptions, timestamps, payloads)
    )


def _generate_bars_and_forecasts(rng: Random) -> tuple[list[dict], list[dict]]:
    bars, forecasts = [], []
    closes = {symbol: [100.0] for symbol in SYMBOL_ACTIVITY}
    for second in _session_seconds():
        for symbol in (
            symbol
            for symbol, trade_prob in SYMBOL_ACTIVITY.items()
            if rng.random() < trade_prob
        ):
            close = (
                2.675
                if symbol == "FLAT"
                else round(closes[symbol][-1] + rng.gauss(0, 1), 3)
            )
            closes[symbol].append(close)
            tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -240])))
            fields = {
                "symbol": symbol,
                "event_ts": at(second).astimezone(tz).isoformat(),
            }
            superseded_closes = rng.choices([[], [close], [close + 1, 0.0]], [6, 1, 1])[
                0
            ]
            for value in [*superseded_closes, close]:
                bars.append(
                    bar(second, value, vol=rng.choice([1, 1, 1, None]), **fields)
                )
            if rng.random() < 0.003:
                bars.append(bar(second + 0.5, close, symbol=symbol))
                forecasts.append(
                    make_forecast(second - 1.5, [close + 1] * 30, symbol=symbol)
                )
            for _ in range(rng.choice([0, 0, 1, 2])):
                forecasts.append(_generate_forecast(rng, closes[symbol], fields))
    hot_key_bar = bars[len(bars) // 2]
    bars += [
        {**hot_key_bar, "close": rng.choice([1.0, 2.0])} for _ in range(len(bars) // 2)
    ]
    bars += [
        bar(0, event_ts=text)
        for text in ("", "soon", "2023-12-21T00:00:00", "2023-12-21")
    ]
    return bars, [*forecasts, make_forecast(9, [1.0], symbol="idle")]


def _generate_forecast(rng: Random, closes: list[float], fields: dict) -> dict:
    values = [closes[-1] + rng.gauss(0, 1) for _ in range(150)]
    edge_cases = [
        [],
        None,
        ["NaN"] * 30,
        [None] * 30,
        values[:3],
        values,
        [closes[-1]] * 30,
    ]
    history = closes[-30:]
    message = {
        **fields,
        "forecast": rng.choice([*edge_cases, *[values[:30]] * 10]),
        "past_30": rng.choice(
            [history, history, history[::-1], closes[-31:-1], closes, None]
        ),
    }
    if rng.random() < 0.1:
        message["window_end_time"] = message["event_ts"]
        message["event_ts"] = rng.choice([None, "", "soon"])
    return message


def _generate_histories(rng: Random) -> list[tuple]:
    def simulate_ar1(length: int, ar_coef: float, slope: float) -> list[float]:
        values = [0.0]
        while len(values) < length:
            values.append(ar_coef * values[-1] + rng.gauss(0, 1))
        return [50 + slope * step + value for step, value in enumerate(values)]

    histories = [
        None,
        [],
        [1.0] * 9,
        [7.25] * 10,
        [0.0] * 30,
        [3 - 0.5 * i for i in range(17)],
    ]
    histories += [
        [*simulate_ar1(29, 1, 0), invalid] for invalid in (None, math.nan, math.inf)
    ]
    histories += [
        simulate_ar1(length, ar_coef, slope)
        for length in (10, 14, 15, 30, 30, 33, 400)
        for ar_coef, slope in ((1, 0), (1, 2), (0.3, 0))
    ]
    return [
        (history_id, rng.choice(["AAA", None]), rng.choice([at(0), None]), values)
        for history_id, values in enumerate(histories + histories[-3:])
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    selections = [
        None,
        [],
        ["AAA", "öko"],
        ["aaa", "AAA", None],
        ["ｚ", "thin", "idle", ""],
    ]
    requests = [
        (
            request_id,
            at(rng.choice([rng.randint(-5, 400), 150])),
            rng.choice(["timer", "refresh", None]),
            rng.choice([True, False, None]),
            rng.choice(selections),
        )
        for request_id in range(200)
    ]
    return requests + requests[:20]
