"""Small edge-case tables covering ties, boundary values, nulls, duplicates and malformed text.

All data is synthetic, including the corrupted messages. Timestamps use coarse intervals and values
have low cardinality, so ties and exact boundary values are common.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import (
    START,
    make_arrow_table,
    time_at,
    make_message,
    to_epoch_millis,
    make_trade,
)
from wickline.sources.tables import TABLE_SCHEMAS, table_path

NOW = datetime(2025, 3, 8, tzinfo=UTC)
SYMBOLS = ["BTC-USD"] * 8 + ["ETH-BTC", "ETH-BTC", "SOL-USDT", "USDT-USD"]
EDGE_CASE_SYMBOLS = [
    "btc-usd",
    "BTC-USD ",
    "BTCUSDT",
    "eth/btc",
    "A-B-C",
    "-USD",
    "",
    "É–€",
    "𝔸-USD",
]
EDGE_CASE_NUMBERS = [0.0, -1.0, math.nan, math.inf, -math.inf]
EDGE_CASE_JSON_NUMBERS = [
    None,
    0,
    -2,
    "1.5",
    "+2e1",
    ".5",
    "NaN",
    "Infinity",
    "n/a",
    "1f",
    "",
    True,
    [1],
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "plain words",
    "[]",
    "{}",
    "null",
    "7",
    '{"a":',
    '{"a":"b',
]
MISSING = object()


def write_edge_tables(data_dir: Path, seed: int = 7) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        rows = list(_TABLE_GENERATORS[name](Random(f"{seed}{name}")))
        Random(seed).shuffle(rows)
        pq.write_table(make_arrow_table(rows, schema), table_path(data_dir, name))
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), table_path(data_dir, name))
    return str(data_dir)


def _corrupt_fields(random: Random, row: dict, rate: float, **choices: list) -> dict:
    """Copy the row, replacing each named field with one of its choices at probability ``rate``."""
    overrides = {
        name: random.choice(values)
        for name, values in choices.items()
        if random.random() < rate
    }
    return {
        name: value
        for name, value in {**row, **overrides}.items()
        if value is not MISSING
    }


def _text(random: Random, value: object) -> str | None:
    """Serialize to JSON, occasionally padding, truncating, wrapping or corrupting the payload."""
    text = json.dumps(value, default=datetime.isoformat)
    corrupted = [
        f" \t{text} ",
        text[:-1],
        text[: len(text) // 2],
        f"{text} #again",
        f"[{text}]",
    ]
    return (
        random.choice(corrupted + MALFORMED_PAYLOADS) if random.random() < 0.1 else text
    )


def _random_copy_count(random: Random) -> int:
    return random.choice([1] * 8 + [2, 3])


def _random_trade(random: Random, trade_number: int, seconds: float) -> dict:
    row = make_trade(
        f"t{trade_number}",
        seconds,
        exchange=random.choice(["coinbase", "binance", "kraken"]),
        symbol=random.choice(SYMBOLS),
        price=random.choice([100.0, 100.0, 100.5, 99.25, 101.0]),
        quantity=random.choice(
            [0.0, 1.0, 1.5, 2.0, 3.0] * 20 + [5.5, 6.0, 7.0, 40.0, 900.0]
        ),
        side=random.choice(["BUY", "SELL"]),
        ingest_ts=to_epoch_millis(time_at(seconds)) + random.randrange(-3, 30),
    )
    null_choices = {name: [None] for name in ("exchange", "trade_ts", "ingest_ts")}
    return _corrupt_fields(
        random,
        row,
        0.04,
        symbol=EDGE_CASE_SYMBOLS,
        side=[None, "buy", "?"],
        **null_choices,
    )


def _generate_edge_case_trades(seconds: float) -> Iterator[dict]:
    """Yield trades with equal notionals, a step change in size, zero volume or near-epoch times."""
    for i in range(30):
        quantity = 1.0 if i < 22 else 50.0 + i
        yield make_trade(
            f"step{i}", seconds + 7 * i, symbol="STEP-USD", quantity=quantity
        )
        yield make_trade(f"flat{i}", seconds + 5 * i, symbol="FLAT-USD", price=0.1)
        yield make_trade(f"none{i}", seconds + 30 * i, symbol="NONE-USD", quantity=0.0)
    yield make_trade("epoch", trade_ts=0)
    yield make_trade("seconds", trade_ts=to_epoch_millis(START) // 1000)


def _generate_trade_topic(random: Random) -> Iterator[dict]:
    offsets = [2**33 - 200, 0, 5]
    trades = [_random_trade(random, i, 5 * (i // 6) - 500) for i in range(1200)]
    for index, row in enumerate([*trades, *_generate_edge_case_trades(-400)]):
        corruptions = {
            "price": EDGE_CASE_JSON_NUMBERS,
            "quantity": [*EDGE_CASE_JSON_NUMBERS, MISSING],
        }
        corruptions |= {
            "trade_id": [None, MISSING, index],
            "symbol": [None, 7],
            "trade_ts": ["1", 1.5],
        }
        payload = _text(random, _corrupt_fields(random, row, 0.03, **corruptions))
        for _ in range(_random_copy_count(random)):
            partition = random.choice([0, 0, 1, 2])
            offsets[partition] += random.choice([1] * 20 + [2, 7, 2**17])
            yield make_message(
                offsets[partition],
                payload if payload is None else payload.encode(),
                kafka_partition=partition,
                kafka_timestamp=time_at(
                    5 * (index // 6) - 500 + random.choice([0] * 9 + [5, 20, 65])
                ),
                msg_key=random.choice([row["symbol"]] * 9 + [None]),
            )
    yield make_message(1, b"\xff\xfe\x00", kafka_partition=8)
    yield make_message(1, None, kafka_partition=9, msg_key="b")
    yield make_message(2, None, kafka_partition=9, msg_key="a")


def _generate_raw_trades(random: Random) -> Iterator[dict]:
    midnight = -86_400
    dense_times = [midnight + 10 * random.randrange(-90, 90) for _ in range(1500)]
    sparse_times = [
        midnight + 60 * random.choice([20, 25, 26, 31, 80, 85, 86, 200])
        for _ in range(60)
    ]
    candle_overlap_times = [
        2 * midnight + 20 * random.randrange(-30, 12) for _ in range(60)
    ]
    times = dense_times + sparse_times + candle_overlap_times
    trades = [
        _random_trade(random, random.randrange(9000), seconds) for seconds in times
    ]
    offset = 0
    for row in [*trades, *_generate_edge_case_trades(midnight)]:
        row = _corrupt_fields(
            random, row, 0.02, price=EDGE_CASE_NUMBERS, quantity=EDGE_CASE_NUMBERS
        )
        if row["trade_ts"] is not None:
            row["event_time"] = datetime.fromtimestamp(row["trade_ts"] / 1000, UTC)
        for _ in range(_random_copy_count(random)):
            offset += 1
            kafka_metadata = {
                "kafka_partition": random.randrange(3),
                "kafka_offset": offset,
            }
            yield from [{**row, **kafka_metadata}] * _random_copy_count(random)


def _random_timestamp_string(random: Random, timestamp: datetime) -> str:
    local_ts = timestamp.astimezone(timezone(timedelta(hours=-5, minutes=-30)))
    naive_iso = timestamp.replace(tzinfo=None).isoformat(timespec="microseconds")
    return random.choice(
        [timestamp.isoformat(), local_ts.isoformat(), naive_iso, f"{naive_iso}499Z"]
    )


def _generate_venue_messages(random: Random) -> Iterator[dict]:
    ids = iter(range(10**6))

    def make_entry(fields: tuple[str, ...], side: object, timestamp: object) -> object:
        symbol = random.choice(
            ["BTC-USD", "btc/usd", "ETHBTC", "solusdt", "USDT", "WEIRD"]
        )
        amounts = [random.choice([100, 99.5, "101.25", 1e-7]) for _ in range(2)]
        row = dict(zip(fields, [next(ids), symbol, *amounts, side, timestamp]))
        corruptions = {name: [None, MISSING] for name in fields} | {
            fields[5]: ["pending", "12:30", MISSING]
        }
        corruptions |= {
            fields[2]: EDGE_CASE_JSON_NUMBERS,
            fields[3]: EDGE_CASE_JSON_NUMBERS,
        }
        return random.choice(
            [_corrupt_fields(random, row, 0.05, **corruptions)] * 25
            + [None, 5, "text", [], {}]
        )

    def make_entries(*fields: str) -> list:
        sides = ["BUY", "SELL", "buy", "Sell", "unknown"]
        return [
            make_entry(
                fields,
                random.choice(sides),
                _random_timestamp_string(random, time_at(random.uniform(0, 200))),
            )
            for _ in range(random.randrange(4))
        ]

    def make_coinbase_message() -> dict:
        fields = ("trade_id", "product_id", "price", "size", "side", "time")
        events = [
            random.choice([{"trades": make_entries(*fields)}] * 9 + [{}, 3, None])
            for _ in "ab"
        ]
        return {
            "channel": random.choice(["market_trades"] * 9 + ["ticker"]),
            "events": events,
        }

    def make_binance_message() -> dict:
        trade_ts = to_epoch_millis(time_at(random.randrange(200)))
        body = make_entry(
            ("a", "s", "p", "q", "m", "T"),
            random.choice([True, False, "true"]),
            trade_ts,
        )
        event_fields = {
            "e": random.choice(["aggTrade"] * 9 + ["trade"]),
            "E": 1,
            "M": True,
            "t": 2,
        }
        body = {**body, **event_fields} if isinstance(body, dict) else event_fields
        return random.choice(
            [body, {"data": body}, {"data": body}, {**body, "data": {}}]
        )

    def make_kraken_message() -> dict:
        data = make_entries("trade_id", "symbol", "price", "qty", "side", "timestamp")
        return {"data": data, "channel": random.choice(["trade"] * 9 + ["Trade"])}

    factories = {
        "coinbase": make_coinbase_message,
        "binance": make_binance_message,
        "kraken": make_kraken_message,
        "Kraken": make_kraken_message,
    }
    for venue, factory in factories.items():
        seconds = -600.0
        for _ in range(150):
            seconds += random.choice([0, 1, 5, 19.999999, 20, 20.000001, 45])
            body = _corrupt_fields(
                random,
                factory(),
                0.04,
                data=[None, "text", 4],
                events=[MISSING, "text"],
            )
            row = {
                "venue": venue,
                "raw": _text(random, body),
                "received_at": time_at(seconds),
            }
            yield from (
                {"message_id": next(ids), **row}
                for _ in range(_random_copy_count(random))
            )


def _generate_replay_lines(random: Random) -> Iterator[dict]:
    for file_name, num_lines in {
        "long.jsonl": 300,
        "short.jsonl": 20,
        "single.jsonl": 1,
    }.items():
        for line_no in range(1, num_lines + 1):
            row = _random_trade(random, line_no, random.randrange(40))
            corruptions = {
                "price": EDGE_CASE_JSON_NUMBERS,
                "trade_id": [MISSING, 7],
                "trade_ts": ["5", 1.5],
            }
            line = (
                _text(random, _corrupt_fields(random, row, 0.06, **corruptions)) or ""
            )
            yield {"file_name": file_name, "line_no": line_no, "line": line}


def _generate_subscriptions(random: Random) -> Iterator[dict]:
    for venue in ("synthetic", "kraken", "elsewhere"):
        for symbol in ("btcusd", "BTC/USD", "eth/btc", " SOL-USDT", "NEVER-EUR", "USD"):
            yield from [{"venue": venue, "symbol": symbol}] * _random_copy_count(random)


def _random_candle(
    random: Random, symbol: str, start: datetime, corruption_rate: float = 0.01
) -> dict:
    low, *inner_prices, high = sorted(
        random.choice([9.0, 10.0, 10.5, 12.0]) for _ in range(5)
    )
    random.shuffle(inner_prices)
    buy_volume, sell_volume = (random.choice([0.0, 1.0, 2.5, 30.0]) for _ in range(2))
    metrics = dict(zip(("open", "close", "vwap"), inner_prices), low=low, high=high)
    metrics |= {
        "volume": buy_volume + sell_volume,
        "buy_volume": buy_volume,
        "sell_volume": sell_volume,
    }
    row = {
        "symbol": symbol,
        "window_start": start,
        "window_end": time_at(60, start),
        **metrics,
    }
    corruptions = dict.fromkeys(metrics, EDGE_CASE_NUMBERS) | {
        "window_end": [start],
        "trade_count": [0],
    }
    return _corrupt_fields(
        random,
        {**row, "trade_count": random.randrange(1, 50)},
        corruption_rate,
        **corruptions,
    )


def _generate_candles(random: Random) -> Iterator[dict]:
    conversion_pairs = [
        "ETH-BTC",
        "ETH-EUR",
        "USD-EUR",
        "A-ETH",
        "A-B",
        "C-B",
        "B-C",
        "X-Y",
        "Z-Z",
    ]
    candle_counts = {
        "BTC-USD": 1100,
        **dict.fromkeys(conversion_pairs, 40),
        **dict.fromkeys(EDGE_CASE_SYMBOLS, 6),
    }
    for symbol, num_candles in {**candle_counts, "ONCE-USD": 1}.items():
        seconds = random.choice([120, 120, 0, -60])
        for _ in range(num_candles):
            yield {
                **_random_candle(random, symbol, time_at(seconds, NOW)),
                "updated_at": NOW,
            }
            seconds -= random.choice(
                [60] * 40 + [120, 300, 900, 960, 3540, 3600, 3660, 90_000]
            )
    for seconds in (-3700, -160.5, -100, -99.75, -40):
        yield {
            **_random_candle(random, "OFF-GRID", time_at(seconds, NOW), 0),
            "updated_at": NOW,
        }
    for index, value in enumerate(EDGE_CASE_NUMBERS):
        for name in ("open", "close"):
            yield {
                **_random_candle(random, f"{name}{index}", NOW),
                name: value,
                "updated_at": NOW,
            }


def _random_anomaly(
    random: Random, symbol: str, minute: int, metric: str, corruption_rate: float = 0.03
) -> dict:
    start = time_at(60 * minute, NOW)
    window_seconds = random.choice([300] * 12 + [60, 0, -60, 7200])
    row = {
        "symbol": symbol,
        "window_start": start,
        "window_end": time_at(window_seconds, start),
    }
    row |= {
        name: random.uniform(3, 9) for name in ("value", "mean", "stddev", "zscore")
    }
    return _corrupt_fields(
        random,
        {**row, "metric": metric},
        corruption_rate,
        value=EDGE_CASE_NUMBERS,
        zscore=EDGE_CASE_NUMBERS,
    )


def _generate_anomalies(random: Random) -> Iterator[dict]:
    timestamps = {"detected_at": time_at(-90, NOW), "updated_at": time_at(-30, NOW)}
    for symbol in ("BTC-USD", "ETH-BTC", "btc-usd", "NO-CANDLES"):
        for metric in ("max_trade_notional", "other"):
            candidate_minutes = [*range(-1470, -1410), *range(-200, 10)]
            for minute in {-1440, -15, 0, *random.sample(candidate_minutes, 50)}:
                yield {**_random_anomaly(random, symbol, minute, metric), **timestamps}
    for minute in (-5000, -3000, -1000, 5):
        yield {
            **_random_anomaly(random, "DAYS-LONG", minute, "other", 0),
            "window_end": NOW,
            **timestamps,
        }


def _generate_staging_rows(random: Random, make_row) -> Iterator[dict]:
    keys = [
        (symbol, minute)
        for symbol in ("BTC-USD", "btc-usd", "NEW")
        for minute in range(-3, 4)
    ]
    for batch_id in range(40, 70, 2):
        batch = {
            "batch_id": batch_id,
            "batch_time": time_at(60 * random.randrange(-2, 5), NOW),
        }
        for symbol, minute in random.sample(keys, 6):
            yield from [{**batch, **make_row(symbol, minute)}] * _random_copy_count(
                random
            )


def _generate_candles_staging(random: Random) -> Iterator[dict]:
    return _generate_staging_rows(
        random,
        lambda symbol, minute: _random_candle(
            random, symbol, time_at(60 * minute, NOW), 0.3
        ),
    )


def _generate_anomalies_staging(random: Random) -> Iterator[dict]:
    metrics = ["max_trade_notional", "other"]
    return _generate_staging_rows(
        random, lambda *key: _random_anomaly(random, *key, random.choice(metrics))
    )


def _generate_feed_frames(random: Random) -> Iterator[dict]:
    for index, frame_id in enumerate(random.sample(range(10**6), 2000)):
        kind = random.choice(["candle"] * 16 + ["anomaly", "anomaly", "Candle", None])
        symbol = random.choice(["BTC-USD"] * 8 + ["ETH-BTC", "NEW", "OFF-GRID"])
        minute = index // 4 - random.choice([0] * 6 + [1, 1, random.randrange(600)])
        seconds = (
            -100
            if symbol == "OFF-GRID"
            else 60 * minute + random.choice([0] * 9 + [0.5])
        )
        received_at = time_at(5 * (index // 3), NOW)
        if kind == "anomaly":
            row = _random_anomaly(random, symbol, minute, "max_trade_notional", 0)
        else:
            row = _random_candle(random, symbol, time_at(seconds, NOW), 0)
        for name in ("updated_at", "detected_at"):
            row[name] = _random_timestamp_string(
                random, time_at(random.randrange(-900, 50) / 1e5, received_at)
            )
        invalid_timestamps = [None, MISSING, "", "soon"]
        corruptions = {
            "symbol": [None, MISSING],
            "close": [MISSING, "NaN"],
            "zscore": [MISSING],
        }
        corruptions |= dict.fromkeys(
            ("window_start", "window_end", "updated_at", "detected_at"),
            invalid_timestamps,
        )
        payload = _text(random, _corrupt_fields(random, row, 0.04, **corruptions))
        yield {
            "frame_id": frame_id,
            "kind": kind,
            "received_at": received_at,
            "payload": payload,
        }


def _generate_commit_log(random: Random) -> Iterator[dict]:
    for table, num_versions in {
        "lake/busy": 80,
        "lake/quiet": 6,
        "lake/once": 1,
    }.items():
        for version in range(num_versions):
            file_name = f"{3 * version:020d}" + random.choice(
                [".json"] * 9 + [".crc", ".json.tmp"]
            )
            file_name = random.choice([file_name] * 19 + [f"{version}.json"])
            for line_no in range(1, random.randrange(2, 7)):
                stats = json.dumps({"numRecords": random.choice([0, 1, 5, 20])})
                modified_ms = to_epoch_millis(
                    time_at(2 * version + random.randrange(3), NOW)
                )
                add = {
                    "path": f"f{random.randrange(25)}",
                    "size": 10,
                    "modificationTime": modified_ms,
                }
                corruptions = {
                    "path": [MISSING],
                    "size": [MISSING, "big"],
                    "modificationTime": [0, None],
                }
                add = _corrupt_fields(
                    random,
                    {**add, "stats": stats},
                    0.08,
                    stats=MALFORMED_PAYLOADS,
                    **corruptions,
                )
                other_actions = [
                    {"remove": {"path": add.get("path")}},
                    {"add": {}},
                    {"commitInfo": {}},
                ]
                line = (
                    _text(random, random.choice([{"add": add}] * 3 + other_actions))
                    or ""
                )
                yield {
                    "table_path": table,
                    "file_name": file_name,
                    "line_no": line_no,
                    "line": line,
                }
    yield {
        "table_path": "lake/unborn",
        "file_name": f"{0:020d}.crc",
        "line_no": 1,
        "line": "{}",
    }


def _generate_publish_log(random: Random) -> Iterator[dict]:
    for run_id in range(40):
        run = {
            "run_id": run_id,
            "run_mode": random.choice(["latency", "throughput", "Latency"]),
        }
        run["table_path"] = random.choice(
            ["lake/busy"] * 4 + ["lake/quiet", "lake/unborn", "gone"]
        )
        start_seconds = random.randrange(-5, 170) + random.choice(
            [0, 0, 0.0005, -0.0005]
        )
        for seq in range(1, random.choice([1, 2, 4, 11, 31, 51, 400]) + 1):
            sent_at = time_at(start_seconds + (seq - 1) / 4, NOW)
            acked_at = random.choice(
                [time_at(random.randrange(-2, 30) / 1e4, sent_at)] * 9 + [None]
            )
            yield {**run, "seq": seq, "sent_at": sent_at, "acked_at": acked_at}


_TABLE_GENERATORS = {
    "trade_topic": _generate_trade_topic,
    "raw_trades": _generate_raw_trades,
    "venue_messages": _generate_venue_messages,
    "replay_lines": _generate_replay_lines,
    "subscriptions": _generate_subscriptions,
    "candles": _generate_candles,
    "candles_staging": _generate_candles_staging,
    "anomalies": _generate_anomalies,
    "anomalies_staging": _generate_anomalies_staging,
    "feed_frames": _generate_feed_frames,
    "commit_log": _generate_commit_log,
    "publish_log": _generate_publish_log,
}
