"""Tests for parsing trades from venue messages, recordings and the topic, using synthetic input."""

import json

import pytest

from tests.support import (
    START,
    time_at,
    make_df,
    make_message,
    to_epoch_millis,
    collect_rows,
    make_trade,
    collect_sorted_values,
)
from wickline import schemas
from wickline.operators.trades import (
    select_accepted_trades,
    classify_messages,
    dead_letters,
    decode_messages,
    encode_trades,
    recover_quoted_amounts,
)
from wickline.sources.recordings import read_lines
from wickline.sources.venues import normalize_venue_messages
from wickline.streaming.producer import replay_trades


def decode_values(spark, *values):
    messages = (make_message(offset, value) for offset, value in enumerate(values))
    return decode_messages(make_df(spark, messages, schemas.TOPIC_MESSAGE))


def normalize_payloads(spark, venue: str, *payloads: dict) -> list[dict]:
    messages = [
        {
            "message_id": index,
            "venue": venue,
            "raw": json.dumps(payload),
            "received_at": time_at(0.0409),
        }
        for index, payload in enumerate(payloads)
    ]
    trades = normalize_venue_messages(make_df(spark, messages, schemas.VENUE_MESSAGE))
    return collect_rows(
        trades.orderBy("message_id", "entry_no").select(*schemas.TRADE.names)
    )


def test_classify_messages_assigns_first_matching_verdict(spark):
    cases = [
        (make_trade("a"), "valid", True),
        (b"\xff not json", "malformed", False),
        (make_trade(None, price=-1), "malformed", False),
        (make_trade("b", symbol=None, price=0), "no_symbol", False),
        (make_trade("c", price="1.5"), "bad_price", False),
        (make_trade("d", quantity="NaN"), "bad_quantity", False),
        (make_trade("e", trade_ts=None, side="?"), "missing_field", True),
        (make_trade("f", side="buy"), "bad_side", True),
        (make_trade(7, symbol="btc-usd", quantity=0), "symbol_case", True),
    ]
    classified = collect_rows(
        classify_messages(decode_values(spark, *(case[0] for case in cases)))
    )
    assert [(row["verdict"], row["accepted"]) for row in classified] == [
        case[1:] for case in cases
    ]


def test_dead_letters_preserve_raw_bytes_and_exclude_rejected_trades(spark):
    messages = decode_values(
        spark, make_trade("a"), b"\xff\xfe", make_trade("b", price=0), None
    )
    assert collect_sorted_values(
        select_accepted_trades(messages), "trade_id", "event_time"
    ) == [("a", START)]
    assert [row["msg_value"] for row in collect_rows(dead_letters(messages))] == [
        b"\xff\xfe",
        None,
    ]


def test_json_with_malformed_field_value_is_dead_lettered(spark):
    prefix = (
        b'{"trade_id":"a","symbol":"X","price":1,"quantity":1,"trade_ts":1741564800000,'
    )
    malformed = [
        b'"side":{"a":}',
        b'"side":"a\\x}',
        b'"side":{"a" 1}}',
        b'"ingest_ts":[1,}',
    ]
    complete = [b'"side":{"a":1}}', b'"ingest_ts":"soon"} and more', b'"misfit":"yes"}']
    messages = decode_values(
        spark, *(prefix + suffix for suffix in malformed + complete)
    )
    assert collect_sorted_values(dead_letters(messages), "kafka_offset") == [0, 1, 2, 3]
    assert collect_sorted_values(select_accepted_trades(messages), "kafka_offset") == [
        4,
        5,
        6,
    ]
    assert (
        collect_sorted_values(
            classify_messages(messages).filter("NOT accepted"), "verdict"
        )
        == ["malformed"] * 4
    )


def test_encode_decode_round_trip_is_lossless(spark):
    trades = [
        make_trade('q"\\\n𝔸', price=0.1 + 0.2),
        make_trade("b", side=None, quantity=5e-324),
    ]
    encoded = encode_trades(make_df(spark, trades, schemas.TRADE)).select(
        "msg_key", "msg_value"
    )
    assert collect_rows(decode_messages(encoded).select(*schemas.TRADE.names)) == trades
    assert collect_sorted_values(encoded, "msg_key") == ["BTC-USD", "BTC-USD"]


def test_only_trades_with_quoted_numbers_are_recovered(spark):
    quoted = [
        make_trade("b", price="2.5"),
        make_trade("c", quantity="1e2"),
        make_trade("d", price="Infinity"),
    ]
    recovered = recover_quoted_amounts(
        decode_values(spark, make_trade("a"), *quoted, make_trade("e", price=-1))
    )
    assert collect_sorted_values(recovered, "trade_id", "price", "quantity") == [
        ("b", 2.5, 1),
        ("c", 100, 100),
    ]


def test_coinbase_maker_side_is_converted_to_taker_side(spark):
    entry = {
        "product_id": "BTC-USD",
        "price": "100",
        "size": "1",
        "time": START.isoformat(),
    }
    events = [
        {
            "trades": [
                {**entry, "trade_id": "1", "side": "BUY"},
                {**entry, "price": "free"},
            ]
        },
        {
            "trades": [
                {**entry, "trade_id": "2", "side": "sell"},
                {**entry, "trade_id": "3"},
            ]
        },
    ]
    payloads = (
        {"channel": channel, "events": events}
        for channel in ("market_trades", "ticker")
    )
    assert normalize_payloads(spark, "coinbase", *payloads) == [
        make_trade(f"coinbase:{trade_id}", exchange="coinbase", side=side)
        for trade_id, side in enumerate(["SELL", "BUY", "SELL"], start=1)
    ]


def test_binance_envelope_is_optional_and_field_names_are_case_sensitive(spark):
    entry = dict(
        e="aggTrade", E=1, s="BTCUSD", p="100", q="1", T=to_epoch_millis(START), t=2
    )
    payloads = [
        {"data": {**entry, "a": 1, "m": True}},
        {**entry, "a": 2, "M": True},
        {"id": 1},
    ]
    assert normalize_payloads(spark, "binance", *payloads) == [
        make_trade("binance:1", exchange="binance", side="SELL"),
        make_trade("binance:2", exchange="binance", side="BUY"),
    ]


def test_kraken_side_defaults_to_sell(spark):
    entry = {
        "symbol": "btc/usd",
        "price": 100,
        "qty": 1.0,
        "timestamp": START.isoformat(),
    }
    data = [
        {**entry, "trade_id": 1, "side": "Buy"},
        "noise",
        {**entry, "trade_id": 2, "side": "?"},
    ]
    assert normalize_payloads(spark, "kraken", {"channel": "trade", "data": data}) == [
        make_trade("kraken:1", side="BUY"),
        make_trade("kraken:2", side="SELL"),
    ]


def test_unknown_venue_raises_value_error(spark):
    with pytest.raises(ValueError, match="bitstamp"):
        normalize_venue_messages(
            make_df(spark, [], schemas.VENUE_MESSAGE), ["bitstamp"]
        )


def test_read_lines_preserves_line_numbers_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    for name, line_count in {"long.jsonl": 2000, "short.jsonl": 3}.items():
        (tmp_path / name).write_text(
            "".join(f"{index + 1}\n" for index in range(line_count))
        )
    lines = collect_rows(
        read_lines(session, str(tmp_path), str(tmp_path / "absent.jsonl"))
    )
    assert len(lines) == 2003 and all(
        row["line"] == str(row["line_no"]) for row in lines
    )
    assert read_lines(session, str(tmp_path / "absent.jsonl")).count() == 0


def test_recordings_of_subscribed_symbols_are_replayed_in_time_order(
    spark, make_store, tmp_path
):
    recorded = [
        make_trade("late", 9),
        make_trade("other", symbol="SOL-USD"),
        make_trade("early", 1, price="7"),
    ]
    (tmp_path / "day.jsonl").write_text(
        "\n\n".join(map(json.dumps, recorded)) + '\n{"cut":'
    )
    symbols = make_df(
        spark, [{"symbol": "btcusd"}, {"symbol": "BTC/USD"}], "symbol string"
    )
    topic = make_store().topic
    trades = replay_trades(
        topic, read_lines(spark, str(tmp_path / "day.jsonl")), symbols
    )
    assert collect_sorted_values(trades, "row_no", "line_no", "trade_id", "price") == [
        (1, 5, "synthetic:early", 7.0),
        (2, 1, "synthetic:late", 100.0),
    ]
    assert collect_sorted_values(
        decode_messages(topic.read()), "kafka_offset", "price"
    ) == [(0, 7), (1, 100)]
