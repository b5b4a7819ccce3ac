"""Tests for streaming jobs over multiple input batches, restarting from the checkpoint each time.

The malformed messages are synthetic test data.
"""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    assert_same_rows,
    time_at,
    publish_messages,
    make_df,
    append_parquet_file,
    to_epoch_millis,
    collect_rows,
    make_trade,
    make_trades_df,
    collect_sorted_values,
)
from tests.test_physical_plans import get_physical_plan
from wickline.functions.times import MINUTE
from wickline.operators.anomalies import build_anomalies
from wickline.operators.candles import build_candles
from wickline.operators.changes import ANOMALIES, CANDLES
from wickline.operators.trades import decode_messages
from wickline.schemas import RAW_TRADE, TRADE, VENUE_MESSAGE
from wickline.sources.frames import build_alert_log
from wickline.sources.tables import stream_parquet
from wickline.sources.topics import FileTopic
from wickline.streaming import ingest, market
from wickline.streaming.handover import start_continued_candles, continued_candles
from wickline.streaming.producer import start_producer
from wickline.streaming.runner import JobFailed, supervise_queries
from wickline.streaming.trades import (
    UNIQUE_TRADES,
    start_unique_trades,
    prefilter_duplicates,
)


def drain(start_job, store) -> list[int]:
    """Run a job until the topic is drained and return the row count of each state operator."""
    query = start_job(store)
    supervise_queries(query)
    return [state.numRowsTotal for state in query.lastProgress.stateOperators]


def remove_last_commit(store, job: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(store.settings.checkpoint_path(job), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def make_baseline_trades(
    prefix: str, start_second: float, count: int = 20, **fields
) -> list[dict]:
    return [
        make_trade(
            f"{prefix}{n}", start_second + n / 10, **{"price": 100.0 + n % 3, **fields}
        )
        for n in range(count)
    ]


def test_raw_ingest_writes_exactly_once_across_crashes(make_store, monkeypatch, caplog):
    store = make_store()
    publish_messages(
        store,
        make_trade("a"),
        make_trade("a"),
        b"{cut",
        make_trade("rejected", price=0),
    )
    monkeypatch.setattr(store.dead_letters, "append", lambda *args: 1 / 0)
    with pytest.raises(JobFailed, match="raw_trades"):
        drain(ingest.start_raw_ingest, store)

    store = make_store()
    publish_messages(store, make_trade("late", -3600), None)
    drain(ingest.start_raw_ingest, store)
    remove_last_commit(store, "raw_trades")
    drain(ingest.start_raw_ingest, store)
    assert collect_sorted_values(store.raw_trades.read(), "kafka_offset") == [
        0,
        1,
        1000,
    ]
    assert collect_sorted_values(store.dead_letters.read(), "kafka_offset") == [2, 1001]
    assert caplog.text.count("1 messages routed to the dead letters") == 2


def test_quality_counts_accumulate_without_double_counting_replays(make_store):
    store = make_store()
    publish_messages(store, make_trade("a"), b"[]", kafka_timestamp=time_at(3600))
    publish_messages(store, make_trade("b"))
    drain(ingest.start_quality_monitor, store)
    publish_messages(store, make_trade("b"), make_trade("c", symbol=None), None)
    drain(ingest.start_quality_monitor, store)
    remove_last_commit(store, "message_quality")
    drain(ingest.start_quality_monitor, store)
    counts_df = ingest.get_quality_table(store).read()
    assert collect_sorted_values(counts_df, *counts_df.columns) == [
        (START, 4, 2, 1, 1),
        (time_at(3600), 2, 1, 1, 0),
    ]


def test_trades_table_never_overwrites_existing_trade(make_store):
    store = make_store()
    publish_messages(
        store,
        make_trade("a", price=1.0),
        make_trade("a", price=2.0),
        make_trade("b", side=None),
    )
    drain(ingest.start_trade_loader, store)
    publish_messages(
        store, make_trade("a", 86_400, price=3.0), make_trade("b", price=4.0)
    )
    drain(ingest.start_trade_loader, store)
    assert collect_sorted_values(store.trades.read(), "trade_id", "price") == [
        ("a", 1),
        ("b", 4),
    ]


def test_restart_restores_candle_and_dedup_state_and_drops_late_trades(make_store):
    store = make_store(progress_enabled=True, intake_bytes=160_000)
    first_batch = [
        make_trade("a", 10, price=5.0),
        make_trade("b", 50, price=7.0),
        make_trade("c", 70, price=8.0),
    ]
    publish_messages(store, *first_batch, first_batch[0])
    drain(market.start_candles, store)
    timestamps_before = collect_sorted_values(
        store.serving_table(CANDLES).read(), "window_start", "updated_at"
    )

    second_batch = [make_trade("just in time", 55.001, price=9.0), make_trade("d", 600)]
    publish_messages(store, first_batch[2], make_trade("too late", 55), *second_batch)
    assert drain(market.start_candles, store) == [1, 1]

    expected = collect_rows(
        build_candles(make_trades_df(store.spark, first_batch + second_batch))
    )
    serving_df = store.serving_table(CANDLES).read()
    assert_same_rows(serving_df.drop("updated_at"), expected)
    assert_same_rows(store.lake_table(CANDLES).read(), expected)
    timestamps_after = collect_sorted_values(serving_df, "window_start", "updated_at")
    assert (
        timestamps_after[0] > timestamps_before[0]
        and timestamps_after[1] == timestamps_before[1]
    )


def test_partially_written_candle_batch_is_retried_without_double_counting(
    make_store, monkeypatch
):
    store = make_store()
    publish_messages(store, make_trade("a", 1), make_trade("b", 2))
    drain(market.start_candles, store)
    publish_messages(store, make_trade("c", 3))
    sink = store.sink(CANDLES)
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(sink.tables[1], "upsert", lambda *args: 1 / 0)
        patch.setattr(type(store), "sink", lambda *args: sink)
        drain(market.start_candles, store)
    publish_messages(store, make_trade("c", 3), make_trade("d", 4))
    drain(market.start_candles, store)
    assert [
        collect_sorted_values(table.read(), "trade_count") for table in sink.tables
    ] == [[4], [4]]


def test_anomaly_updates_and_retractions_converge_to_batch_result(make_store):
    store = make_store(feed_enabled=True)
    first_batch = [
        *make_baseline_trades("kept", 0, symbol="KEPT"),
        *make_baseline_trades("cleared", 0, symbol="CLEARED"),
        *(
            make_trade(symbol, 5, symbol=symbol, quantity=50.0)
            for symbol in ("KEPT", "CLEARED")
        ),
    ]
    second_batch = [
        make_trade("more", 9, symbol="KEPT"),
        *make_baseline_trades("big", 9, symbol="CLEARED", quantity=50.0),
    ]
    for batch in (first_batch, second_batch):
        publish_messages(store, *batch)
        drain(market.start_anomalies, store)

    expected = collect_rows(
        build_anomalies(make_trades_df(store.spark, first_batch + second_batch))
    )
    serving_df = store.serving_table(ANOMALIES).read()
    assert_same_rows(serving_df.select(*ANOMALIES.computed.names), expected)
    assert_same_rows(store.lake_table(ANOMALIES).read(), expected)
    assert (
        collect_sorted_values(serving_df.filter("detected_at < updated_at"), "symbol")
        == ["KEPT"] * 5
    )
    alerts_df = build_alert_log(store.feed(ANOMALIES).read()).filter(
        F.col("window_start") == START
    )
    assert collect_sorted_values(alerts_df, "symbol", "action") == [
        ("CLEARED", "raised"),
        ("CLEARED", "withdrawn"),
        ("KEPT", "raised"),
        ("KEPT", "revised"),
    ]


def test_anomaly_job_shuffles_only_required_columns(make_store, monkeypatch):
    monkeypatch.setattr(market, "start_batches", lambda df, *args: df)
    plan = get_physical_plan(market.start_anomalies(make_store()), "formatted")
    (shuffle_input,) = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(trade_id", plan
    )
    assert re.findall(r"(\w+)#", shuffle_input) == [
        "trade_id",
        "symbol",
        "event_time",
        "notional",
    ]


@pytest.mark.parametrize("forget_ids", [True, False])
def test_anomalies_ignore_duplicates_reused_ids_and_incomplete_trades(
    make_store, forget_ids
):
    store = make_store(forget_ids=forget_ids, lake_enabled=False)
    valid_trades = [
        *make_baseline_trades("t", 0, side=None, exchange=None),
        make_trade("", 3, quantity=0.0),
        make_trade("large", 5, quantity=50.0),
    ]
    required_fields = ("symbol", "price", "quantity", "trade_ts")
    incomplete_trades = [
        make_trade(f"no {name}", **{name: None}) for name in required_fields
    ]
    reused_id_trade = make_trade("t0", 6, quantity=900.0)
    publish_messages(
        store,
        *valid_trades,
        *valid_trades,
        reused_id_trade,
        *incomplete_trades,
        make_trade(None),
        b"",
        None,
    )
    drain(market.start_anomalies, store)
    expected = collect_rows(build_anomalies(make_trades_df(store.spark, valid_trades)))
    serving_df = store.serving_table(ANOMALIES).read()
    assert len(expected) == 5
    assert_same_rows(serving_df.select(*ANOMALIES.computed.names), expected)


def test_closed_candle_is_emitted_once_when_watermark_reaches_window_end(make_store):
    store = make_store()
    steps = [
        ([make_trade("a", 10), make_trade("b", 74.999)], []),
        ([make_trade("c", 30), make_trade("d", 75)], [(START, 1)]),
        ([make_trade("e", 61), make_trade("f", 135)], [(START, 1), (time_at(60), 3)]),
    ]
    for batch, expected in steps:
        publish_messages(store, *batch)
        drain(market.start_closed_candles, store)
        candles_df = store.appended(market.CLOSED_CANDLES)
        assert (
            collect_sorted_values(candles_df, "window_start", "trade_count") == expected
        )


@pytest.mark.parametrize("forget_ids, copies", [(True, 2), (False, 1)])
def test_reused_id_is_accepted_only_if_dedup_state_expires(
    make_store, forget_ids, copies
):
    store = make_store(forget_ids=forget_ids)
    for batch in (
        [make_trade("a", 0), make_trade("b", 600)],
        [make_trade("a", 601), make_trade("b", 600)],
    ):
        publish_messages(store, *batch)
        drain(start_unique_trades, store)
    assert collect_sorted_values(store.appended(UNIQUE_TRADES), "trade_id") == [
        *["a"] * copies,
        "b",
    ]


def test_earliness_limit_prevents_future_trade_from_advancing_watermark(make_store):
    store = make_store(earliness=MINUTE)
    for batch in (
        [make_trade("a", 60), make_trade("future", 86_400)],
        [make_trade("b", 50)],
    ):
        publish_messages(store, *batch)
        drain(start_unique_trades, store)
    assert collect_sorted_values(store.appended(UNIQUE_TRADES), "trade_id") == [
        "a",
        "b",
    ]


def test_rate_limited_backlog_is_not_dropped_as_late(make_store, sliced_spark):
    store = make_store(intake_bytes=1)
    trades = [make_trade(f"t{n}", 20 * n, symbol=f"S{n % 9}") for n in range(180)]
    topic = FileTopic(sliced_spark, store.settings.path("topic"))
    topic.publish(make_df(sliced_spark, trades, TRADE), ["trade_ts"])
    assert len(topic.read().inputFiles()) == 8
    drain(start_unique_trades, store)
    assert store.appended(UNIQUE_TRADES).count() == len(trades)


def test_prefilter_keeps_first_and_latest_row_per_id_within_partition(spark):
    duplicates = [make_trade("stuck", seconds % 500) for seconds in range(7, 600)]
    filtered_df = prefilter_duplicates(
        make_trades_df(spark, [*duplicates, make_trade("other")]).coalesce(1)
    )
    expected = [("other", START), ("stuck", time_at(7)), ("stuck", time_at(499))]
    assert collect_sorted_values(filtered_df, "trade_id", "event_time") == expected


@pytest.mark.parametrize("intake", [1, 5000, 100_001, None])
def test_deduplication_result_is_independent_of_rate_limit(make_store, intake):
    store = make_store(intake=intake, intake_bytes=intake, lake_enabled=False)
    publish_messages(
        store, make_trade("a", 10, price=5.0), make_trade("a", 70, price=9.0)
    )
    drain(market.start_candles, store)
    assert collect_sorted_values(
        store.serving_table(CANDLES).read(), "window_start", "close"
    ) == [(START, 5)]


def test_live_trades_extend_historical_candles_across_restarts(make_store):
    store = make_store()
    historical_trades = [
        make_trade("a", 1, price=5.0),
        make_trade("b", 30, price=6.0),
        make_trade("old", -86_400),
    ]
    raw_rows = (
        {**row, "kafka_partition": 0, "kafka_offset": n}
        for n, row in enumerate(historical_trades)
    )
    history_df = make_df(store.spark, raw_rows, RAW_TRADE)
    live_trades = [
        make_trade("c", 20, price=9.0),
        make_trade("d", 40, price=7.0),
        make_trade("e", 61),
    ]
    publish_messages(store, historical_trades[1], live_trades[0], make_trade("old", 25))
    drain(lambda store: start_continued_candles(store, history_df), store)

    unreadable_df = history_df.filter(
        F.raise_error("the history was read again").isNull()
    )
    publish_messages(store, *live_trades, historical_trades[1])
    drain(lambda store: start_continued_candles(store, unreadable_df), store)
    remove_last_commit(store, "continued_candles")
    drain(lambda store: start_continued_candles(store, unreadable_df), store)
    candles_df = continued_candles(store)
    assert_same_rows(
        candles_df.drop("live_count"),
        build_candles(make_trades_df(store.spark, historical_trades + live_trades)),
    )
    assert collect_sorted_values(candles_df, "trade_count", "live_count") == [
        (1, 0),
        (1, 1),
        (4, 2),
    ]


def test_burst_stays_open_across_batches_and_at_exact_session_gap(make_store):
    store = make_store()
    steps = [
        ([make_trade("a", 0), make_trade("b", 10)], []),
        (
            [
                make_trade("c", 40),
                make_trade("d", 70.001),
                make_trade("e", 84.999, symbol="OTHER"),
            ],
            [],
        ),
        ([make_trade("f", 85, symbol="OTHER")], [(START, time_at(40), 3)]),
    ]
    for batch, expected in steps:
        publish_messages(store, *batch)
        drain(market.start_bursts, store)
        bursts_df = store.appended(market.BURSTS)
        assert (
            collect_sorted_values(bursts_df, "first_time", "last_time", "trade_count")
            == expected
        )


def test_trade_alerts_once_whether_it_arrives_before_or_after_baseline_closes(
    make_store,
):
    store = make_store(progress_enabled=True)
    steps = [
        ([*make_baseline_trades("t", 0), make_trade("before", 61, quantity=9.0)], []),
        ([make_trade("tick", 80)], ["before"]),
        (
            [make_trade("after", 119, quantity=9.0), make_trade("much later", 3600)],
            ["after", "before"],
        ),
    ]
    for batch, expected in steps:
        publish_messages(store, *batch)
        drain(start_unique_trades, store)
        state_row_counts = drain(market.start_trade_alerts, store)
        assert (
            collect_sorted_values(store.appended(market.TRADE_ALERTS), "trade_id")
            == expected
        )
    assert sorted(state_row_counts) == [1, 5]


def test_producer_resumes_and_preserves_arrival_order_per_symbol(make_store, tmp_path):
    def make_venue_message(index: int) -> dict:
        payload = dict(
            e="aggTrade",
            a=index,
            s="BTCUSD",
            p="1",
            q="1",
            T=to_epoch_millis(time_at(-index)),
        )
        metadata = {"message_id": -index, "received_at": time_at(index)}
        return {**metadata, "venue": "binance", "raw": json.dumps(payload)}

    def start_job(store):
        landing_df = stream_parquet(
            store.spark, VENUE_MESSAGE, str(tmp_path / "landing")
        )
        return start_producer(store, landing_df)

    store = make_store()
    append_parquet_file(
        tmp_path / "landing", map(make_venue_message, [2, 0, 1]), VENUE_MESSAGE
    )
    drain(start_job, store)
    remove_last_commit(store, "producer")
    append_parquet_file(
        tmp_path / "landing", map(make_venue_message, [4, 3]), VENUE_MESSAGE
    )
    drain(start_job, make_store())
    published_df = decode_messages(store.topic.read())
    assert collect_sorted_values(
        published_df, "kafka_offset", "msg_key", "trade_id"
    ) == [(index, "BTC-USD", f"binance:{index}") for index in range(5)]
