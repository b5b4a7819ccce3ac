"""Tests that backfills propagate to live consumers and resume after failure without duplicates."""

import pytest

from tests.support import (
    START,
    time_at,
    publish_messages,
    make_trade,
    collect_sorted_values,
)
from wickline.operators.changes import CANDLES
from wickline.sinks.tables import KeyedTable
from wickline.streaming.backfill import backfill, read_raw_history
from wickline.streaming.service import run_service
from wickline.streaming.terminal import CHARTS


def test_backfilled_candle_propagates_to_live_chart(make_store):
    store = make_store(feed_enabled=True, anomalies_enabled=False)
    for batch in (
        [make_trade("a", 0), make_trade("b", 600)],
        [make_trade("late", 1, price=7.0)],
    ):
        publish_messages(store, *batch)
        run_service(store)
    run_service(store, ["charts"])
    assert collect_sorted_values(CHARTS.table(store).read(), "row_no", "close") == [
        (1, 100),
        (2, 100),
    ]

    time_range = (START, time_at(60))
    backfill(store, read_raw_history(store, time_range), time_range)
    run_service(store, ["charts"])
    assert collect_sorted_values(CHARTS.table(store).read(), "row_no", "close") == [
        (1, 7),
        (2, 100),
    ]


def test_failed_backfill_resumes_without_duplicates_and_next_run_starts_fresh(
    make_store, monkeypatch
):
    store = make_store(feed_enabled=True)
    publish_messages(store, make_trade("a"))
    run_service(store, ["raw_trades"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *args: 1 / 0)
        backfill(store, read_raw_history(store))
    backfill(store, read_raw_history(store))
    feed = store.feed(CANDLES)
    table = store.serving_table(CANDLES)
    assert collect_sorted_values(feed.read(), "change_type") == ["insert"]
    assert collect_sorted_values(feed.read(), "updated_at") == collect_sorted_values(
        table.read(), "updated_at"
    )

    backfill(store, read_raw_history(store))
    assert collect_sorted_values(feed.read(), "change_type") == ["insert", "update"]
