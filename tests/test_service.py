"""Streaming service tests: feature flags, rate limits, progress metrics, failures and restarts."""

import time
from pathlib import Path

import pytest

from tests.support import publish_messages, make_trade, collect_sorted_values
from wickline.functions.times import MILLISECOND
from wickline.plans.catalog import JOBS
from wickline.streaming.progress import get_progress_table
from wickline.streaming.runner import JobFailed, job_name, supervise_queries
from wickline.streaming.service import (
    STREAMING_JOBS,
    count_output_rows,
    run_service,
    start_service,
)
from wickline.streaming.terminal import ANOMALY_FEED, CHARTS, WATCHLIST


def test_records_progress_per_batch_and_restart_is_idempotent(make_store):
    store = make_store(intake_bytes=1, progress_enabled=True)
    publish_messages(store, make_trade("a", 0), make_trade("b", 600), None)
    publish_messages(store, make_trade("b", 600))
    publish_messages(store, make_trade("late", 0))
    run_service(store)
    assert dict(count_output_rows(store).collect()) == {
        "raw_trades": 4,
        "dead_letters": 1,
        "candles": 2,
        "anomalies": 0,
    }
    progress_df = (
        get_progress_table(store).read().filter("rows_read > 0 AND job != 'anomalies'")
    )
    assert collect_sorted_values(
        progress_df, "job", "batch_id", "rows_read", "rows_written", "rows_late"
    ) == [
        ("candles", 0, 3, 2, 0),
        ("candles", 1, 1, 0, 0),
        ("candles", 2, 1, 0, 1),
        ("raw_trades", 0, 3, 2, 0),
        ("raw_trades", 1, 1, 1, 0),
        ("raw_trades", 2, 1, 1, 0),
    ]

    files_before = set(Path(store.settings.output).rglob("*.parquet"))
    run_service(store)
    assert set(Path(store.settings.output).rglob("*.parquet")) == files_before


def test_records_all_batches_regardless_of_spark_progress_retention(make_store):
    store = make_store(intake_bytes=1, progress_enabled=True)
    store.spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 1)
    for trade_id in range(5):
        publish_messages(store, make_trade(trade_id))
    run_service(store, ["unique_trades"])
    assert collect_sorted_values(
        get_progress_table(store).read().filter("rows_read = 1"), "batch_id"
    ) == [*range(5)]


def test_state_store_uses_configured_partition_count(make_store):
    store = make_store(state_partitions=3)
    publish_messages(store, make_trade("a"))
    (query,) = start_service(store, ["unique_trades"])
    supervise_queries(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert store.spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_anomaly_job_and_lake_can_be_disabled(make_store):
    store = make_store(anomalies_enabled=False, lake_enabled=False)
    publish_messages(store, make_trade("a"), None)
    queries = start_service(store)
    supervise_queries(*queries)
    assert list(map(job_name, queries)) == ["raw_trades", "candles"]
    output_dirs = {path.name for path in Path(store.settings.output).iterdir()}
    assert output_dirs == {"topic", "checkpoints", "dead_letters", "serving"}


def test_processing_time_trigger_picks_up_new_messages(make_store):
    store = make_store(trigger=100 * MILLISECOND)
    (query,) = start_service(store, ["raw_trades"])
    try:
        publish_messages(store, make_trade("a"))
        deadline = time.monotonic() + 120
        while (
            store.raw_trades.last_batch(query.name) is None
            and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
        assert query.isActive and collect_sorted_values(
            store.raw_trades.read(), "trade_id"
        ) == ["a"]
    finally:
        query.stop()


def test_all_jobs_run_concurrently_and_downstream_jobs_catch_up(make_store):
    store = make_store(feed_enabled=True, progress_enabled=True)
    baseline_trades = [make_trade(f"t{n}", n, price=100.0 + n % 3) for n in range(20)]
    publish_messages(
        store,
        *baseline_trades,
        make_trade("outsized", 61, quantity=90.0),
        make_trade("much later", 3600),
    )
    run_service(store, list(STREAMING_JOBS))
    run_service(store, ["trade_alerts", "watchlist", "charts", "anomaly_feed"])
    assert collect_sorted_values(store.appended("trade_alerts"), "trade_id") == [
        "outsized"
    ]
    view_counts = [
        view.table(store).read().count() for view in (WATCHLIST, CHARTS, ANOMALY_FEED)
    ]
    assert view_counts == [1, 3, 4]
    rows_written = dict(
        get_progress_table(store).read().groupBy("job").sum("rows_written").collect()
    )
    expected_counts = {
        "closed_candles": 2,
        "closed_anomalies": 4,
        "bursts": 2,
        "unique_trades": 22,
    }
    assert expected_counts.items() <= rows_written.items()


def test_job_failure_stops_service(make_store, monkeypatch):
    store = make_store(trigger=100 * MILLISECOND)
    publish_messages(store, make_trade("a"))
    monkeypatch.setattr(store.raw_trades, "append", lambda *args: 1 / 0)
    with pytest.raises(JobFailed, match="raw_trades"):
        run_service(store)
    assert not store.spark.streams.active


def test_startup_failure_leaves_no_active_queries(make_store, monkeypatch):
    store = make_store(trigger=100 * MILLISECOND)
    monkeypatch.setitem(STREAMING_JOBS, "candles", lambda store: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        start_service(store)
    with pytest.raises(ValueError, match="candels"):
        start_service(store, ["raw_trades", "candels"])
    with pytest.raises(ValueError, match="feed_enabled"):
        start_service(store, ["raw_trades", "watchlist"])
    assert not store.spark.streams.active


def test_empty_topic_produces_empty_output_but_missing_table_raises(
    make_store, tmp_path
):
    store = make_store()
    run_service(store, ["bursts"])
    assert store.appended("bursts").count() == 0
    with pytest.raises(FileNotFoundError):
        JOBS["stream_candles"](store.spark, str(tmp_path / "absent"))
    assert not (tmp_path / "absent").exists()
