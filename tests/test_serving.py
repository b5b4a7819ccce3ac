"""Tests for serving query limits and live view consistency across micro-batch boundaries."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    time_at,
    make_candle,
    make_df,
    append_parquet_file,
    collect_rows,
    collect_sorted_values,
)
from wickline import schemas
from wickline.operators.changes import CANDLES
from wickline.plans.catalog import JOBS
from wickline.sinks.tables import Batch
from wickline.sources.frames import ARRIVAL_COLUMNS, extract_frame_rows
from wickline.sources.tables import read_table, stream_parquet, table_path
from wickline.streaming.runner import supervise_queries
from wickline.streaming.terminal import ANOMALY_FEED, CHARTS, WATCHLIST


@pytest.mark.parametrize(
    "job, most", [("symbol_candles", 2000), ("recent_anomalies", 1000)]
)
def test_rejects_out_of_range_limits(spark, edge_dir, job, most):
    assert JOBS[job](spark, edge_dir, limit=1).count() == 1
    assert JOBS[job](spark, edge_dir, limit=most).count() > 300
    for limit in (0, most + 1):
        with pytest.raises(ValueError, match="limit"):
            JOBS[job](spark, edge_dir, limit=limit)


def test_unknown_symbol_returns_no_candles(spark, edge_dir):
    assert JOBS["symbol_candles"](spark, edge_dir, symbol="nothing").count() == 0


def test_smoke_check_treats_missing_tables_as_empty(spark, tmp_path):
    (counts,) = collect_rows(JOBS["smoke_check"](spark, str(tmp_path)))
    assert counts == {"candle_count": 0, "anomaly_count": 0, "passed": False}


@pytest.mark.parametrize(
    "view", [WATCHLIST, CHARTS, ANOMALY_FEED], ids=lambda view: view.name
)
def test_incremental_view_matches_single_batch_result(
    make_store, edge_dir, tmp_path, view
):
    store = make_store()
    landing_dir = tmp_path / "frames"
    store.spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    stored_df = read_table(store.spark, edge_dir, view.kind.table)
    frames = pq.read_table(table_path(edge_dir, "feed_frames")).to_pylist()
    frames.sort(key=lambda frame: [frame[name] for name in ARRIVAL_COLUMNS])
    for batch in (frames[:700], frames[700:1900], frames[1900:]):
        append_parquet_file(landing_dir, batch, schemas.FEED_FRAME)
        stream_df = stream_parquet(store.spark, schemas.FEED_FRAME, str(landing_dir))
        supervise_queries(view.start(store, stored_df, stream_df))

    store.spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    updates_df = extract_frame_rows(
        read_table(store.spark, edge_dir, "feed_frames"), view.kind
    )
    assert_same_rows(
        view.table(store).read(), view.advance(view.seed(stored_df), updates_df)
    )


def test_view_skips_feed_events_already_in_initial_snapshot(make_store):
    store = make_store(feed_enabled=True, lake_enabled=False)

    def write_candles(batch_id: int, *minutes: int) -> None:
        rows = [
            make_candle("A", minute, float(batch_id), batch_time=time_at(batch_id))
            for minute in minutes
        ]
        staged_df = make_df(store.spark, rows, schemas.STAGED_CANDLE)
        store.sink(CANDLES).write_batch(staged_df, Batch("job", batch_id))

    write_candles(1, *range(301))
    supervise_queries(CHARTS.follow_feed(store))
    write_candles(2, 300, 301)
    supervise_queries(CHARTS.follow_feed(store))
    assert collect_sorted_values(
        CHARTS.table(store).read(), "row_no", "window_start", "close"
    ) == [
        (minute - 1, time_at(60 * minute), 1 if minute < 300 else 2)
        for minute in range(2, 302)
    ]
