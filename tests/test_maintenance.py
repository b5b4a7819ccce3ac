"""Check that batch jobs that write to tables are safe to rerun."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    make_anomaly,
    assert_same_rows,
    time_at,
    make_candle,
    make_df,
    collect_rows,
    collect_sorted_values,
)
from wickline import maintenance, schemas
from wickline.operators.changes import ANOMALIES, CANDLES
from wickline.operators.trades import select_accepted_trades, decode_messages
from wickline.sinks.tables import AppendTable, KeyedTable
from wickline.sources.tables import read_table

MIDNIGHT = -86_400


@pytest.fixture
def raw(spark, edge_dir):
    return read_table(spark, edge_dir, "raw_trades")


@pytest.fixture
def messages(spark, edge_dir):
    return read_table(spark, edge_dir, "trade_topic")


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_append_new_trades_is_idempotent(make_store, raw, monkeypatch, broadcast_rows):
    monkeypatch.setattr("wickline.sinks.ids.BROADCAST_ROWS", broadcast_rows)
    table = make_store().trades
    appended_counts = [
        maintenance.append_new_trades(table, df) for df in (raw.limit(99), raw, raw)
    ]
    assert appended_counts[0] > 0 and appended_counts[1] > 0 and appended_counts[2] == 0
    assert table.read().dropna().select("trade_id").distinct().count() == sum(
        appended_counts
    )


def test_recompaction_overwrites_table_without_dropping_rows(spark, raw, tmp_path):
    maintenance.compact_raw_trades(raw, str(tmp_path))
    compacted_table = maintenance.open_compacted_table(spark, str(tmp_path))
    rerun_stats_df = maintenance.compact_raw_trades(
        compacted_table.read(), str(tmp_path)
    )
    assert rerun_stats_df.filter("rows_before != rows_after").count() == 0
    assert_same_rows(compacted_table.read(), raw.distinct())
    expected_days = {
        "1970-01-01",
        "1970-01-21",
        "2025-03-07",
        "2025-03-08",
        "2025-03-09",
        "unknown",
    }
    assert set(compacted_table.head().marks) == expected_days


def test_backfill_rerun_preserves_candles_and_origins(spark, raw, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), maintenance.BACKFILLED_CANDLE, CANDLES.keys
    )
    existing_rows = [
        make_candle(symbol, MIDNIGHT / 60, origin="kept")
        for symbol in ("BTC-USD", "GONE-USD")
    ]
    table.replace(make_df(spark, existing_rows, table.schema))
    snapshots = []
    for _ in range(2):
        maintenance.merge_with_origin(table, maintenance.rebuild_candles(raw))
        snapshots.append(collect_rows(table.read()))
    assert_same_rows(*snapshots)
    preexisting_df = table.read().filter("origin != 'inserted'")
    assert collect_sorted_values(preexisting_df, "symbol", "origin") == [
        ("BTC-USD", "replaced"),
        ("GONE-USD", "kept"),
    ]


def test_backfill_rerun_preserves_anomalies_and_first_detection_time(make_store, raw):
    table = make_store().serving_table(ANOMALIES)
    snapshots = []
    for _ in range(2):
        table.upsert(maintenance.rebuild_anomalies(raw))
        snapshots.append(collect_rows(table.read().drop("updated_at")))
    assert snapshots[0]
    assert_same_rows(*snapshots)


def test_backfill_retracts_anomaly_not_confirmed_by_full_history(make_store, raw):
    table = make_store().serving_table(ANOMALIES)
    existing_rows = [
        make_anomaly(symbol, MIDNIGHT / 60) for symbol in ("FLAT-USD", "GONE-USD")
    ]
    table.replace(make_df(raw.sparkSession, existing_rows, table.schema))
    table.upsert(maintenance.rebuild_anomalies(raw))
    assert collect_sorted_values(
        table.read().filter(F.col("detected_at") == START), "symbol"
    ) == ["GONE-USD"]


@pytest.mark.parametrize(
    "rebuild", [maintenance.rebuild_candles, maintenance.rebuild_anomalies]
)
def test_rebuild_computes_complete_windows_at_time_range_boundaries(raw, rebuild):
    # Assign a unique ID per message, or deduplication could keep a record from outside the range.
    raw = raw.withColumn("trade_id", F.col("kafka_offset").cast("string"))
    time_range = (time_at(MIDNIGHT - 150), time_at(MIDNIGHT + 90))
    window_start = F.col("window_start")
    audit_cols = ("detected_at", "updated_at")
    partial_df = rebuild(raw, span=time_range).drop(*audit_cols)
    full_df = rebuild(raw).drop(*audit_cols)
    assert partial_df.count() > 0
    assert_same_rows(
        partial_df,
        full_df.filter(
            (window_start >= time_range[0]) & (window_start < time_range[1])
        ),
    )


def test_rejected_messages_are_quarantined_exactly_once(spark, messages, tmp_path):
    quarantine = AppendTable(spark, str(tmp_path), schemas.QUARANTINED)
    for _ in range(2):
        validation_df = maintenance.quarantine_rejected(quarantine, messages)
    expected_df = validation_df.filter("NOT accepted").join(
        messages, schemas.KAFKA_POSITION.names
    )
    assert_same_rows(quarantine.read(), expected_df.select(*schemas.QUARANTINED.names))


def test_republished_trades_pass_ingest_validation(make_store, messages):
    topic = make_store().topic
    recovered_df = maintenance.republish_recovered(topic, messages).select(
        *schemas.TRADE.names
    )
    assert recovered_df.count() > 0
    accepted_df = select_accepted_trades(
        decode_messages(topic.read()).filter("msg_key = symbol")
    )
    assert_same_rows(accepted_df.select(*schemas.TRADE.names), recovered_df)
