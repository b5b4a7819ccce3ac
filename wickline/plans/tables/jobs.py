"""Jobs that merge, load, repair and rebuild tables. All work on copies of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import maintenance, schemas
from wickline.analytics import spikes
from wickline.operators.changes import ANOMALIES, CANDLES, ResultKind
from wickline.operators.trades import build_trade_history
from wickline.plans.runs import create_store, create_store_on_topic
from wickline.session import run_concurrently
from wickline.sinks.results import ResultSink, StagedBatches, publish_change_events
from wickline.sinks.tables import AppendTable, KeyedTable
from wickline.sources.frames import extract_event_metrics
from wickline.sources.tables import read_table, read_table_for_parsing
from wickline.storage import checkpoint_to_shared_dir, new_run_dir
from wickline.streaming.backfill import backfill
from wickline.streaming.ingest import start_trade_loader
from wickline.streaming.runner import supervise_queries


def upsert_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged micro-batches into the candle serving table."""
    return _upsert_staged_batches(spark, data_dir, CANDLES)


def upsert_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged micro-batches into the anomaly serving table, preserving first detections."""
    return _upsert_staged_batches(spark, data_dir, ANOMALIES)


def merge_lake_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the candle lake table from the first staged batch, then merge in the rest."""
    staged = read_table(spark, data_dir, "candles_staging")
    lake_table = create_store(spark).lake_table(CANDLES)
    sink = ResultSink(CANDLES, [lake_table])
    is_first_batch = F.col("batch_id") == staged.agg(F.min("batch_id")).first()[0]
    sink.write_backlog(staged.filter(is_first_batch))
    sink.write_backlog(staged.filter(~is_first_batch))
    return lake_table.read()


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return change events for all staged writes, each with the full row as JSON."""
    store = create_store(spark)

    def publish_staged_changes(kind: ResultKind) -> None:
        stored = read_table(spark, data_dir, kind.table)
        staged = read_table(spark, data_dir, f"{kind.table}_staging")
        publish_change_events(store.feed(kind), stored, StagedBatches.of(staged), kind)

    run_concurrently(spark, publish_staged_changes, (CANDLES, ANOMALIES))
    return store.feed(CANDLES).read().unionByName(store.feed(ANOMALIES).read())


def load_trades_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete, deduplicated trades from the raw history, then from the topic."""
    store = create_store_on_topic(spark, data_dir)
    maintenance.append_new_trades(
        store.trades, read_table(spark, data_dir, "raw_trades")
    )
    supervise_queries(start_trade_loader(store))
    return store.trades.read()


def compact_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table by day, dropping replayed rows, and return before/after row counts."""
    raw_trades = read_table(spark, data_dir, "raw_trades")
    return maintenance.compact_raw_trades(raw_trades, new_run_dir(spark))


def backfill_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge candles rebuilt from raw trades into the stored ones, tagging each row's origin."""
    table = KeyedTable(
        spark, new_run_dir(spark), maintenance.BACKFILLED_CANDLE, CANDLES.keys
    )
    table.replace(
        read_table(spark, data_dir, "candles").withColumn("origin", F.lit("kept"))
    )
    rebuilt = maintenance.rebuild_candles(read_table(spark, data_dir, "raw_trades"))
    maintenance.merge_with_origin(table, rebuilt)
    return table.read()


def backfill_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies over the full raw history and upsert them into the lake table."""
    table = create_store(spark).lake_table(ANOMALIES)
    table.upsert(
        maintenance.rebuild_anomalies(read_table(spark, data_dir, "raw_trades"))
    )
    return table.read()


def backfill_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored results from raw trades and return the change events sent to consumers."""
    store = create_store(spark, feed_enabled=True, lake_enabled=False)
    kinds = (CANDLES, ANOMALIES)

    def copy_table(kind: ResultKind) -> None:
        store.serving_table(kind).replace(read_table(spark, data_dir, kind.table))

    run_concurrently(spark, copy_table, kinds)
    backfill(store, read_table(spark, data_dir, "raw_trades"), withdraw=False)
    return extract_event_metrics(
        store.feed(CANDLES).read().union(store.feed(ANOMALIES).read())
    )


def screen_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trades far from their minute's median price and return ranges excluding them."""
    trades = build_trade_history(
        read_table(spark, data_dir, "raw_trades"), schemas.RAW_TRADE
    )
    history = checkpoint_to_shared_dir(trades)
    ranges = checkpoint_to_shared_dir(
        spikes.compute_clean_ranges(spikes.mark_spikes(history))
    )
    quarantine = AppendTable(spark, new_run_dir(spark), schemas.RAW_TRADE)
    maintenance.append_new_messages(
        quarantine, spikes.find_spike_trades(history, ranges)
    )
    return ranges


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every topic message and quarantine those not accepted, with their raw bytes."""
    quarantine = AppendTable(spark, new_run_dir(spark), schemas.QUARANTINED)
    messages = read_table_for_parsing(spark, data_dir, "trade_topic")
    return maintenance.quarantine_rejected(quarantine, messages)


def recover_rejected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish trades rejected only because their numeric fields were quoted."""
    messages = read_table_for_parsing(spark, data_dir, "trade_topic")
    return maintenance.republish_recovered(create_store(spark).topic, messages)


def _upsert_staged_batches(
    spark: SparkSession, data_dir: str, kind: ResultKind
) -> DataFrame:
    table = KeyedTable(spark, new_run_dir(spark), kind.stored, kind.keys)
    table.replace(read_table(spark, data_dir, kind.table))
    ResultSink(kind, [table]).write_backlog(
        read_table(spark, data_dir, f"{kind.table}_staging")
    )
    return table.read()
