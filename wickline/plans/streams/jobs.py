"""Streaming jobs that process all available trade topic messages and return their output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.changes import ANOMALIES, CANDLES
from wickline.plans.runs import BATCH_STARTS, create_store, create_store_on_topic
from wickline.serving.live import sorted_watchlist
from wickline.sources.frames import build_alert_log
from wickline.sources.tables import read_table, read_table_for_parsing
from wickline.streaming import handover, ingest, market, service, trades
from wickline.streaming.progress import get_progress_table
from wickline.streaming.runner import supervise_queries
from wickline.streaming.terminal import WATCHLIST


def run_streaming_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw, candle and anomaly jobs concurrently and return row counts per output."""
    store = create_store_on_topic(spark, data_dir)
    service.run_service(store)
    return service.count_output_rows(store)


def stream_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid message into the raw table with its partition and offset."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(ingest.start_raw_ingest(store))
    return store.raw_trades.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter messages that have no trade ID, preserving their raw bytes."""
    store = create_store_on_topic(spark, data_dir, lake_enabled=False)
    supervise_queries(ingest.start_raw_ingest(store))
    return store.dead_letters.read()


def stream_message_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored, dead-lettered and rejected messages per arrival minute."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(ingest.start_quality_monitor(store))
    return ingest.get_quality_table(store).read()


def stream_unique_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of valid trades."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(trades.start_unique_trades(store))
    return store.appended(trades.UNIQUE_TRADES)


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-minute candles to the serving table, including the open window."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(market.start_candles(store))
    return store.serving_table(CANDLES).read().select(*CANDLES.computed.names)


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each one-minute candle once, after its window is finalized."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(market.start_closed_candles(store))
    return store.appended(market.CLOSED_CANDLES)


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sliding windows with an outlier trade to the serving table, including open windows."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(market.start_anomalies(store))
    return store.serving_table(ANOMALIES).read().select(*ANOMALIES.computed.names)


def stream_closed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each anomaly window once, when it can no longer be retracted."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(market.start_closed_anomalies(store))
    return store.appended(market.CLOSED_ANOMALIES)


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades with a 30-second gap and return the closed sessions."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(market.start_bursts(store))
    return store.appended(market.BURSTS)


def stream_trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades that are unusually large relative to their symbol's preceding five minutes."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(trades.start_unique_trades(store))
    supervise_queries(market.start_trade_alerts(store))
    return store.appended(market.TRADE_ALERTS)


def topic_to_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through candles and the change feed to an already subscribed watchlist."""
    store = create_store_on_topic(
        spark, data_dir, feed_enabled=True, lake_enabled=False
    )
    for start_query in (
        WATCHLIST.follow_feed,
        market.start_candles,
        WATCHLIST.follow_feed,
    ):
        supervise_queries(start_query(store))
    return sorted_watchlist(WATCHLIST.table(store).read())


def stream_batch_progress(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = BATCH_STARTS
) -> DataFrame:
    """Report input, output and late rows, state size and rate per job and micro-batch."""
    store = create_store(spark, progress_enabled=True)
    service.replay_micro_batches(
        store, read_table_for_parsing(spark, data_dir, "trade_topic"), cuts
    )
    return get_progress_table(store).read()


def stream_provisional_anomalies(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = BATCH_STARTS
) -> DataFrame:
    """Return the log of alerts raised, updated and retracted while their windows are open."""
    store = create_store(spark, feed_enabled=True, lake_enabled=False)
    service.replay_micro_batches(
        store,
        read_table_for_parsing(spark, data_dir, "trade_topic"),
        cuts,
        ["anomalies"],
    )
    return build_alert_log(store.feed(ANOMALIES).read())


def history_to_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend historical candles with trades from the topic, counting each trade once."""
    store = create_store_on_topic(spark, data_dir)
    supervise_queries(
        handover.start_continued_candles(
            store, read_table(spark, data_dir, "raw_trades")
        )
    )
    return handover.continued_candles(store)
