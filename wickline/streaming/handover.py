"""Backfill-to-streaming cutover: bootstrap candles from raw history, then update from the topic.

The table stores partial candles, and each micro-batch merges in its new trades exactly once. A
window spanning the cutover therefore keeps its historical trades, and the only streaming state is
the set of recent trade IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import from_millis
from wickline.operators.candles import (
    finalize_candles,
    partial_merge_aggregates,
    build_partial_candles,
)
from wickline.operators.changes import CANDLES
from wickline.operators.trades import build_trade_history
from wickline.schemas import CANDLE, PARTIAL_CANDLE, STRING, LONG, struct_of
from wickline.sinks.ids import TradeIdTable
from wickline.sinks.tables import Batch, KeyedTable, TimePartitioning
from wickline.storage import cached, checkpoint_to_shared_dir
from wickline.streaming.runner import start_batches
from wickline.streaming.store import Store
from wickline.streaming.trades import unique_trades

JOB_NAME = "continued_candles"

_HISTORY_BATCH = Batch("history", 0)
_CONTINUED_CANDLE_SCHEMA = struct_of(PARTIAL_CANDLE, live_count=LONG)


def start_continued_candles(store: Store, raw_trades: DataFrame) -> StreamingQuery:
    """Load historical candles if not already loaded, then stream updates from the topic.

    Trades present in the history are never counted again, however late they are redelivered.
    """
    table = _table(store)
    windows = store.settings.candles
    history_ids = TradeIdTable(
        store.spark, store.settings.path("history_ids"), struct_of(trade_id=STRING)
    )
    if not table.head().holds(_HISTORY_BATCH):
        timestamped_trades = raw_trades.withColumn(
            "event_time", from_millis(F.col("trade_ts"))
        )
        history = checkpoint_to_shared_dir(build_trade_history(timestamped_trades))
        history_ids.append(history.select("trade_id"), _HISTORY_BATCH)
        candles = build_partial_candles(history, windows).withColumn(
            "live_count", F.lit(0)
        )
        table.merge(candles, _merge_partial_candles, _HISTORY_BATCH)

    def write_batch(trades: DataFrame, batch: Batch) -> None:
        with cached(trades):
            partial_candles = build_partial_candles(history_ids.unseen(trades), windows)
            with cached(
                partial_candles.withColumn("live_count", F.col("trade_count"))
            ) as changes:
                table.merge(changes, _merge_partial_candles, batch)

    return start_batches(unique_trades(store), JOB_NAME, store.settings, write_batch)


def continued_candles(store: Store) -> DataFrame:
    """Read the current candles. ``live_count`` counts the trades seen only on the topic."""
    return finalize_candles(_table(store).read()).select(*CANDLE.names, "live_count")


def _table(store: Store) -> KeyedTable:
    partitioning = TimePartitioning(hourly=store.settings.hourly_tables)
    return KeyedTable(
        store.spark,
        store.settings.path(JOB_NAME),
        _CONTINUED_CANDLE_SCHEMA,
        CANDLES.keys,
        partitioning,
    )


def _merge_partial_candles(stored: DataFrame, gained: DataFrame) -> DataFrame:
    grouped_candles = stored.unionByName(
        gained.select(*_CONTINUED_CANDLE_SCHEMA.names)
    ).groupBy(*CANDLES.keys, "window_end")
    return grouped_candles.agg(
        *partial_merge_aggregates(), F.sum("live_count").alias("live_count")
    )
