"""Publish trades from venue feeds and recorded files to the topic, keyed by symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.symbols import normalize_symbol
from wickline.sinks.tables import Batch
from wickline.sources.recordings import parse_recorded_trades
from wickline.sources.topics import Topic
from wickline.sources.venues import normalize_venue_messages
from wickline.storage import cached
from wickline.streaming.runner import start_batches
from wickline.streaming.store import Store

RECEIPT_ORDER = ("received_at", "message_id", "entry_no")


def start_producer(store: Store, venue_messages: DataFrame) -> StreamingQuery:
    """Publish valid, subscribed trades from venue messages, in receipt order within each symbol."""
    trades = normalize_venue_messages(venue_messages, store.settings.sources)
    for venue, symbols in store.settings.symbols.items():
        is_subscribed = F.col("symbol").isin(
            [normalize_symbol(F.lit(symbol)) for symbol in symbols]
        )
        trades = trades.filter((F.col("exchange") != venue) | is_subscribed)

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            store.topic.publish(batch_df, RECEIPT_ORDER, batch)

    return start_batches(trades, "producer", store.settings, publish_batch)


def replay_trades(topic: Topic, lines: DataFrame, symbols: DataFrame) -> DataFrame:
    """Publish the recorded trades for ``symbols`` in event-time order and return them."""
    trades = parse_recorded_trades(lines, symbols)
    topic.publish(trades, ["trade_ts", "file_name", "row_no"])
    return trades
