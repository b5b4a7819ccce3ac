"""Stateless topic consumers: raw ingestion, data quality metrics and the trade loader."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import MINUTE, floor_time
from wickline.maintenance import append_new_trades
from wickline.operators.trades import (
    select_accepted_trades,
    dead_letters,
    decode_messages,
    is_accepted,
    is_malformed,
)
from wickline.schemas import TIMESTAMP, RAW_TRADE, LONG, struct_of
from wickline.sinks.tables import Batch, KeyedTable
from wickline.storage import cached
from wickline.streaming.runner import start_batches
from wickline.streaming.store import Store

log = logging.getLogger(__name__)

_QUALITY_COUNTS_SCHEMA = struct_of(
    messages=LONG, valid_count=LONG, malformed_count=LONG, rejected_count=LONG
)


def start_raw_ingest(store: Store) -> StreamingQuery:
    """Append accepted messages to the raw table and dead-letter those without a trade ID.

    Each message is decoded once for both outputs, with no shuffle.
    """
    decoded_messages = decode_messages(store.messages()).select(
        *RAW_TRADE.names, F.when(is_malformed(), F.col("msg_value")).alias("msg_value")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            if store.settings.lake_enabled:
                store.raw_trades.append(select_accepted_trades(batch_df), batch)
            dead_letter_count = store.dead_letters.append(dead_letters(batch_df), batch)
        if dead_letter_count:
            log.warning(
                "batch %d: %d messages routed to the dead letters",
                batch.number,
                dead_letter_count,
            )

    return start_batches(
        decoded_messages,
        "raw_trades",
        store.settings,
        write_batch,
        is_written=is_accepted(),
    )


def get_quality_table(store: Store) -> KeyedTable:
    """Return the table of valid, malformed and rejected message counts per arrival minute."""
    schema = struct_of(struct_of(window_start=TIMESTAMP), _QUALITY_COUNTS_SCHEMA)
    return KeyedTable(
        store.spark, store.settings.path("message_quality"), schema, ["window_start"]
    )


def start_quality_monitor(store: Store) -> StreamingQuery:
    """Incrementally update the table returned by `get_quality_table`.

    Each micro-batch's counts are added exactly once. The table is the only state, so no watermark
    is needed and late messages are always counted.
    """
    table = get_quality_table(store)
    quality_flags = decode_messages(store.messages()).select(
        floor_time("kafka_timestamp", MINUTE).alias("window_start"),
        F.lit(1).alias("messages"),
        is_accepted().cast("int").alias("valid_count"),
        is_malformed().cast("int").alias("malformed_count"),
        (~is_accepted() & ~is_malformed()).cast("int").alias("rejected_count"),
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in _QUALITY_COUNTS_SCHEMA.names)
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(sum_counts(batch_df)) as counts:
            table.merge(
                counts,
                lambda stored, updates: sum_counts(stored.unionByName(updates)),
                batch,
            )

    return start_batches(quality_flags, "message_quality", store.settings, write_batch)


def start_trade_loader(store: Store) -> StreamingQuery:
    """Append trades from the topic that are not yet in the deduplicated trades table."""
    trades = select_accepted_trades(decode_messages(store.messages()))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_new_trades(store.trades, batch_df, batch)

    return start_batches(trades, "trades", store.settings, write_batch)
