"""The deduplicated trade stream used as input by every stateful job."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import (
    MILLISECOND,
    floor_time,
    to_interval_string,
    shift_time,
)
from wickline.operators.trades import select_accepted_trades, decode_messages
from wickline.schemas import UNIQUE_TRADE
from wickline.streaming.runner import start_append_query
from wickline.streaming.store import Store

UNIQUE_TRADES = "unique_trades"


def apply_watermark(trades: DataFrame, lateness: timedelta) -> DataFrame:
    """Set the watermark on ``event_time``.

    Spark's initial watermark is the Unix epoch, so a trade with timestamp 0 would always be late.
    Such a trade is shifted forward by one microsecond; `trade_time` reverses the shift.
    """
    event_micros = F.unix_micros("event_time")
    adjusted_time = F.timestamp_micros(
        F.when(event_micros == 0, 1).otherwise(event_micros)
    )
    return trades.withColumn("event_time", adjusted_time).withWatermark(
        "event_time", to_interval_string(lateness)
    )


def trade_time() -> Column:
    """Return a watermarked trade's original event time, for output."""
    return floor_time("event_time", MILLISECOND)


def deduplicate_trades(
    trades: DataFrame, lateness: timedelta, expire_state: bool = True
) -> DataFrame:
    """Deduplicate a stream by ``trade_id`` and drop trades behind the ``lateness`` watermark.

    Duplicates share the original's event time, so any that arrive after its state expires are late.
    """
    watermarked_df = apply_watermark(trades, lateness)
    if expire_state:
        return watermarked_df.dropDuplicatesWithinWatermark(["trade_id"])
    return watermarked_df.dropDuplicates(["trade_id"])


def unique_trades(store: Store, columns: Sequence[Column | str] = ("*",)) -> DataFrame:
    """Stream the topic's accepted trades with a non-null event time, deduplicated by ID.

    ``columns`` are selected before the shuffle, and must include ``trade_id`` and ``event_time``.
    """
    settings = store.settings
    decoded_df = decode_messages(store.messages()).filter(F.isnotnull("event_time"))
    if settings.earliness is not None:
        max_event_time = shift_time("kafka_timestamp", settings.earliness)
        decoded_df = decoded_df.filter(F.col("event_time") <= max_event_time)
    trades = prefilter_duplicates(
        select_accepted_trades(decoded_df).select(*UNIQUE_TRADE.names)
    )
    return deduplicate_trades(
        trades.select(*columns), settings.lateness, settings.forget_ids
    )


def start_unique_trades(store: Store) -> StreamingQuery:
    """Append `stream_unique_trades` output to a table that other jobs and teams can stream from."""
    trades = unique_trades(store).withColumn("event_time", trade_time())
    return start_append_query(trades, UNIQUE_TRADES, store.settings)


def prefilter_duplicates(trades: DataFrame) -> DataFrame:
    """Keep each ID's first row and latest row by event time per Arrow batch, preserving order.

    Streaming deduplication has no map-side step, so a producer repeating one ID would otherwise
    skew the shuffle by sending every duplicate to a single task. The first row takes precedence,
    as it does across micro-batches; the latest is a fallback if the first is dropped as late.
    """

    # Nested so that it is serialized with the task and executors don't need the package installed.
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["trade_id"].dictionary_encode().indices.to_numpy()
            sort_indices = pc.array_sort_indices(
                batch["event_time"], order="descending"
            ).to_numpy()
            keep_mask = np.zeros(len(ids), bool)
            keep_mask[np.unique(ids, return_index=True)[1]] = True
            keep_mask[
                sort_indices[np.unique(ids[sort_indices], return_index=True)[1]]
            ] = True
            yield batch.filter(keep_mask)

    return trades.mapInArrow(filter_batches, trades.schema)
