"""Batch jobs that load, repair and rebuild tables. Each is safe to rerun."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import schemas
from wickline.functions.numbers import all_of
from wickline.functions.times import from_millis
from wickline.operators.anomalies import AnomalyDetector, build_anomaly_changes
from wickline.operators.candles import MINUTE_WINDOWS, build_candles
from wickline.operators.changes import (
    CANDLES,
    FIRST_WRITE_COLUMN,
    LAST_WRITE_COLUMN,
    upsert_rows,
)
from wickline.operators.ordering import first_per_key
from wickline.operators.trades import (
    classify_messages,
    decode_messages,
    has_valid_amounts,
    recover_quoted_amounts,
    build_trade_history,
)
from wickline.operators.windows import TimeWindows
from wickline.sinks.ids import TradeIdTable
from wickline.sinks.tables import AppendTable, Batch, KeyedTable, TimePartitioning
from wickline.sources.topics import Topic
from wickline.storage import cached, checkpoint_to_shared_dir

BACKFILLED_CANDLE = schemas.struct_of(schemas.CANDLE, origin=schemas.STRING)
TRADE_DAY_PARTITIONING = TimePartitioning("event_time", "trade_day")

# Half-open interval: start inclusive, end exclusive.
TimeRange = tuple[datetime, datetime]


def append_new_trades(
    table: TradeIdTable, records: DataFrame, batch: Batch | None = None
) -> int:
    """Append valid trades whose ids are not yet in the table and return the number appended.

    This enforces the table's constraints: no nulls and unique trade ids. Among duplicates, the
    row with the lowest partition and offset is kept. A stored trade is never overwritten.
    """
    columns = schemas.STORED_TRADE.names
    position_columns = schemas.KAFKA_POSITION.names
    timestamps = {name: from_millis(F.col(name)) for name in ("trade_ts", "ingest_ts")}
    is_valid = all_of(map(F.isnotnull, columns)) & has_valid_amounts()
    valid_trades = (
        records.withColumns(timestamps)
        .filter(is_valid)
        .select(*columns, *position_columns)
    )
    deduplicated = first_per_key(valid_trades, ["trade_id"], position_columns).select(
        *columns
    )
    if table.head().commit < 0:
        return table.append(deduplicated, batch)
    with cached(deduplicated):
        return table.append(table.unseen(deduplicated), batch)


def compact_raw_trades(raw_trades: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with deduplicated raw trade messages, partitioned by day.

    Returns the row counts per day and symbol before and after compaction.
    """
    table = open_compacted_table(raw_trades.sparkSession, path)
    table.replace(_deduplicate_messages(raw_trades))

    def tag_rows(df: DataFrame, written: bool) -> DataFrame:
        day = TRADE_DAY_PARTITIONING.label().alias(TRADE_DAY_PARTITIONING.name)
        return df.select(day, "symbol", F.lit(written).alias("written"))

    combined = tag_rows(raw_trades, False).union(tag_rows(table.read(), True))
    return combined.groupBy(TRADE_DAY_PARTITIONING.name, "symbol").agg(
        F.count_if(~F.col("written")).alias("rows_before"),
        F.count_if("written").alias("rows_after"),
    )


def open_compacted_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        schemas.RAW_TRADE,
        schemas.KAFKA_POSITION.names,
        TRADE_DAY_PARTITIONING,
    )


def rebuild_candles(
    raw_trades: DataFrame,
    windows: TimeWindows = MINUTE_WINDOWS,
    span: TimeRange | None = None,
) -> DataFrame:
    """Rebuild candles from raw history, including late trades, as change rows to upsert.

    If ``span`` is given, only candles that start in it are built and only their trades are read.
    """
    trades = build_trade_history(
        raw_trades.filter(_in_time_range("event_time", span, windows.length))
    )
    return _to_change_rows(build_candles(trades, windows), span)


def rebuild_anomalies(
    raw_trades: DataFrame,
    detector: AnomalyDetector = AnomalyDetector(),
    span: TimeRange | None = None,
) -> DataFrame:
    """Rebuild anomalies as in `rebuild_candles`, retracting flags that late trades invalidate."""
    trades = build_trade_history(
        raw_trades.filter(_in_time_range("event_time", span, detector.windows.length))
    )
    return _to_change_rows(build_anomaly_changes(trades, detector), span)


def merge_with_origin(table: KeyedTable, rebuilt: DataFrame) -> None:
    """Upsert rebuilt candles into a `BACKFILLED_CANDLE` table, recording each row's origin.

    The origin is ``replaced`` if the row overwrites a candle that was not itself inserted by a
    backfill, and ``inserted`` otherwise.
    """
    keys = list(CANDLES.keys)

    def upsert_with_origin(existing: DataFrame, changes: DataFrame) -> DataFrame:
        origin = F.when(F.col("origin") != "inserted", "replaced").otherwise("inserted")
        joined = changes.join(existing.select(*keys, "origin"), keys, "left")
        return upsert_rows(existing, joined.withColumn("origin", origin), keys)

    table.merge(rebuilt, upsert_with_origin)


def quarantine_rejected(quarantine: AppendTable, messages: DataFrame) -> DataFrame:
    """Quarantine rejected messages with their raw payloads and return every message's verdict."""
    position_columns = schemas.KAFKA_POSITION.names
    rejected_payload = F.when(~F.col("accepted"), F.col("msg_value")).alias("msg_value")
    classified = checkpoint_to_shared_dir(
        classify_messages(decode_messages(messages)).select(
            *position_columns, "verdict", "accepted", rejected_payload
        )
    )
    append_new_messages(quarantine, classified.filter(~F.col("accepted")))
    return classified.drop("msg_value")


def append_new_messages(table: AppendTable, messages: DataFrame) -> int:
    """Append the messages whose partition and offset are not yet in the table."""
    return table.append(
        messages.join(table.read(), schemas.KAFKA_POSITION.names, "left_anti")
    )


def republish_recovered(topic: Topic, messages: DataFrame) -> DataFrame:
    """Republish trades that were rejected only for quoted numbers, with the types corrected.

    Returns the trades with their original partition and offset. A rerun publishes them again,
    but jobs that count trades ignore them like any other duplicate.
    """
    recovered = checkpoint_to_shared_dir(
        recover_quoted_amounts(decode_messages(messages))
    )
    topic.publish(recovered, schemas.KAFKA_POSITION.names)
    return recovered


def republish_history(topic: Topic, raw_trades: DataFrame) -> None:
    """Replay the raw table into a topic, for consumers that need data beyond its retention.

    Each valid stored message is published once, in event-time order per symbol.
    """
    trades = _deduplicate_messages(raw_trades.filter(has_valid_amounts()))
    topic.publish(trades, ["trade_ts", *schemas.KAFKA_POSITION.names])


def _deduplicate_messages(raw_trades: DataFrame) -> DataFrame:
    """Keep one row per partition and offset. Duplicates are identical, so any one can be kept."""
    return first_per_key(raw_trades, schemas.KAFKA_POSITION.names, ["trade_id"])


def _in_time_range(
    time_column: str, span: TimeRange | None, end_padding: timedelta = timedelta(0)
) -> Column:
    if span is None:
        return F.lit(True)
    return (F.col(time_column) >= span[0]) & (
        F.col(time_column) < span[1] + end_padding
    )


def _to_change_rows(results: DataFrame, span: TimeRange | None) -> DataFrame:
    """Filter results to ``span`` and set their write timestamps to the current time.

    The output is checkpointed because a merge reads it several times.
    """
    now = F.current_timestamp()
    filtered = results.filter(_in_time_range("window_start", span))
    return checkpoint_to_shared_dir(
        filtered.withColumns({FIRST_WRITE_COLUMN: now, LAST_WRITE_COLUMN: now})
    )
