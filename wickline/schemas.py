"""Explicit schemas for all messages and tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
BOOLEAN = BooleanType()


def struct_of(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Trade wire format. ``side`` is the taker side; both timestamps are epoch milliseconds.
TRADE = struct_of(
    trade_id=STRING,
    exchange=STRING,
    symbol=STRING,
    price=DOUBLE,
    quantity=DOUBLE,
    side=STRING,
    trade_ts=LONG,
    ingest_ts=LONG,
)
_TRADE_WITHOUT_TIMESTAMPS = StructType(TRADE.fields[:-2])
KAFKA_POSITION = struct_of(kafka_partition=LONG, kafka_offset=LONG)

TOPIC_MESSAGE = struct_of(
    KAFKA_POSITION,
    kafka_topic=STRING,
    kafka_timestamp=TIMESTAMP,
    msg_key=STRING,
    msg_value=BINARY,
)
RAW_TRADE = struct_of(TRADE, KAFKA_POSITION, event_time=TIMESTAMP)
UNIQUE_TRADE = struct_of(_TRADE_WITHOUT_TIMESTAMPS, event_time=TIMESTAMP)
STORED_TRADE = struct_of(
    _TRADE_WITHOUT_TIMESTAMPS, trade_ts=TIMESTAMP, ingest_ts=TIMESTAMP
)
DEAD_LETTER = struct_of(KAFKA_POSITION, msg_value=BINARY)
QUARANTINED = struct_of(DEAD_LETTER, verdict=STRING)

_WINDOW = struct_of(symbol=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP)
_STAGING = struct_of(batch_id=LONG, batch_time=TIMESTAMP)

CANDLE = struct_of(
    _WINDOW,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    buy_volume=DOUBLE,
    sell_volume=DOUBLE,
    vwap=DOUBLE,
    trade_count=LONG,
)
_TICK = struct_of(event_time=TIMESTAMP, trade_id=STRING, price=DOUBLE)
PARTIAL_CANDLE = struct_of(
    _WINDOW,
    first=_TICK,
    last=_TICK,
    **dict.fromkeys(
        ("high", "low", "volume", "buy_volume", "sell_volume", "turnover"), DOUBLE
    ),
    trade_count=LONG,
)
STORED_CANDLE = struct_of(CANDLE, updated_at=TIMESTAMP)
STAGED_CANDLE = struct_of(_STAGING, CANDLE)

ANOMALY = struct_of(
    _WINDOW, metric=STRING, value=DOUBLE, mean=DOUBLE, stddev=DOUBLE, zscore=DOUBLE
)
STORED_ANOMALY = struct_of(ANOMALY, detected_at=TIMESTAMP, updated_at=TIMESTAMP)
STAGED_ANOMALY = struct_of(_STAGING, ANOMALY)

BURST = struct_of(
    symbol=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    trade_count=LONG,
    volume=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
)
TRADE_ALERT = struct_of(
    trade_id=STRING,
    symbol=STRING,
    event_time=TIMESTAMP,
    notional=DOUBLE,
    baseline_count=LONG,
    mean=DOUBLE,
    stddev=DOUBLE,
    zscore=DOUBLE,
)

CHANGE_EVENT = struct_of(
    kind=STRING,
    batch_id=LONG,
    symbol=STRING,
    window_start=TIMESTAMP,
    metric=STRING,
    change_type=STRING,
    detected_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    payload=STRING,
)
FEED_FRAME = struct_of(
    frame_id=LONG, kind=STRING, received_at=TIMESTAMP, payload=STRING
)

VENUE_MESSAGE = struct_of(
    message_id=LONG, venue=STRING, raw=STRING, received_at=TIMESTAMP
)
SUBSCRIPTION = struct_of(venue=STRING, symbol=STRING)
FILE_LINE = struct_of(file_name=STRING, line_no=LONG, line=STRING)
LOG_LINE = struct_of(struct_of(table_path=STRING), FILE_LINE)
PUBLISH_LOG_ENTRY = struct_of(
    run_id=LONG,
    seq=LONG,
    run_mode=STRING,
    table_path=STRING,
    sent_at=TIMESTAMP,
    acked_at=TIMESTAMP,
)
