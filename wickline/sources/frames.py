"""Parse change events and the frames (a kind and a JSON payload) that carry them to clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.json import expand_struct, whole_object
from wickline.functions.times import parse_timestamp
from wickline.operators.changes import ANOMALIES, ResultKind
from wickline.schemas import TIMESTAMP, DOUBLE, STRING, LONG, struct_of

ARRIVAL_COLUMNS = ("received_at", "frame_id")


def events_to_frames(events: DataFrame) -> DataFrame:
    """Convert change feed inserts and updates to frames.

    Within a batch, ``frame_id`` orders the frames by ascending window start.
    """
    return events.filter(F.col("change_type") != "delete").select(
        F.unix_micros("window_start").alias("frame_id"),
        "kind",
        F.col("updated_at").alias("received_at"),
        "payload",
    )


def extract_frame_rows(frames: DataFrame, kind: ResultKind) -> DataFrame:
    """Parse batch or streaming frames of one kind into rows, keeping their `ARRIVAL_COLUMNS`.

    Frames without a symbol or a parseable ``window_start`` are dropped; other fields may be null.
    """
    time_cols = [
        column.name for column in kind.computed if column.dataType == TIMESTAMP
    ]
    schema = struct_of(
        **{c.name: STRING if c.name in time_cols else c.dataType for c in kind.computed}
    )
    return (
        frames.filter(F.col("kind") == kind.name)
        .select(*ARRIVAL_COLUMNS, expand_struct(whole_object(F.col("payload"), schema)))
        .withColumns({name: parse_timestamp(F.col(name)) for name in time_cols})
        .filter(F.isnotnull("symbol") & F.isnotnull("window_start"))
    )


def extract_event_metrics(events: DataFrame) -> DataFrame:
    """Extract the main metrics from candle and anomaly events; null where not applicable."""
    metrics_schema = struct_of(
        close=DOUBLE, volume=DOUBLE, trade_count=LONG, zscore=DOUBLE
    )
    payload = whole_object(
        F.col("payload"), struct_of(metrics_schema, window_end=STRING)
    )
    window_end = parse_timestamp(F.col("window_end")).alias("window_end")
    return events.select("*", expand_struct(payload)).select(
        "kind",
        "symbol",
        "window_start",
        window_end,
        "change_type",
        *metrics_schema.names,
    )


def build_alert_log(anomaly_events: DataFrame) -> DataFrame:
    """Convert anomaly change events into a log of raised, revised and withdrawn alerts.

    Metrics reflect the window after each batch, so a withdrawal shows the score that cleared it.
    """
    change_type = F.col("change_type")
    action = F.when(change_type == "insert", "raised").when(
        change_type == "update", "revised"
    )
    metrics_schema = struct_of(value=DOUBLE, mean=DOUBLE, stddev=DOUBLE, zscore=DOUBLE)
    return anomaly_events.select(
        "batch_id",
        *ANOMALIES.keys,
        action.otherwise("withdrawn").alias("action"),
        expand_struct(whole_object(F.col("payload"), metrics_schema)),
    )
