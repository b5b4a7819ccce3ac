"""Latency reports for each stage: venue to ingest, publish to acknowledgement, table to client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.json import expand_struct, whole_object
from wickline.functions.numbers import all_of, rate_per_second
from wickline.functions.times import HOUR, floor_time, micros_between, parse_timestamp
from wickline.operators.changes import ANOMALIES, CANDLES
from wickline.operators.percentiles import (
    PERCENTILES,
    exact_percentiles,
    approx_percentiles,
)
from wickline.operators.trades import decode_messages
from wickline.schemas import KAFKA_POSITION, STRING, struct_of

_STAT_COLUMNS = [*(f"p{percent}" for percent in PERCENTILES), "max"]
_MILLIS_ALIASES = {name: f"{name}_ms" for name in _STAT_COLUMNS}


def ingest_latency(raw_trades: DataFrame) -> DataFrame:
    """Compute exact trade-to-ingest latency percentiles per exchange, deduplicating replays."""
    latency = F.try_subtract("ingest_ts", "trade_ts").alias("latency")
    messages = (
        raw_trades.select(*KAFKA_POSITION.names, "exchange", latency)
        .dropna()
        .distinct()
    )
    percentiles = exact_percentiles(
        messages, ["exchange"], "latency", negative_count=F.col("latency") < 0
    )
    return percentiles.select(
        "exchange", "samples", "negative_count", *_STAT_COLUMNS
    ).withColumnsRenamed(_MILLIS_ALIASES)


def topic_latency(messages: DataFrame) -> DataFrame:
    """Compute approximate trade-to-topic latency percentiles per exchange and arrival hour."""
    has_required_fields = all_of(map(F.isnotnull, ("trade_id", "exchange", "trade_ts")))
    latencies = (
        decode_messages(messages)
        .filter(has_required_fields)
        .select(
            "exchange",
            floor_time("kafka_timestamp", HOUR).alias("hour_start"),
            F.try_subtract(F.unix_millis("kafka_timestamp"), "trade_ts").alias(
                "latency"
            ),
        )
    )
    percentiles = approx_percentiles(latencies, ["exchange", "hour_start"], "latency")
    return percentiles.withColumnsRenamed(_MILLIS_ALIASES)


def delivery_latency(frames: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from table write to frame receipt, per kind.

    Always returns a row for both kinds. Frames without a parseable write timestamp are counted
    in ``frames`` but excluded from the latency samples.
    """
    kinds = [CANDLES.name, ANOMALIES.name]
    timestamps = whole_object(
        F.col("payload"), struct_of(updated_at=STRING, detected_at=STRING)
    )
    written_at = parse_timestamp(
        F.coalesce(F.nullif("updated_at", F.lit("")), "detected_at")
    )
    latencies = (
        frames.filter(F.col("kind").isin(kinds))
        .select("kind", "received_at", expand_struct(timestamps))
        .select("kind", micros_between(written_at, "received_at").alias("latency"))
    )
    percentiles = exact_percentiles(latencies, ["kind"], "latency", frames=F.lit(True))
    all_kinds = frames.sparkSession.range(1).select(
        F.explode(F.lit(kinds)).alias("kind")
    )
    return all_kinds.join(percentiles, "kind", "left").select(
        "kind",
        F.zeroifnull("frames").alias("frames"),
        F.zeroifnull("samples").alias("samples"),
        *_micros_as_millis(),
    )


def publish_report(publish_log: DataFrame) -> DataFrame:
    """Report throughput per publishing run, plus exact ack latency percentiles for latency runs."""
    run_keys = ["run_id", "run_mode"]
    elapsed_micros = micros_between(
        F.min("sent_at"), F.max(F.greatest("sent_at", "acked_at"))
    )
    throughput = publish_log.groupBy(*run_keys).agg(
        F.count("*").alias("messages"),
        (elapsed_micros / 1e6).alias("elapsed_seconds"),
        rate_per_second(F.count("*"), elapsed_micros, 1).alias("messages_per_sec"),
    )
    ack_latencies = publish_log.filter(F.col("run_mode") == "latency").select(
        *run_keys, micros_between("sent_at", "acked_at").alias("wait")
    )
    percentiles = exact_percentiles(ack_latencies, run_keys, "wait")
    return throughput.join(
        percentiles.select(*run_keys, *_micros_as_millis()), run_keys, "left"
    )


def _micros_as_millis() -> list[Column]:
    return [
        (F.col(name) / 1000).alias(alias) for name, alias in _MILLIS_ALIASES.items()
    ]
