"""Stateful streaming jobs on live trades: candles, anomalies, bursts and per-trade alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import SECOND, floor_time, to_interval_string, shift_time
from wickline.operators.anomalies import (
    AnomalyDetector,
    build_anomaly_changes,
    build_anomalies,
)
from wickline.operators.candles import build_candles
from wickline.operators.changes import ANOMALIES, CANDLES, ResultKind, is_withdrawn
from wickline.operators.moments import Moments
from wickline.operators.trades import notional
from wickline.schemas import UNIQUE_TRADE
from wickline.streaming.runner import start_append_query, start_batches
from wickline.streaming.store import Store
from wickline.streaming.trades import (
    UNIQUE_TRADES,
    apply_watermark,
    trade_time,
    unique_trades,
)

CLOSED_CANDLES = "closed_candles"
CLOSED_ANOMALIES = "closed_anomalies"
BURSTS = "bursts"
TRADE_ALERTS = "trade_alerts"

# Salt buckets that spread one symbol and minute's trades across tasks in the baseline join.
ALERT_SHARDS = 16


def start_candles(store: Store) -> StreamingQuery:
    """Upsert the candles changed by each micro-batch, including open ones."""
    candles = build_candles(unique_trades(store), store.settings.candles)
    return _start_upsert_query(store, candles, "candles", CANDLES)


def start_anomalies(store: Store) -> StreamingQuery:
    """Upsert the anomalous windows changed by each micro-batch.

    Windows that are no longer anomalous are retracted, so the tables converge to the result of
    scoring each window once it is complete.
    """
    trades = unique_trades(
        store, ["trade_id", "symbol", "event_time", notional().alias("notional")]
    )
    changes = build_anomaly_changes(trades, store.settings.detector, size="notional")
    return _start_upsert_query(store, changes, "anomalies", ANOMALIES)


def start_closed_candles(store: Store) -> StreamingQuery:
    """Append each candle once, after the watermark passes the end of its window."""
    candles = build_candles(unique_trades(store), store.settings.candles)
    return start_append_query(candles, CLOSED_CANDLES, store.settings)


def start_closed_anomalies(store: Store) -> StreamingQuery:
    """Append each anomalous window once, when late trades can no longer change its score."""
    anomalies = build_anomalies(unique_trades(store), store.settings.detector)
    return start_append_query(anomalies, CLOSED_ANOMALIES, store.settings)


def start_bursts(store: Store, pause: timedelta = 30 * SECOND) -> StreamingQuery:
    """Sessionize trades by symbol with a gap duration of ``pause`` and append closed sessions.

    Sessions are merged within each partition before the shuffle, so a hot symbol shuffles at most
    one row per task and ``pause`` interval.
    """
    bursts = (
        unique_trades(store)
        .groupBy("symbol", F.session_window("event_time", to_interval_string(pause)))
        .agg(
            F.min(trade_time()).alias("first_time"),
            F.max(trade_time()).alias("last_time"),
            F.count("*").alias("trade_count"),
            F.sum("quantity").alias("volume"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
    )
    return start_append_query(bursts.drop("session_window"), BURSTS, store.settings)


def start_trade_alerts(store: Store) -> StreamingQuery:
    """Run `detect_large_trades` on the output of `start_unique_trades` and append the alerts.

    Trades feed both sides of the join, as baselines and as candidates. Reading them from that table
    means the topic is decoded and deduplicated once, and both sides see the same copy of a trade.
    """
    settings = store.settings
    trades = store.spark.readStream.schema(UNIQUE_TRADE).parquet(
        settings.path(UNIQUE_TRADES)
    )
    alerts = detect_large_trades(
        apply_watermark(trades, settings.lateness), settings.detector
    )
    return start_append_query(alerts, TRADE_ALERTS, settings)


def detect_large_trades(
    trades: DataFrame, detector: AnomalyDetector = AnomalyDetector()
) -> DataFrame:
    """Return trades in a watermarked stream whose notional z-score reaches the threshold.

    The baseline is the last window that ended before the trade, so an outlier cannot inflate its
    own baseline. Whichever arrives first, the trade or its finalized baseline, is buffered in join
    state until the watermark evicts it.
    """
    windows = detector.windows
    notional_stats = Moments.unpack("sizes")
    baselines = (
        trades.groupBy("symbol", windows.holding("event_time"))
        .agg(Moments.of(notional()).pack().alias("sizes"))
        .filter(
            (notional_stats.size >= detector.min_trades)
            & notional_stats.stddev.isNotNull()
        )
        .select(
            F.col("symbol").alias("baseline_symbol"),
            F.unix_micros("window.start").alias("baseline_start"),
            F.window_time("window").alias("baseline_last"),
            "sizes",
            F.explode(F.sequence(F.lit(0), F.lit(ALERT_SHARDS - 1))).alias(
                "baseline_shard"
            ),
        )
    )
    baseline_start = floor_time(
        shift_time("event_time", -windows.length), windows.slide
    )
    candidates = trades.select(
        "trade_id",
        "symbol",
        "event_time",
        notional().alias("notional"),
        F.unix_micros(baseline_start).alias("start"),
        F.pmod(F.xxhash64("trade_id"), F.lit(ALERT_SHARDS)).cast("int").alias("shard"),
    )
    key_conditions = [
        F.col(key) == F.col(f"baseline_{key}") for key in ("symbol", "start", "shard")
    ]
    # The join keys already imply this range, but Spark needs it explicitly to evict join state.
    time_range_condition = F.expr(
        "event_time > baseline_last"
        f" AND event_time <= baseline_last + INTERVAL {to_interval_string(windows.slide)}"
    )
    zscore = notional_stats.zscore(F.col("notional"))
    return (
        candidates.join(baselines, [*key_conditions, time_range_condition])
        .filter(zscore >= detector.threshold)
        .select(
            "trade_id",
            "symbol",
            trade_time().alias("event_time"),
            "notional",
            notional_stats.size.alias("baseline_count"),
            notional_stats.mean.alias("mean"),
            notional_stats.stddev.alias("stddev"),
            zscore.alias("zscore"),
        )
    )


def _start_upsert_query(
    store: Store, rows: DataFrame, job: str, kind: ResultKind
) -> StreamingQuery:
    # In a stream, current_timestamp() is the checkpointed batch start time, so replays reuse it.
    timestamped_df = rows.withColumn("batch_time", F.current_timestamp())
    write_batch = store.sink(kind).write_batch
    return start_batches(
        timestamped_df, job, store.settings, write_batch, "update", ~is_withdrawn(rows)
    )
