"""Reports on the trade topic: partition skew, offset gaps and late-arriving data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import MILLISECOND, MINUTE, SECOND, floor_time
from wickline.operators.joins import lookup_join
from wickline.operators.scans import previous_row, running_max, add_running_aggregates
from wickline.operators.trades import decode_messages, is_accepted
from wickline.schemas import KAFKA_POSITION
from wickline.storage import checkpoint_to_shared_dir

# Offsets are unique within a partition, so these cap the rows per block and per sort task.
OFFSETS_PER_BLOCK_BITS = 8
OFFSETS_PER_SLICE_BITS = 16


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between delivered messages, with the adjacent arrival times.

    The jobs skip expired offsets without failing, so this report surfaces that data loss.
    """
    with_previous = add_running_aggregates(
        _contiguous_offset_ranges(messages),
        keys=["kafka_partition"],
        order=["first"],
        slice_by=F.shiftright("first", OFFSETS_PER_SLICE_BITS),
        below=previous_row("first", "last", "last_time"),
    )
    first_missing = F.col("below.last") + 1
    return with_previous.filter(F.col("first") > first_missing).select(
        "kafka_partition",
        first_missing.alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - first_missing).alias("missing_count"),
        F.col("below.last_time").alias("before_time"),
        F.col("first_time").alias("after_time"),
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Report each partition's load, its ratio to the mean load and its most frequent key."""
    per_key = messages.groupBy("kafka_partition", "msg_key").agg(
        F.count("*").alias("count"), F.sum(F.octet_length("msg_value")).alias("bytes")
    )
    key, count = F.col("msg_key"), F.col("count")
    partition_stats = checkpoint_to_shared_dir(
        per_key.groupBy("kafka_partition").agg(
            F.sum(count).alias("messages"),
            F.zeroifnull(F.sum("bytes")).alias("value_bytes"),
            F.count(key).alias("key_count"),
            F.sum(F.when(key.isNull(), count).otherwise(0)).alias("keyless"),
            F.min_by(key, F.when(key.isNotNull(), F.struct(-count, key))).alias(
                "top_key"
            ),
            F.max(F.when(key.isNotNull(), count).otherwise(0)).alias(
                "top_key_messages"
            ),
        )
    )
    return partition_stats.withColumn(
        "load_ratio",
        F.col("messages") / partition_stats.agg(F.avg("messages")).scalar(),
    )


def find_hot_keys(
    messages: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find keys with at least ``share`` of all keyed messages, using a frequent-items sketch.

    Counts are accurate to within ``error`` times the total. There are no false negatives, and
    false positives are at most ``2 * error`` below ``share``.
    """
    # The sketch's worst-case relative error is 3.5 / max_items_tracked.
    max_items_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (share - 2 * error))
    sketch = messages.filter(F.isnotnull("msg_key")).agg(
        F.expr(f"approx_top_k(msg_key, {top_k}, {max_items_tracked})").alias("top"),
        F.count("*").alias("total_messages"),
    )
    candidates = sketch.select(
        F.inline("top").alias("msg_key", "approx_messages"), "total_messages"
    )
    return candidates.filter(
        F.col("approx_messages") >= F.col("total_messages") * (share - error)
    )


def late_trades(
    messages: DataFrame, allowed_lateness: timedelta = 15 * SECOND
) -> DataFrame:
    """Return trades at least ``allowed_lateness`` behind the max event time of earlier arrivals.

    The stateful jobs may drop these trades, depending on micro-batch boundaries.
    """
    columns = ["trade_id", "symbol", "trade_ts"]
    late_arrivals = _filter_late_trades(
        _decode_timed_trades(messages, columns), allowed_lateness
    )
    return late_arrivals.select(*KAFKA_POSITION.names, *columns, "behind_ms")


def lateness_loss_curve(
    messages: DataFrame, allowance_seconds: Sequence[int] = (1, 5, 15, 60, 300, 1800)
) -> DataFrame:
    """Count the worst-case dropped messages and affected candles for each allowed lateness."""
    trades = _decode_timed_trades(messages, ["symbol", "trade_ts"])
    minute = floor_time(F.timestamp_millis("trade_ts"), MINUTE)
    late_columns = {seconds: f"late_by_{seconds}" for seconds in allowance_seconds}
    per_candle = (
        _filter_late_trades(trades, min(allowance_seconds) * SECOND)
        .groupBy("symbol", minute)
        .agg(
            *(
                F.count_if(F.col("behind_ms") >= s * 1000).alias(name)
                for s, name in late_columns.items()
            )
        )
    )
    points = [
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            F.zeroifnull(F.sum(name)).alias("late_messages"),
            F.count_if(F.col(name) > 0).alias("candles_hit"),
        )
        for seconds, name in late_columns.items()
    ]
    curve = per_candle.agg(F.array(*points).alias("points")).select(F.inline("points"))
    total = trades.agg(F.count("*")).scalar().alias("messages")
    return curve.select("allowance_seconds", total, "late_messages", "candles_hit")


def summarize_ingest(raw_trades: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Summarize raw trade counts, dead-letter counts and the offset range per partition."""
    ingested = raw_trades.select(
        *KAFKA_POSITION.names, F.lit(True).alias("is_trade")
    ).union(dead_letters.select(*KAFKA_POSITION.names, F.lit(False)))
    return ingested.groupBy("kafka_partition").agg(
        F.count_if("is_trade").alias("raw_rows"),
        F.count_if(~F.col("is_trade")).alias("dead_letters"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def _contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return one offset range per gap-free block, and one per message for blocks with gaps."""
    offset_col = "kafka_offset"
    time_col = "kafka_timestamp"
    block_keys = ["kafka_partition", "block"]
    with_block = messages.select(
        *KAFKA_POSITION.names,
        time_col,
        F.shiftright(offset_col, OFFSETS_PER_BLOCK_BITS).alias("block"),
    )
    blocks = checkpoint_to_shared_dir(
        with_block.groupBy(*block_keys).agg(
            F.min(offset_col).alias("first"),
            F.max(offset_col).alias("last"),
            F.min_by(time_col, offset_col).alias("first_time"),
            F.max_by(time_col, offset_col).alias("last_time"),
            (F.max(offset_col) - F.min(offset_col) >= F.count("*")).alias("has_hole"),
        )
    )
    gap_blocks = blocks.filter("has_hole").select(*block_keys)
    range_columns = {
        "first": offset_col,
        "last": offset_col,
        "first_time": time_col,
        "last_time": time_col,
    }
    message_ranges = lookup_join(
        with_block, gap_blocks, block_keys, gap_blocks.count(), "left_semi"
    ).select(
        "kafka_partition",
        *(F.col(source).alias(name) for name, source in range_columns.items()),
    )
    return message_ranges.union(
        blocks.filter("NOT has_hole").select(*message_ranges.columns)
    )


def _decode_timed_trades(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode accepted trades that have an event time.

    The result is checkpointed because it is read more than once and decoding is expensive.
    """
    trades = decode_messages(messages).filter(is_accepted() & F.isnotnull("event_time"))
    return checkpoint_to_shared_dir(
        trades.select(*KAFKA_POSITION.names, "kafka_timestamp", *columns)
    )


def _filter_late_trades(trades: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Return trades at least ``allowed_lateness`` behind the event-time high-water mark.

    The high-water mark is the maximum trade time of strictly earlier arrivals across all symbols
    and partitions. It is computed per arrival timestamp rather than per message, and only
    timestamps with a late message are joined back.
    """
    threshold_ms = allowed_lateness // MILLISECOND
    per_timestamp = trades.groupBy("kafka_timestamp").agg(
        F.max("trade_ts").alias("newest"), F.min("trade_ts").alias("oldest")
    )
    high_water_marks = add_running_aggregates(
        per_timestamp,
        keys=[],
        order=["kafka_timestamp"],
        slice_by=floor_time("kafka_timestamp", MINUTE),
        frontier=running_max("newest").before(),
    )
    late_timestamps = checkpoint_to_shared_dir(
        high_water_marks.filter(
            F.col("frontier") - F.col("oldest") >= threshold_ms
        ).drop("newest", "oldest")
    )
    return (
        lookup_join(
            trades, late_timestamps, ["kafka_timestamp"], late_timestamps.count()
        )
        .withColumn("behind_ms", F.col("frontier") - F.col("trade_ts"))
        .filter(F.col("behind_ms") >= threshold_ms)
    )
