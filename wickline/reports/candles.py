"""Candle data quality reports: integrity, reconciliation, outages and revision history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import all_of, is_finite
from wickline.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from wickline.operators.candles import PRICE_COLUMNS, VOLUME_COLUMNS, build_candles
from wickline.operators.changes import CANDLES
from wickline.operators.scans import running_max, add_running_aggregates

# Relative tolerance for floating-point error in sums of doubles.
TOLERANCE = 1e-9


def find_integrity_violations(candles: DataFrame) -> DataFrame:
    """Validate one-minute candles and return one row per candle and violated constraint.

    A ``not_finite`` candle reports only that violation, since other checks can't be evaluated.
    """
    low = F.col("low")
    high = F.col("high")
    volume = F.col("volume")
    volume_diff = F.abs(F.col("buy_volume") + F.col("sell_volume") - volume)
    constraints = {
        "bad_window": (F.col("window_start") == floor_time("window_start", MINUTE))
        & (micros_between("window_start", "window_end") == to_micros(MINUTE)),
        "bad_range": (low > 0)
        & F.col("open").between(low, high)
        & F.col("close").between(low, high),
        "bad_vwap": F.col("vwap").between(
            low * (1 - TOLERANCE), high * (1 + TOLERANCE)
        ),
        "bad_amount": (F.least(*VOLUME_COLUMNS) >= 0) & (F.col("trade_count") >= 1),
        "side_mismatch": volume_diff <= TOLERANCE * F.abs(volume),
        "symbol_case": F.col("symbol") == F.upper("symbol"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(~check, name) for name, check in constraints.items()))
    )
    all_finite = all_of(map(is_finite, PRICE_COLUMNS + VOLUME_COLUMNS))
    violations = F.when(all_finite, failed_checks).otherwise(F.lit(["not_finite"]))
    invalid_candles = candles.filter(~(all_finite & all_of(constraints.values())))
    return invalid_candles.select(*CANDLES.keys, F.explode(violations).alias("problem"))


def reconcile(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the candles that a backfill from ``trades`` would update or insert.

    Only the stored time range is compared, since later trades may not have been processed yet.
    ``differing`` lists the mismatched columns and is null for a missing candle.
    """
    metric_columns = [*PRICE_COLUMNS, *VOLUME_COLUMNS, "trade_count"]
    min_start, max_start = (
        candles.agg(agg_fn("window_start")).scalar() for agg_fn in (F.min, F.max)
    )
    trades_in_range = trades.filter(
        floor_time("event_time", MINUTE).between(min_start, max_start)
    )
    stored = candles.select(*CANDLES.keys, F.struct(*metric_columns).alias("stored"))

    def label_mismatch(name: str) -> Column:
        within_tolerance = F.abs(
            F.col("stored")[name] - F.col(name)
        ) <= TOLERANCE * F.col(name)
        return F.when(~within_tolerance, name)

    is_missing = F.isnull("stored")
    joined = build_candles(trades_in_range).join(stored, list(CANDLES.keys), "left")
    return joined.select(
        *CANDLES.keys,
        F.when(is_missing, "missing").otherwise("differs").alias("status"),
        F.when(
            ~is_missing, F.concat_ws(",", *map(label_mismatch, metric_columns))
        ).alias("differing"),
        F.col("stored.trade_count").alias("stored_trades"),
        F.col("trade_count").alias("rebuilt_trades"),
    ).filter(~F.col("differing").eqNullSafe(""))


def find_candle_outages(
    candles: DataFrame, max_gap: timedelta = 2 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``max_gap`` in which no symbol has a candle.

    Gaps in a single symbol are normal, but a gap across all symbols means the candle job was down
    and a backfill is needed. Only the distinct minutes are shuffled.
    """
    minutes = candles.select(
        floor_time("window_start", MINUTE).alias("resumed_at")
    ).distinct()
    with_previous_end = add_running_aggregates(
        minutes,
        keys=[],
        order=["resumed_at"],
        slice_by=floor_time("resumed_at", DAY),
        stopped_at=running_max(shift_time("resumed_at", MINUTE)).before(),
    )
    gap_micros = micros_between("stopped_at", "resumed_at")
    return with_previous_end.filter(gap_micros > to_micros(max_gap)).select(
        "stopped_at",
        "resumed_at",
        (gap_micros / to_micros(MINUTE)).cast("long").alias("missing_minutes"),
    )


def summarize_revisions(staged_candles: DataFrame) -> DataFrame:
    """Summarize each staged candle's updates and the delay from window end to its final write.

    Replayed rows are deduplicated before the shuffle, leaving at most one row per candle and batch.
    """
    revision_window = Window.partitionBy(*CANDLES.keys).orderBy("batch_id")
    write_delay = micros_between("window_end", "batch_time").alias("overdue")
    writes = staged_candles.select(
        *CANDLES.keys, "batch_id", "close", write_delay
    ).distinct()
    return (
        writes.withColumn(
            "changed", F.col("close") != F.lag("close").over(revision_window)
        )
        .groupBy(*CANDLES.keys)
        .agg(
            F.count("*").alias("writes"),
            F.count_if(F.col("overdue") > 0).alias("writes_after_end"),
            F.count_if("changed").alias("close_changes"),
            F.min_by("close", "batch_id").alias("first_close"),
            F.max_by("close", "batch_id").alias("final_close"),
            (F.max_by("overdue", "batch_id") / 1e6).alias("settle_seconds"),
        )
    )
