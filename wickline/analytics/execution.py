"""Execution cost analysis: cross-venue price gaps, slippage and price impact of order imbalance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import percent_change
from wickline.functions.times import DAY, MINUTE, floor_time, shift_time
from wickline.operators.candles import is_valid_candle
from wickline.operators.joins import asof_join
from wickline.operators.trades import notional
from wickline.storage import checkpoint_to_shared_dir


def compute_venue_price_gaps(trades: DataFrame) -> DataFrame:
    """Return the lowest and highest close and their gap per symbol and minute with 2+ venues."""
    closes = (
        trades.filter(F.isnotnull("exchange"))
        .groupBy(
            floor_time("event_time", MINUTE).alias("window_start"), "symbol", "exchange"
        )
        .agg(F.max_by("price", F.struct("event_time", "trade_id")).alias("close"))
    )
    close = F.col("close")
    low = F.min("close")
    high = F.max("close")
    price_gaps = closes.groupBy("symbol", "window_start").agg(
        F.count("*").alias("venue_count"),
        F.min_by("exchange", F.struct(close, "exchange")).alias("low_venue"),
        F.min_by("exchange", F.struct(-close, "exchange")).alias("high_venue"),
        low.alias("low_close"),
        high.alias("high_close"),
        ((high - low) / low * 10_000).alias("gap_bps"),
    )
    return price_gaps.filter(F.col("venue_count") > 1)


def compute_slippage(trades: DataFrame, lookback: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute taker slippage per symbol, exchange and side against the last completed minute's VWAP.

    The benchmark minute must be within ``lookback``. Trades in the same minute share a benchmark,
    so they are pre-aggregated before the as-of join.
    """
    group_keys = ["symbol", "exchange", "side"]
    minute_totals = checkpoint_to_shared_dir(
        trades.groupBy(
            floor_time("event_time", MINUTE).alias("minute"), *group_keys
        ).agg(
            F.count("*").alias("trades"),
            F.sum("quantity").alias("quantity"),
            F.sum(notional()).alias("value"),
        )
    )
    vwaps = (
        minute_totals.groupBy("symbol", "minute")
        .agg(F.try_divide(F.sum("value"), F.sum("quantity")).alias("benchmark"))
        .filter(F.isnotnull("benchmark"))
    )
    with_benchmark = asof_join(
        minute_totals.filter(
            F.isnotnull("exchange") & F.col("side").isin("BUY", "SELL")
        ),
        vwaps,
        keys=["symbol"],
        at=shift_time("minute", -MINUTE),
        quoted_at="minute",
        tolerance=lookback - MINUTE,
        slice_span=DAY,
    )
    traded_value = F.sum("value")
    benchmark_value = F.sum(F.col("benchmark") * F.col("quantity"))
    return (
        with_benchmark.filter(F.isnotnull("benchmark"))
        .groupBy(*group_keys)
        .agg(
            F.sum("trades").alias("trade_count"),
            traded_value.alias("traded_value"),
            benchmark_value.alias("benchmark_value"),
            F.try_divide(traded_value, benchmark_value).alias("price_ratio"),
        )
    )


def estimate_price_impact(candles: DataFrame, min_candles: int = 20) -> DataFrame:
    """Fit a per-symbol least-squares regression of candle percent change on order imbalance.

    Order imbalance is (buy volume - sell volume) / volume. All regressions are computed in one
    aggregation, so a symbol's candles are never collected into a single task.
    """
    points = candles.filter(is_valid_candle() & (F.col("volume") > 0)).select(
        "symbol",
        ((F.col("buy_volume") - F.col("sell_volume")) / F.col("volume")).alias("x"),
        percent_change("open", "close").alias("y"),
    )
    slope = F.regr_slope("y", "x")
    r_squared = F.try_divide(slope * F.regr_sxy("y", "x"), F.regr_syy("y", "x"))
    regressions = points.groupBy("symbol").agg(
        F.count("*").alias("candle_count"),
        slope.alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.when(F.min("y") < F.max("y"), r_squared).alias("r_squared"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    return regressions.filter(
        F.col("varies") & (F.col("candle_count") >= min_candles)
    ).drop("varies")
