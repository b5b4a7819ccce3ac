"""Anomaly alert analysis: episodes, price moves, triggering trades and detector tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.analytics.indicators import closes
from wickline.functions.numbers import is_finite, percent_change
from wickline.functions.times import DAY, MICROSECOND, MINUTE, floor_time, shift_time
from wickline.operators.anomalies import AnomalyDetector, score_windows
from wickline.operators.joins import asof_join
from wickline.operators.moments import Moments
from wickline.operators.ordering import SLICE_COLUMN, assign_range_slices
from wickline.operators.scans import running_max, add_running_aggregates
from wickline.operators.trades import notional
from wickline.operators.windows import TimeWindows
from wickline.storage import checkpoint_to_shared_dir


def merge_anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Merge overlapping flagged windows into one row per episode, by symbol and metric.

    A window starts a new episode unless an earlier window ends after its start.
    """
    keys = ["symbol", "metric"]
    start = F.col("window_start")
    scan_options = {
        "keys": keys,
        "order": ["window_start"],
        "slice_by": floor_time(start, DAY),
    }
    windows = anomalies.filter(
        is_finite("value") & is_finite("zscore") & (F.col("window_end") > start)
    ).select(*keys, "window_start", "window_end", "value", "zscore")

    with_prior_end = checkpoint_to_shared_dir(
        add_running_aggregates(
            windows, **scan_options, reach=running_max("window_end").before()
        )
    )
    new_episode_start = F.when(F.isnull("reach") | (F.col("reach") <= start), start)
    return (
        add_running_aggregates(
            with_prior_end, **scan_options, episode_start=running_max(new_episode_start)
        )
        .groupBy(*keys, "episode_start")
        .agg(
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("window_count"),
            F.max("zscore").alias("peak_zscore"),
            F.max("value").alias("peak_value"),
        )
    )


def add_price_moves(
    anomalies: DataFrame, candles: DataFrame, tolerance: timedelta = 15 * MINUTE
) -> DataFrame:
    """Add the nearest closes within ``tolerance`` before and after each anomaly, and their change."""
    close_prices = closes(candles)
    join_options = {"keys": ["symbol"], "quoted_at": "window_start", "slice_span": DAY}
    with_close_before = asof_join(
        anomalies.select("symbol", "window_start", "window_end", "metric", "zscore"),
        close_prices.withColumnRenamed("close", "close_before"),
        at=shift_time("window_start", -MICROSECOND),
        tolerance=tolerance - MICROSECOND,
        **join_options,
    )
    with_both_closes = asof_join(
        with_close_before,
        close_prices.withColumnRenamed("close", "close_after"),
        at="window_end",
        tolerance=tolerance,
        direction="forward",
        **join_options,
    )
    move_pct = percent_change("close_before", "close_after")
    return with_both_closes.drop("window_end").withColumn("move_pct", move_pct)


def find_largest_flagged_trades(
    trades: DataFrame, detector: AnomalyDetector = AnomalyDetector()
) -> DataFrame:
    """Return the largest trade of each flagged window, with the number of windows it triggered.

    The largest trade is selected during the window aggregation to avoid a join back to ``trades``.
    Ties are broken by earliest event time.
    """
    ranked_trade = F.struct(
        (-notional()).alias("rank"), "event_time", "trade_id", "exchange", "side"
    )
    return (
        score_windows(trades, detector.windows, culprit=ranked_trade)
        .filter(detector.flags(F.col("trade_count"), F.col("zscore")))
        .select("culprit.*", "symbol", F.col("value").alias("notional"), "zscore")
        .groupBy("trade_id", "exchange", "symbol", "side", "event_time", "notional")
        .agg(
            F.count("*").alias("windows_flagged"), F.max("zscore").alias("peak_zscore")
        )
    )


def sweep_thresholds(
    trades: DataFrame,
    min_trades: Sequence[int] = (10, 20, 50),
    thresholds: Sequence[float] = (2, 3, 4, 5, 6),
    windows: TimeWindows = AnomalyDetector.windows,
) -> DataFrame:
    """Count flagged windows and symbols per (min_trades, threshold) pair, scoring windows once."""
    param_grid = product(min_trades, thresholds)
    detectors = [
        AnomalyDetector(windows, threshold, min_count)
        for min_count, threshold in param_grid
    ]
    trade_count = F.col("trade_count")
    zscore = F.col("zscore")
    symbol_counts = (
        score_windows(trades, windows)
        .filter(zscore.isNotNull() & (trade_count >= min(min_trades)))
        .groupBy("symbol")
        .agg(
            F.array(
                *(F.count_if(trade_count >= d.min_trades) for d in detectors)
            ).alias("scored"),
            F.array(
                *(F.count_if(d.flags(trade_count, zscore)) for d in detectors)
            ).alias("flagged"),
        )
    )
    outcomes = [
        F.struct(
            F.lit(detector.min_trades).alias("min_trades"),
            F.lit(detector.threshold).alias("threshold"),
            F.zeroifnull(F.sum(F.col("scored")[index])).alias("scored_windows"),
            F.zeroifnull(F.sum(F.col("flagged")[index])).alias("flagged_windows"),
            F.count_if(F.col("flagged")[index] > 0).alias("flagged_symbols"),
        )
        for index, detector in enumerate(detectors)
    ]
    return symbol_counts.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_false_alarms(
    trades: DataFrame, detector: AnomalyDetector = AnomalyDetector()
) -> DataFrame:
    """Return windows that are flagged on partial data but not once all their trades are included.

    This requires a running z-score after every trade in every window. Trades are split into
    balanced chunks that never cross a window boundary. A trade's cumulative moments combine those
    of the preceding chunks, aggregated once per window, with the running moments of its own chunk,
    which are shared by all windows containing that chunk.
    """
    order_cols = ["event_time", "trade_id"]
    chunk_keys = ["symbol", "pane", SLICE_COLUMN]
    notionals = trades.select("symbol", *order_cols, notional().alias("notional"))
    chunked_trades = assign_range_slices(notionals, ["symbol", *order_cols]).withColumn(
        "pane", detector.windows.pane("event_time")
    )

    window_spec = Window.partitionBy("symbol", "window_start")
    preceding_spec = window_spec.orderBy("pane", SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_moments = Moments.unpack("sizes")
    window_moments = Moments.unpack("whole")
    window_stats = F.struct(
        "window_start",
        "before",
        window_moments.size.alias("trade_count"),
        "final_zscore",
    )
    unflagged_windows = (
        chunked_trades.groupBy(*chunk_keys)
        .agg(Moments.of("notional").pack().alias("sizes"))
        .withColumn("window_start", detector.windows.holding("pane")["start"])
        .withColumns(
            {
                "before": chunk_moments.pooled(preceding_spec).pack(),
                "whole": chunk_moments.pooled(window_spec).pack(),
            }
        )
        .withColumn("final_zscore", window_moments.zscore(window_moments.high))
        .filter(
            (window_moments.size > detector.min_trades)
            & (F.col("final_zscore") < detector.threshold)
        )
        .groupBy(*chunk_keys)
        .agg(F.collect_list(window_stats).alias("windows"))
    )

    running_spec = (
        Window.partitionBy(*chunk_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_moments = Moments.unpack("own").plus(Moments.unpack("before"))
    is_flagged = detector.flags(F.col("seen"), F.col("zscore"))
    return (
        chunked_trades.join(unflagged_windows, chunk_keys)
        .withColumn("own", Moments.of("notional", running_spec).pack())
        .select("symbol", "own", F.inline("windows"))
        .withColumns(
            {
                "seen": cumulative_moments.size,
                "zscore": cumulative_moments.zscore(cumulative_moments.high),
            }
        )
        .groupBy("symbol", "window_start")
        .agg(
            F.min(F.when(is_flagged, F.col("seen"))).alias("flagged_after"),
            F.max("trade_count").alias("trade_count"),
            F.max(F.when(F.col("seen") >= detector.min_trades, F.col("zscore"))).alias(
                "peak_zscore"
            ),
            F.max("final_zscore").alias("final_zscore"),
        )
        .filter(F.isnotnull("flagged_after"))
    )
