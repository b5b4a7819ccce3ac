"""Anomaly detection: flag windows whose largest trade notional has a high z-score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import MINUTE
from wickline.operators.changes import WITHDRAWN
from wickline.operators.moments import Moments
from wickline.operators.trades import notional
from wickline.operators.windows import TimeWindows
from wickline.schemas import ANOMALY

METRIC = "max_trade_notional"


@dataclass(frozen=True)
class AnomalyDetector:
    """Flags ``windows`` with at least ``min_trades`` trades whose z-score reaches ``threshold``.

    The maximum z-score of n values is (n - 1) / sqrt(n), so a threshold of 3 needs 11 trades.
    """

    windows: TimeWindows = TimeWindows(5 * MINUTE, MINUTE)
    threshold: float = 3.0
    min_trades: int = 20

    def __post_init__(self) -> None:
        if self.min_trades < 2:
            raise ValueError("a standard deviation needs at least 2 trades")

    def flags(self, trade_count: Column, zscore: Column) -> Column:
        """Return whether a window is anomalous. Never null: a null z-score yields false."""
        return (
            (trade_count >= self.min_trades) & (zscore >= self.threshold)
        ).eqNullSafe(True)


def score_windows(
    trades: DataFrame,
    windows: TimeWindows,
    size: str | None = None,
    **min_exprs: Column,
) -> DataFrame:
    """Return the anomaly columns and ``trade_count`` for every window, flagged or not.

    ``trades`` is a deduplicated batch or streaming DataFrame, and ``size`` optionally names a
    precomputed notional column. Each entry in ``min_exprs`` adds a column with that expression's
    minimum over the window. ``zscore`` is null when all notionals are equal.
    """
    df = trades.withColumns(min_exprs)
    moments = Moments.of(size or notional())
    min_aggs = [F.min(name).alias(name) for name in min_exprs]
    if windows.overlap and not trades.isStreaming:
        df = windows.aggregate_panes(df, moments.pack().alias("sizes"), *min_aggs)
        moments = Moments.unpack("sizes").pooled()

    window_stats = Moments.unpack("sizes")
    return windows.aggregate(df, moments.pack().alias("sizes"), *min_aggs).select(
        "symbol",
        "window_start",
        "window_end",
        F.lit(METRIC).alias("metric"),
        window_stats.high.alias("value"),
        window_stats.mean.alias("mean"),
        window_stats.stddev.alias("stddev"),
        window_stats.zscore(window_stats.high).alias("zscore"),
        window_stats.size.alias("trade_count"),
        *min_exprs,
    )


def build_anomaly_changes(
    trades: DataFrame,
    detector: AnomalyDetector = AnomalyDetector(),
    size: str | None = None,
) -> DataFrame:
    """Return every window that meets ``min_trades``, marking unflagged ones as withdrawn.

    Later trades can push a window back below the threshold; upserting these changes deletes it.
    See `score_windows` for ``size``.
    """
    trade_count = F.col("trade_count")
    is_flagged = detector.flags(trade_count, F.col("zscore"))
    scored = score_windows(trades, detector.windows, size).filter(
        trade_count >= detector.min_trades
    )
    return scored.select(*ANOMALY.names, (~is_flagged).alias(WITHDRAWN))


def build_anomalies(
    trades: DataFrame, detector: AnomalyDetector = AnomalyDetector()
) -> DataFrame:
    """Return the anomalous windows in a batch or streaming DataFrame of deduplicated trades."""
    return (
        build_anomaly_changes(trades, detector)
        .filter(~F.col(WITHDRAWN))
        .drop(WITHDRAWN)
    )
