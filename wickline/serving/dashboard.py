"""Queries for the dashboard's tiles and panels, across all symbols.

The current time is always passed in, so results are reproducible for any point in time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.times import DAY, in_range
from wickline.serving.api import recent_anomalies

# Minimum anomaly counts at which the alert tile turns orange and red.
ORANGE_THRESHOLD = 1
RED_THRESHOLD = 5


def filter_time_range(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter ``window_start`` to an inclusive range. The predicate is pushed down to the scan."""
    return df.filter(in_range("window_start", start, end))


def latest_close(candles: DataFrame) -> DataFrame:
    """Return close prices for the table's latest window, omitting symbols with no candle in it."""
    latest_start = candles.agg(F.max("window_start")).scalar()
    return candles.filter(F.col("window_start") == latest_start).select(
        "symbol", "window_start", "close"
    )


def anomaly_count(
    anomalies: DataFrame, now: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Count anomalies starting after ``now - lookback``, returning one row with the tile colour."""
    count = F.count("*")
    colour = F.when(count >= RED_THRESHOLD, "red").when(
        count >= ORANGE_THRESHOLD, "orange"
    )
    return anomalies.filter(F.col("window_start") > now - lookback).agg(
        count.alias("anomaly_count"), colour.otherwise("green").alias("colour")
    )


def panel_series(candles: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the price, VWAP and volume series, with at most one row per symbol and minute."""
    row_no = F.row_number().over(Window.partitionBy("symbol").orderBy("window_start"))
    return filter_time_range(candles, start, end).select(
        "symbol",
        "window_start",
        row_no.cast("long").alias("row_no"),
        *("open", "high", "low", "close", "vwap", "buy_volume", "sell_volume"),
    )


def anomaly_table(
    anomalies: DataFrame, start: datetime, end: datetime, limit: int = 100
) -> DataFrame:
    """Return the latest anomalies that start within the range."""
    latest = recent_anomalies(filter_time_range(anomalies, start, end), limit)
    return latest.select(
        "row_no",
        "window_start",
        "symbol",
        "metric",
        "value",
        "mean",
        "stddev",
        "zscore",
    )
