"""Serving queries for the API, dashboard and terminal."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.times import MINUTE
from wickline.plans.runs import NOW, create_store
from wickline.schemas import ANOMALY
from wickline.serving import api, dashboard, live
from wickline.sources.tables import read_table, stream_table
from wickline.streaming.runner import supervise_queries
from wickline.streaming.terminal import ANOMALY_FEED, CHARTS, WATCHLIST, LiveView

DASHBOARD_RANGE = 15 * MINUTE


def smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the result tables contain rows, treating missing tables as empty."""
    return api.result_counts(
        read_table(spark, data_dir, "candles", missing_ok=True),
        read_table(spark, data_dir, "anomalies", missing_ok=True),
    )


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols that have candles, in sorted order."""
    return api.symbols(read_table(spark, data_dir, "candles"))


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest candle with its percent change and direction."""
    return api.build_ticker(read_table(spark, data_dir, "candles"))


def symbol_candles(
    spark: SparkSession, data_dir: str, symbol: str = "btc-usd", limit: int = 300
) -> DataFrame:
    """Return the latest candles for a symbol in chronological order."""
    return api.symbol_candles(read_table(spark, data_dir, "candles"), symbol, limit)


def recent_anomalies(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the latest anomalies across all symbols."""
    return api.recent_anomalies(read_table(spark, data_dir, "anomalies"), limit)


def latest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest candles across all symbols as a data freshness check."""
    return api.latest_candles(read_table(spark, data_dir, "candles"))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 bars per symbol with VWAP, volume and direction."""
    return api.chart_series(read_table(spark, data_dir, "candles"))


def latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's close in the table's latest window, for the price tile."""
    return dashboard.latest_close(read_table(spark, data_dir, "candles"))


def anomaly_count_24h(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the anomaly count over the last 24 hours and its colour, for the alert tile."""
    return dashboard.anomaly_count(read_table(spark, data_dir, "anomalies"), now)


def dashboard_series(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each symbol's price, VWAP and volume series for the last 15 minutes."""
    candles = read_table(spark, data_dir, "candles")
    return dashboard.panel_series(candles, now - DASHBOARD_RANGE, now)


def dashboard_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the latest anomalies within the last 15 minutes, for the dashboard table."""
    anomalies = read_table(spark, data_dir, "anomalies")
    return dashboard.anomaly_table(anomalies, now - DASHBOARD_RANGE, now)


def live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist after upserting all candle frames by symbol."""
    return live.sorted_watchlist(_materialize_live_view(spark, data_dir, WATCHLIST))


def live_candle_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's 300-candle chart buffer after applying all candle frames."""
    return _materialize_live_view(spark, data_dir, CHARTS)


def live_anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 anomaly events after applying all anomaly frames."""
    return _materialize_live_view(spark, data_dir, ANOMALY_FEED).select(
        "row_no", *ANOMALY.names
    )


def _materialize_live_view(
    spark: SparkSession, data_dir: str, view: LiveView
) -> DataFrame:
    store = create_store(spark)
    snapshot = read_table(spark, data_dir, view.kind.table)
    supervise_queries(
        view.start(store, snapshot, stream_table(spark, data_dir, "feed_frames"))
    )
    return view.table(store).read()
