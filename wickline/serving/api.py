"""Queries over stored candles and anomalies. Ordered results include a 1-based ``row_no``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import percent_change
from wickline.operators.ordering import add_row_numbers, top_rows
from wickline.schemas import ANOMALY, CANDLE

MAX_CANDLES = 2000
MAX_ANOMALIES = 1000
CHART_BARS = 300
SUMMARY_COLUMNS = (
    "window_start",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "vwap",
    "trade_count",
)


def symbols(candles: DataFrame) -> DataFrame:
    """Return the distinct symbols, numbered in code point order."""
    return add_row_numbers(candles.select("symbol").distinct(), ["symbol"])


def build_summary(candles: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each symbol's latest candle, plus any ``aggregates`` over all its candles."""
    latest_values = [
        F.max_by(name, "window_start").alias(name) for name in SUMMARY_COLUMNS
    ]
    return candles.groupBy("symbol").agg(*latest_values, *aggregates)


def build_ticker(candles: DataFrame) -> DataFrame:
    """Return the summary with percent change (0 if the open price is invalid) and direction."""
    change_pct = F.when(~F.isnan("open"), percent_change("open", "close"))
    summary = build_summary(candles).withColumn("change_pct", F.zeroifnull(change_pct))
    return summary.withColumn(
        "direction", _price_direction(F.lit(0.0), F.col("change_pct"))
    )


def matches_symbol(symbol: str) -> Column:
    """Return a predicate matching ``symbol``, which may be given in any case."""
    return F.col("symbol") == symbol.upper()


def symbol_candles(
    candles: DataFrame, symbol: str, limit: int = CHART_BARS
) -> DataFrame:
    """Return the latest candles for one symbol, oldest first."""
    _validate_limit(limit, MAX_CANDLES)
    matching = candles.filter(matches_symbol(symbol)).select(*CANDLE.names)
    return top_rows(
        matching.orderBy(F.desc("window_start")).limit(limit), ["window_start"], limit
    )


def latest_candles(candles: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest candles across all symbols."""
    _validate_limit(limit, MAX_CANDLES)
    projected = candles.select("symbol", "window_start", "close", "vwap", "trade_count")
    return top_rows(projected, [F.desc("window_start"), "symbol"], limit)


def recent_anomalies(anomalies: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest anomalies across all symbols, breaking ties by symbol and metric."""
    _validate_limit(limit, MAX_ANOMALIES)
    projected = anomalies.select(*ANOMALY.names, "detected_at")
    return top_rows(projected, [F.desc("window_start"), "symbol", "metric"], limit)


def chart_candles(candles: DataFrame, bars: int = CHART_BARS) -> DataFrame:
    """Return the latest ``bars`` candles for each symbol, oldest first.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task shuffles at
    most ``bars`` candles per symbol, regardless of history length.
    """
    _validate_limit(bars, 1000)
    symbol_window = Window.partitionBy("symbol")
    recency_rank = F.row_number().over(symbol_window.orderBy(F.desc("window_start")))
    latest = candles.withColumn("age", recency_rank).filter(F.col("age") <= bars)
    row_no = F.count("*").over(symbol_window) + 1 - F.col("age")
    return latest.select(row_no.alias("row_no"), *CANDLE.names)


def chart_series(candles: DataFrame, bars: int = CHART_BARS) -> DataFrame:
    """Return each symbol's chart bars with epoch-second timestamps and price direction."""
    return chart_candles(candles, bars).select(
        "symbol",
        "row_no",
        F.unix_seconds("window_start").alias("time_seconds"),
        *("open", "high", "low", "close", "vwap", "volume"),
        _price_direction(F.col("open"), F.col("close")).alias("direction"),
    )


def result_counts(candles: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts; ``passed`` is true if any candle exists."""
    tagged = candles.select(F.lit(True).alias("is_candle")).union(
        anomalies.select(F.lit(False))
    )
    counts = tagged.agg(
        F.count_if("is_candle").alias("candle_count"),
        F.count_if(~F.col("is_candle")).alias("anomaly_count"),
    )
    return counts.withColumn("passed", F.col("candle_count") > 0)


def _price_direction(before: Column, after: Column) -> Column:
    return F.when((after >= before) & ~F.isnan(after), "up").otherwise("down")


def _validate_limit(limit: int, max_limit: int) -> None:
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be from 1 to {max_limit}, not {limit}")
