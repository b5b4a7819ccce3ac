"""Market analytics jobs on historical data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import alerts, clipping, execution, indicators, valuation
from wickline.functions.times import MINUTE
from wickline.operators.candles import build_candles, fill_gaps, roll_up_candles
from wickline.operators.windows import TimeWindows
from wickline.plans.runs import NOW, read_trade_history
from wickline.sources.tables import read_table


def sliding_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute candles with a one-minute slide from the raw trade history."""
    return build_candles(
        read_trade_history(spark, data_dir), TimeWindows(5 * MINUTE, MINUTE)
    )


def rollup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored one-minute candles into five-minute, hourly and daily candles."""
    return roll_up_candles(read_table(spark, data_dir, "candles"))


def fill_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's close price across gaps of up to one hour."""
    return fill_gaps(read_table(spark, data_dir, "candles"))


def top_movers(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Rank all symbols by price change over the last 24 hours."""
    return indicators.top_movers(read_table(spark, data_dir, "candles"), now)


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative VWAP and buy/sell activity since midnight for each candle."""
    return indicators.running_vwap(read_table(spark, data_dir, "candles"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-hour mean price and realized volatility for each candle."""
    return indicators.rolling_volatility(read_table(spark, data_dir, "candles"))


def market_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's correlation with and sensitivity to the three leading markets."""
    return indicators.lead_correlations(read_table(spark, data_dir, "candles"))


def smoothed_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each symbol's close price."""
    return indicators.smoothed_closes(read_table(spark, data_dir, "candles"))


def venue_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the venues with the lowest and highest close per symbol and minute."""
    return execution.compute_venue_price_gaps(read_trade_history(spark, data_dir))


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker slippage from the last completed minute's VWAP by symbol, venue and side."""
    return execution.compute_slippage(read_trade_history(spark, data_dir))


def fit_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price impact of order flow imbalance for each symbol."""
    return execution.estimate_price_impact(read_table(spark, data_dir, "candles"))


def usd_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily USD turnover per asset, using the exchange rate as of each trade."""
    return valuation.compute_usd_turnover(read_trade_history(spark, data_dir))


def asset_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's USD rate via the shortest path of traded pairs."""
    return valuation.asset_usd_rates(read_table(spark, data_dir, "candles"))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping anomaly windows so that a trade raises only one alert."""
    return alerts.merge_anomaly_episodes(read_table(spark, data_dir, "anomalies"))


def anomaly_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price movement around each stored anomaly."""
    return alerts.add_price_moves(
        read_table(spark, data_dir, "anomalies"), read_table(spark, data_dir, "candles")
    )


def anomaly_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest trade in each flagged window."""
    return alerts.find_largest_flagged_trades(read_trade_history(spark, data_dir))


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest anomaly detection for each combination of threshold and minimum trade count."""
    return alerts.sweep_thresholds(read_trade_history(spark, data_dir))


def cleared_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaming false positives: windows flagged while open but not once complete."""
    return alerts.find_false_alarms(read_trade_history(spark, data_dir))


def clipped_outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large trades, including those masked by a larger outlier."""
    return clipping.find_clipped_outliers(read_trade_history(spark, data_dir))
