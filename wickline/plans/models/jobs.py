"""Jobs that train and apply models on historical data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.models import markets, scores, sides, volume
from wickline.plans.runs import read_trade_history
from wickline.sources.tables import read_table


def forecast_volume(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2025, 3, 7, tzinfo=UTC)
) -> DataFrame:
    """Train on candles before ``cut`` and forecast volume for those at or after it."""
    return volume.forecast_volume(read_table(spark, data_dir, "candles"), cut)


def infer_taker_side(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2025, 3, 9, tzinfo=UTC)
) -> DataFrame:
    """Predict the taker side for trades that are unlabelled or occur at or after ``cut``."""
    return sides.infer_sides(read_trade_history(spark, data_dir), cut)


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four market types by activity and price range."""
    return markets.cluster_markets(read_table(spark, data_dir, "candles"))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's joint anomaly score from range, volume, trade count and imbalance."""
    candles = read_table(spark, data_dir, "candles")
    return scores.score_candles(candles, history=candles)
