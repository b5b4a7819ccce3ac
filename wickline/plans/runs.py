"""Shared job helpers for output stores, trade history and default timestamps."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.trades import build_trade_history
from wickline.settings import Settings
from wickline.sources.tables import read_table, table_path
from wickline.storage import Location, new_run_dir
from wickline.streaming.store import Store

# Default reference time for the dashboard and the daily ranking.
NOW = datetime(2025, 3, 8, tzinfo=UTC)
# Default micro-batch start times for replays; several fall within one anomaly detection window.
BATCH_STARTS = tuple(
    datetime(2025, 3, 10, tzinfo=UTC) + timedelta(seconds=seconds)
    for seconds in (0, 10, 40, 150)
)


def create_store(spark: SparkSession, **settings: Any) -> Store:
    """Create an empty store for a run that processes all available input in one batch and stops."""
    run_settings = Settings(new_run_dir(spark), **{"hourly_tables": False, **settings})
    return Store(spark, run_settings.for_backlog())


def create_store_on_topic(spark: SparkSession, data_dir: str, **settings: Any) -> Store:
    """Create a store whose jobs read the trade topic in ``data_dir``; see `create_store`."""
    topic = Location(spark, table_path(data_dir, "trade_topic"))
    if not topic.exists():
        raise FileNotFoundError(f"no trade topic at {topic.path}")
    return create_store(spark, topic_path=topic.path, **settings)


def read_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated trades from the raw table in ``data_dir``."""
    return build_trade_history(read_table(spark, data_dir, "raw_trades"))
