"""Operational reporting jobs for monitoring the platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.plans.runs import read_trade_history
from wickline.reports import candles, lake, latency, topic, trades
from wickline.sinks.tables import AppendTable
from wickline.sources.tables import read_table, read_table_for_parsing
from wickline.storage import new_run_dir


def commit_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize records written, time span and write rates for each lake table."""
    return lake.summarize_writes(read_table_for_parsing(spark, data_dir, "commit_log"))


def commit_log_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lake table's current size, excluding files removed by merges."""
    return lake.live_files(read_table_for_parsing(spark, data_dir, "commit_log"))


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report additions, removals and running size per lake table and commit."""
    return lake.commit_history(read_table_for_parsing(spark, data_dir, "commit_log"))


def drain_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load run's end-to-end throughput into its lake table."""
    return lake.drain_throughput(
        read_table(spark, data_dir, "publish_log"),
        read_table_for_parsing(spark, data_dir, "commit_log"),
    )


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message rate and acknowledgement latency percentiles per publishing run."""
    return latency.publish_report(read_table(spark, data_dir, "publish_log"))


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles from table write to client delivery, by kind."""
    return latency.delivery_latency(
        read_table_for_parsing(spark, data_dir, "feed_frames")
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trade-to-ingest latency percentiles by exchange."""
    return latency.ingest_latency(read_table(spark, data_dir, "raw_trades"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade-to-topic latency percentiles by exchange and hour."""
    return latency.topic_latency(read_table_for_parsing(spark, data_dir, "trade_topic"))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trades exceeding the 15-second allowed lateness to a side output and return them."""
    late_records = topic.late_trades(
        read_table_for_parsing(spark, data_dir, "trade_topic")
    )
    side_output = AppendTable(spark, new_run_dir(spark), late_records.schema)
    side_output.append(late_records)
    return side_output.read()


def lateness_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst-case number of dropped messages for each allowed lateness."""
    return topic.lateness_loss_curve(
        read_table_for_parsing(spark, data_dir, "trade_topic")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of topic offsets that were never delivered."""
    return topic.offset_gaps(read_table(spark, data_dir, "trade_topic"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew across topic partitions and the most frequent key in each."""
    return topic.partition_skew(read_table(spark, data_dir, "trade_topic"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 1% of the topic's messages."""
    return topic.find_hot_keys(read_table(spark, data_dir, "trade_topic"))


def duplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate trade IDs in the raw table as replayed, resent or conflicting."""
    return trades.duplicate_trades(read_table(spark, data_dir, "raw_trades"))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade counts per symbol, by day and overall."""
    return trades.estimate_distinct_trades(read_table(spark, data_dir, "raw_trades"))


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of trade notional per symbol."""
    return trades.notional_quantiles(read_trade_history(spark, data_dir))


def candle_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored candles that violate an integrity constraint."""
    return candles.find_integrity_violations(read_table(spark, data_dir, "candles"))


def reconcile_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored candles with the raw trade history to find mismatched or missing rows."""
    return candles.reconcile(
        read_table(spark, data_dir, "candles"), read_trade_history(spark, data_dir)
    )


def candle_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than two minutes that have no candles and need a backfill."""
    return candles.find_candle_outages(read_table(spark, data_dir, "candles"))


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each staged candle was updated and when it was last written."""
    return candles.summarize_revisions(read_table(spark, data_dir, "candles_staging"))
