"""Jobs that ingest venue feeds and recorded files into the trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.maintenance import republish_history
from wickline.operators.changes import CANDLES
from wickline.operators.trades import decode_messages
from wickline.plans.runs import create_store
from wickline.reports import venues
from wickline.schemas import TRADE
from wickline.serving import api
from wickline.sources.recordings import REPLAY_VENUE
from wickline.sources.tables import read_table, read_table_for_parsing, stream_table
from wickline.sources.topics import Topic
from wickline.sources.venues import normalize_venue_messages
from wickline.streaming.ingest import start_raw_ingest
from wickline.streaming.market import start_candles
from wickline.streaming.producer import replay_trades, start_producer
from wickline.streaming.runner import supervise_queries


def produce_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trades from all venue feeds and return the topic's contents."""
    store = create_store(spark)
    supervise_queries(
        start_producer(store, stream_table(spark, data_dir, "venue_messages"))
    )
    return _read_published_trades(store.topic)


def replay_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish recorded trades for subscribed symbols in event-time order and return them."""
    lines = read_table_for_parsing(spark, data_dir, "replay_lines", missing_ok=True)
    symbols = read_table(spark, data_dir, "subscriptions").filter(
        F.col("venue") == REPLAY_VENUE
    )
    return replay_trades(create_store(spark).topic, lines, symbols).drop("ingest_ts")


def republish_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the raw trade history to a topic and return the topic's contents."""
    topic = create_store(spark).topic
    republish_history(topic, read_table(spark, data_dir, "raw_trades"))
    return _read_published_trades(topic)


def venues_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream venue feeds through the topic into candles and return the latest per symbol."""
    store = create_store(spark, lake_enabled=False)
    supervise_queries(
        start_producer(store, stream_table(spark, data_dir, "venue_messages"))
    )
    supervise_queries(start_candles(store))
    return api.build_summary(
        store.serving_table(CANDLES).read(), F.count("*").alias("candle_count")
    )


def subscriptions_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest only subscribed symbols, then summarize each subscription."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    store = create_store(spark, symbols=venues.collect_symbols_by_venue(subscriptions))
    supervise_queries(
        start_producer(store, stream_table(spark, data_dir, "venue_messages"))
    )
    supervise_queries(start_raw_ingest(store))
    return venues.summarize_subscriptions(subscriptions, store.raw_trades.read())


def normalize_coinbase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Coinbase's nested trade lists, converting the maker side to the taker side."""
    return _read_normalized_trades(spark, data_dir, "coinbase")


def normalize_binance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Binance's single-trade messages, splitting their concatenated symbols."""
    return _read_normalized_trades(spark, data_dir, "binance").drop("entry_no")


def normalize_kraken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Kraken's flat trade lists to one row per trade."""
    return _read_normalized_trades(spark, data_dir, "kraken")


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each symbol spelling in the raw table with its normalized form and venue names."""
    return venues.summarize_symbol_spellings(read_table(spark, data_dir, "raw_trades"))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subscriptions with ingested trades to find active, silent and unlisted symbols."""
    return venues.subscription_coverage(
        read_table(spark, data_dir, "subscriptions"),
        read_table(spark, data_dir, "raw_trades"),
    )


def venue_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each venue's messages as unparseable, without trades or with trades."""
    return venues.audit_messages(
        read_table_for_parsing(spark, data_dir, "venue_messages")
    )


def venue_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each venue feed that exceed the connection timeout."""
    return venues.find_venue_outages(read_table(spark, data_dir, "venue_messages"))


def _read_published_trades(topic: Topic) -> DataFrame:
    return decode_messages(topic.read()).select("msg_key", *TRADE.names)


def _read_normalized_trades(
    spark: SparkSession, data_dir: str, venue: str
) -> DataFrame:
    messages = read_table_for_parsing(spark, data_dir, "venue_messages")
    return normalize_venue_messages(messages, [venue]).drop("received_at")
