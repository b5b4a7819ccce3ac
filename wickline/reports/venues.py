"""Reports on venue feed health and subscription coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.json import expand_struct
from wickline.functions.symbols import (
    to_binance_stream,
    to_kraken_symbol,
    normalize_symbol,
)
from wickline.functions.times import DAY, SECOND, floor_time, to_micros, micros_between
from wickline.operators.scans import running_max, add_running_aggregates
from wickline.sources.recordings import REPLAY_VENUE
from wickline.sources.venues import VENUES, parse_trade_entries

MAX_SUBSCRIPTIONS = 20_000


def audit_messages(venue_messages: DataFrame) -> DataFrame:
    """Count each venue's messages by parse result: unreadable, without trades or with trades."""
    count_struct = F.struct(
        F.array_size(parse_trade_entries()).cast("long").alias("size")
    )
    entry_count = F.col("size")
    return (
        venue_messages.select("venue", expand_struct(count_struct))
        .groupBy("venue")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(entry_count.isNull()).alias("unreadable"),
            F.count_if(entry_count == 0).alias("without_trades"),
            F.count_if(entry_count > 0).alias("with_trades"),
            F.zeroifnull(F.sum(entry_count)).alias("entries"),
            F.zeroifnull(F.max(entry_count)).alias("most_entries"),
        )
    )


def find_venue_outages(
    venue_messages: DataFrame, timeout: timedelta = 20 * SECOND
) -> DataFrame:
    """Find gaps longer than ``timeout`` between a venue's consecutive messages of any kind.

    Such a gap cannot fit inside a time bucket of length ``timeout``, so only each bucket's first
    and last timestamps are shuffled.
    """
    buckets = (
        venue_messages.filter(F.col("venue").isin(*VENUES))
        .groupBy("venue", floor_time("received_at", timeout).alias("period"))
        .agg(
            F.min("received_at").alias("silent_until"),
            F.max("received_at").alias("last_heard"),
        )
    )
    with_previous = add_running_aggregates(
        buckets,
        keys=["venue"],
        order=["period"],
        slice_by=floor_time("period", DAY),
        silent_from=running_max("last_heard").before(),
    )
    gap_micros = micros_between("silent_from", "silent_until")
    return with_previous.filter(gap_micros > to_micros(timeout)).select(
        "venue",
        "silent_from",
        "silent_until",
        (gap_micros / 1e6).alias("silent_seconds"),
    )


def subscription_coverage(subscriptions: DataFrame, raw_trades: DataFrame) -> DataFrame:
    """Label each venue and symbol as active, silent (subscribed only) or unlisted (traded only)."""
    subscribed = (
        subscriptions.filter(F.col("venue") != REPLAY_VENUE)
        .select(
            "venue",
            normalize_symbol("symbol").alias("symbol"),
            F.lit(True).alias("listed"),
        )
        .distinct()
    )
    traded = (
        raw_trades.filter(F.isnotnull("exchange"))
        .groupBy(F.col("exchange").alias("venue"), "symbol")
        .agg(
            F.count_distinct("trade_id").alias("trades"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    status = F.when(F.isnull("trades"), "silent").when(F.isnull("listed"), "unlisted")
    return traded.join(subscribed, ["venue", "symbol"], "full").select(
        "venue",
        "symbol",
        status.otherwise("active").alias("status"),
        F.zeroifnull("trades").alias("trade_count"),
        "last_event_time",
    )


def collect_symbols_by_venue(subscriptions: DataFrame) -> dict[str, tuple[str, ...]]:
    """Collect subscriptions into the producer's venue-to-symbols setting.

    Venues without subscriptions map to an empty tuple.
    """
    rows = (
        _normalize_subscriptions(subscriptions).limit(MAX_SUBSCRIPTIONS + 1).collect()
    )
    if len(rows) > MAX_SUBSCRIPTIONS:
        raise ValueError(f"settings can list at most {MAX_SUBSCRIPTIONS} subscriptions")
    return {
        venue: tuple(row.symbol for row in rows if row.venue == venue)
        for venue in VENUES
    }


def summarize_subscriptions(
    subscriptions: DataFrame, raw_trades: DataFrame
) -> DataFrame:
    """Summarize raw trades for each venue subscription, including those with no trades."""
    trade_stats = raw_trades.groupBy(F.col("exchange").alias("venue"), "symbol").agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("trade_id").alias("trade_count"),
        F.sum("quantity").alias("raw_volume"),
        F.max("event_time").alias("last_event_time"),
    )
    return (
        _normalize_subscriptions(subscriptions)
        .join(trade_stats, ["venue", "symbol"], "left")
        .fillna(0)
    )


def summarize_symbol_spellings(raw_trades: DataFrame) -> DataFrame:
    """Return each raw symbol with its row count, normalized form and venue-specific names."""
    normalized = normalize_symbol("symbol")
    return (
        raw_trades.groupBy("symbol")
        .count()
        .select(
            "symbol",
            normalized.alias("normalized"),
            to_binance_stream(normalized).alias("binance_stream"),
            to_kraken_symbol(normalized).alias("kraken_symbol"),
            F.col("count").alias("row_count"),
        )
    )


def _normalize_subscriptions(subscriptions: DataFrame) -> DataFrame:
    supported = subscriptions.filter(F.col("venue").isin(*VENUES))
    return supported.select(
        "venue", normalize_symbol("symbol").alias("symbol")
    ).distinct()
