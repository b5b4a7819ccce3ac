"""USD valuation of trades and assets quoted in other currencies."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.indicators import closes
from wickline.functions.symbols import base_asset, is_pair, quote_asset
from wickline.functions.times import HOUR, MINUTE, utc_date
from wickline.operators.joins import asof_join, lookup_join
from wickline.operators.trades import notional
from wickline.storage import checkpoint_to_shared_dir

USD = "USD"


def compute_usd_turnover(
    trades: DataFrame, max_rate_age: timedelta = HOUR
) -> DataFrame:
    """Compute USD turnover per UTC date and base asset, using the rate as of each trade.

    The rate is the quote asset's last trade price against USD. Trades with no rate within
    ``max_rate_age`` are counted but not priced.
    """
    ticks = checkpoint_to_shared_dir(
        trades.filter(is_pair("symbol"))
        .groupBy("event_time", "symbol")
        .agg(
            F.count("*").alias("trades"),
            F.sum(notional()).alias("value"),
            F.max_by("price", "trade_id").alias("price"),
        )
        .withColumns(
            {"base_asset": base_asset("symbol"), "quote": quote_asset("symbol")}
        )
        .drop("symbol")
    )
    usd_ticks = ticks.filter(F.col("quote") == USD)
    non_usd_ticks = ticks.filter(F.col("quote") != USD).drop("price")

    quote_assets = checkpoint_to_shared_dir(non_usd_ticks.select("quote").distinct())
    rates = usd_ticks.selectExpr("base_asset AS quote", "event_time", "price AS rate")
    # Join on distinct timestamps so a task's one-minute slice doesn't grow with symbols per quote.
    asof_rates = asof_join(
        non_usd_ticks.select("quote", "event_time").distinct(),
        lookup_join(rates, quote_assets, ["quote"], quote_assets.count(), "left_semi"),
        keys=["quote"],
        at="event_time",
        quoted_at="event_time",
        tolerance=max_rate_age,
        slice_span=MINUTE,
    )
    with_rates = non_usd_ticks.join(asof_rates, ["quote", "event_time"])
    return (
        with_rates.unionByName(usd_ticks.drop("price").withColumn("rate", F.lit(1.0)))
        .groupBy(utc_date("event_time").alias("trade_date"), "base_asset")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sum(F.when(F.isnotnull("rate"), F.col("trades")).otherwise(0)).alias(
                "priced_count"
            ),
            F.zeroifnull(F.sum(F.col("value") * F.col("rate"))).alias("usd_value"),
        )
    )


def asset_usd_rates(candles: DataFrame) -> DataFrame:
    """Compute each asset's USD rate along the shortest path of pairs, using their latest closes.

    Runs a breadth-first search from USD, checkpointing each frontier, until the frontier is empty.
    Ties are broken by the lowest symbol. Assets with no path to USD get nulls.
    """
    edges = checkpoint_to_shared_dir(_build_rate_edges(candles))
    assets = edges.select("asset").distinct()
    frontier = checkpoint_to_shared_dir(
        assets.filter(F.col("asset") == USD).select(
            "asset",
            F.lit(0).alias("hops"),
            F.lit(None).cast("string").alias("via_symbol"),
            F.lit(1.0).alias("usd_rate"),
        )
    )
    levels = [frontier]
    while frontier_size := frontier.count():
        frontier = checkpoint_to_shared_dir(
            _expand_frontier(edges, levels, frontier_size)
        )
        levels.append(frontier)
    return assets.join(reduce(DataFrame.unionByName, levels), "asset", "left")


def _build_rate_edges(candles: DataFrame) -> DataFrame:
    """Build two directed edges per pair, each used to price ``asset`` from ``other``."""
    base = base_asset("symbol")
    quote = quote_asset("symbol")
    latest_closes = (
        closes(candles)
        .groupBy("symbol")
        .agg(F.max_by("close", "window_start").alias("close"))
    )
    directed_edges = F.stack(
        F.lit(2), base, quote, F.lit(True), quote, base, F.lit(False)
    )
    return latest_closes.filter(is_pair("symbol") & (base != quote)).select(
        "symbol", "close", directed_edges.alias("asset", "other", "is_base")
    )


def _expand_frontier(
    edges: DataFrame, levels: list[DataFrame], frontier_size: int
) -> DataFrame:
    frontier = levels[-1].selectExpr("asset AS other", "hops", "usd_rate")
    rate, close = F.col("usd_rate"), F.col("close")
    cross_rate = F.when(F.col("is_base"), rate * close).otherwise(rate / close)
    neighbours = (
        lookup_join(edges, frontier, ["other"], frontier_size)
        .groupBy("asset")
        .agg(
            (F.min("hops") + 1).alias("hops"),
            F.min("symbol").alias("via_symbol"),
            F.min_by(cross_rate, "symbol").alias("usd_rate"),
        )
    )
    # Edges are bidirectional, so any visited neighbour must be in one of the last two BFS levels.
    visited = reduce(DataFrame.unionByName, levels[-2:]).select(
        "asset", F.lit(True).alias("priced")
    )
    return (
        neighbours.join(visited, "asset", "left")
        .filter(F.isnull("priced"))
        .drop("priced")
    )
