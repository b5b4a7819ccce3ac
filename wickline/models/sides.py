"""Infer a trade's taker side from the surrounding price movements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
)
from wickline.operators.scans import next_row, previous_row, add_running_aggregates
from wickline.storage import checkpoint_to_shared_dir

# Bucket boundaries for the time gap between consecutive trades.
TIME_GAP_BOUNDS = (MILLISECOND, SECOND, MINUTE)
# Prior votes for the tick rule in every pattern, so that rare patterns fall back to it.
TICK_RULE_VOTES = 5

_PATTERN_COLUMNS = ["move_in", "pause_in", "move_out", "pause_out"]


def infer_sides(trades: DataFrame, cut: datetime) -> DataFrame:
    """Train on the labelled trades before ``cut`` and predict the side of all other trades.

    A trade's pattern is the price direction and time gap from its symbol's previous trade and to
    the next. Each pattern predicts its majority side. The tick rule (an uptick is a buy) is one
    such mapping, and is returned alongside the prediction as a baseline.
    """
    features = checkpoint_to_shared_dir(_add_pattern_features(trades))
    is_training = F.isnotnull("known_side") & (F.col("event_time") < cut)
    # Safe to broadcast: 4 directions and 4 gap buckets on each side give at most 256 patterns.
    votes = (
        features.filter(is_training)
        .groupBy(*_PATTERN_COLUMNS)
        .agg(F.sum(_side_to_vote("known_side")).alias("buy_lead"))
    )
    vote_margin = F.zeroifnull("buy_lead") + (TICK_RULE_VOTES + 0.5) * _side_to_vote(
        "tick_side"
    )
    return (
        features.filter(~is_training)
        .join(F.broadcast(votes), _PATTERN_COLUMNS, "left")
        .select(
            "trade_id",
            "symbol",
            "known_side",
            "tick_side",
            _side_label(vote_margin > 0).alias("predicted_side"),
        )
    )


def _add_pattern_features(trades: DataFrame) -> DataFrame:
    order = ["event_time", "trade_id"]
    current_trade = F.struct("event_time", "price")
    previous_trade = F.col("before")
    next_trade = F.col("after")
    with_neighbours = add_running_aggregates(
        trades.select("symbol", *order, "price", "side"),
        keys=["symbol"],
        order=order,
        before=previous_row(*order, "price"),
        after=next_row(*order, "price"),
    )
    return with_neighbours.select(
        "symbol",
        *order,
        F.when(F.col("side").isin("BUY", "SELL"), F.col("side")).alias("known_side"),
        _side_label(F.col("price") > previous_trade["price"]).alias("tick_side"),
        *_transition_features(previous_trade, current_trade, "in"),
        *_transition_features(current_trade, next_trade, "out"),
    )


def _transition_features(earlier: Column, later: Column, suffix: str) -> list[Column]:
    """Return the price direction and time gap bucket between two consecutive trades."""
    direction = F.coalesce(
        F.signum(later["price"] - earlier["price"]).cast("int"), F.lit(2)
    )
    gap_micros = micros_between(earlier["event_time"], later["event_time"])
    gap_bucket = sum(
        F.when(gap_micros >= to_micros(bound), 1).otherwise(0)
        for bound in TIME_GAP_BOUNDS
    )
    return [direction.alias(f"move_{suffix}"), gap_bucket.alias(f"pause_{suffix}")]


def _side_to_vote(side_column: str) -> Column:
    return F.when(F.col(side_column) == "BUY", 1).otherwise(-1)


def _side_label(is_buy: Column) -> Column:
    return F.when(is_buy, "BUY").otherwise("SELL")
