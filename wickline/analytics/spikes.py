"""Price spike detection: valid trades far enough from the minute's median to distort a candle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.times import MINUTE, floor_time
from wickline.operators.joins import ROWS_PER_SHARE, lookup_join
from wickline.operators.scans import running_sum, add_running_aggregates
from wickline.storage import checkpoint_to_shared_dir

# A minute with more trades than this is treated as skewed and split across tasks.
SKEW_THRESHOLD_TRADES = ROWS_PER_SHARE

_MINUTE_KEYS = ["symbol", "window_start"]


def mark_spikes(
    trades: DataFrame, tolerance: float = 0.05, min_trades: int = 3
) -> DataFrame:
    """Add each trade's ``window_start``, that minute's ``median_price``, and ``is_spike``.

    A trade is a spike if its relative deviation from the median exceeds ``tolerance`` and its
    minute has at least ``min_trades`` trades. Trades with a null symbol or event time are dropped.
    ``trades`` is scanned more than once.
    """
    windowed_trades = _assign_minute_windows(trades)
    skewed_keys = _find_skewed_minutes(windowed_trades)
    skewed_count = skewed_keys.count()
    non_skewed_trades = lookup_join(
        windowed_trades, skewed_keys, _MINUTE_KEYS, skewed_count, "left_anti"
    )
    skewed_trades = lookup_join(
        windowed_trades, skewed_keys, _MINUTE_KEYS, skewed_count, "left_semi"
    )
    medians = checkpoint_to_shared_dir(_compute_medians_from_counts(skewed_trades))
    with_medians = _add_medians_by_window(non_skewed_trades).unionByName(
        lookup_join(windowed_trades, medians, _MINUTE_KEYS, skewed_count)
    )
    median = F.col("median_price")
    within_tolerance = F.col("price").between(
        median * (1 - tolerance), median * (1 + tolerance)
    )
    return with_medians.withColumn(
        "is_spike", (F.col("total") >= min_trades) & ~within_tolerance
    ).drop("total")


def compute_clean_ranges(marked_trades: DataFrame) -> DataFrame:
    """Return each minute's median, spike count and price range with and without spikes."""
    clean_price = F.when(~F.col("is_spike"), F.col("price"))
    return marked_trades.groupBy(*_MINUTE_KEYS).agg(
        F.count("*").alias("trade_count"),
        F.max("median_price").alias("median_price"),
        F.count_if("is_spike").alias("spike_count"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(clean_price).alias("clean_high"),
        F.min(clean_price).alias("clean_low"),
    )


def find_spike_trades(trades: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter ``trades`` to spikes, using the ``ranges`` from `compute_clean_ranges`.

    Only minutes with a spike are joined, which avoids shuffling full trade rows as long as there
    are few such minutes. ``ranges`` is scanned twice.
    """
    spike_minutes = ranges.filter("spike_count > 0").select(
        *_MINUTE_KEYS, "clean_low", "clean_high"
    )
    candidates = lookup_join(
        _assign_minute_windows(trades),
        spike_minutes,
        _MINUTE_KEYS,
        spike_minutes.count(),
    )
    is_clean = F.col("price").between(F.col("clean_low"), F.col("clean_high"))
    return candidates.filter(F.isnull("clean_low") | ~is_clean).select(*trades.columns)


def _assign_minute_windows(trades: DataFrame) -> DataFrame:
    windowed_trades = trades.withColumn(
        "window_start", floor_time("event_time", MINUTE)
    )
    return windowed_trades.dropna(subset=_MINUTE_KEYS)


def _find_skewed_minutes(trades: DataFrame) -> DataFrame:
    """Find skewed (symbol, minute) keys, counting per symbol only in minutes skewed overall."""

    def find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        group_counts = df.groupBy(*keys).count()
        return checkpoint_to_shared_dir(
            group_counts.filter(F.col("count") > SKEW_THRESHOLD_TRADES).select(*keys)
        )

    skewed_minutes = find_skewed_keys(trades, ["window_start"])
    candidates = lookup_join(
        trades, skewed_minutes, ["window_start"], skewed_minutes.count(), "left_semi"
    )
    return find_skewed_keys(candidates, _MINUTE_KEYS)


def _contains_median_rank(end_rank: Column, count: Column | int) -> Column:
    """Check whether the ``count`` ranks ending at ``end_rank`` include a median rank of ``total``."""
    return (2 * end_rank >= F.col("total")) & (2 * (end_rank - count) <= F.col("total"))


def _add_medians_by_window(trades: DataFrame) -> DataFrame:
    """Add ``total`` and ``median_price`` by sorting each minute, with one shuffle and no join."""
    minute_spec = Window.partitionBy(*_MINUTE_KEYS)
    ordered_spec = minute_spec.orderBy("price")
    unbounded_spec = ordered_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "total": F.count("*").over(unbounded_spec),
        "_rank": F.row_number().over(ordered_spec),
    }
    middle_price = F.when(_contains_median_rank(F.col("_rank"), 1), F.col("price"))
    median = (
        F.min(middle_price).over(minute_spec) / 2
        + F.max(middle_price).over(minute_spec) / 2
    )
    return (
        trades.withColumns(rank_cols).withColumn("median_price", median).drop("_rank")
    )


def _compute_medians_from_counts(trades: DataFrame) -> DataFrame:
    """Compute exact medians from running counts per price, so no task sorts a whole skewed minute."""
    running_count = running_sum("count")
    price_counts = trades.groupBy(*_MINUTE_KEYS, "price").count()
    ranked_prices = add_running_aggregates(
        price_counts,
        _MINUTE_KEYS,
        ["price"],
        reached=running_count,
        total=running_count.overall(),
    )
    middle_prices = ranked_prices.filter(
        _contains_median_rank(F.col("reached"), F.col("count"))
    )
    median = F.min("price") / 2 + F.max("price") / 2
    return middle_prices.groupBy(*_MINUTE_KEYS, "total").agg(
        median.alias("median_price")
    )
