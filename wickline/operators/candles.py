"""Build OHLCV and VWAP candles from trades, and roll them up into longer intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import all_of, is_finite, is_non_negative, is_positive
from wickline.functions.times import DAY, HOUR, MINUTE, floor_time, to_micros
from wickline.operators.scans import next_row, add_running_aggregates
from wickline.operators.trades import notional
from wickline.operators.windows import TimeWindows
from wickline.schemas import CANDLE

MINUTE_WINDOWS = TimeWindows(MINUTE, MINUTE)
PRICE_COLUMNS = ("open", "high", "low", "close", "vwap")
VOLUME_COLUMNS = ("volume", "buy_volume", "sell_volume")

_TICK_FIELDS = ("event_time", "trade_id", "price")
_MERGE_FUNCTIONS = {
    **dict.fromkeys(("first", "low"), F.min),
    **dict.fromkeys(("last", "high"), F.max),
    **dict.fromkeys((*VOLUME_COLUMNS, "turnover", "trade_count"), F.sum),
}


def is_valid_candle() -> Column:
    """Return whether a stored candle has positive prices and non-negative volumes."""
    return all_of(
        [*map(is_positive, PRICE_COLUMNS), *map(is_non_negative, VOLUME_COLUMNS)]
    )


def vwap_or_close(turnover: Column, volume: Column, close: Column) -> Column:
    """Return the volume-weighted average price, or the close if no volume traded."""
    return F.coalesce(F.try_divide(turnover, volume), close)


def build_candles(
    trades: DataFrame, windows: TimeWindows = MINUTE_WINDOWS
) -> DataFrame:
    """Aggregate deduplicated trades into one candle per symbol and non-empty window.

    Accepts batch or streaming input. Many trades share a millisecond, so the trade ID breaks
    ties for open and close, making the result independent of arrival order.
    """
    return finalize_candles(build_partial_candles(trades, windows)).select(
        *CANDLE.names
    )


def build_partial_candles(
    trades: DataFrame, windows: TimeWindows = MINUTE_WINDOWS
) -> DataFrame:
    """Build `PARTIAL_CANDLE` rows, which can be merged with more trades from the same window."""
    tick = F.struct(*_TICK_FIELDS)

    def side_volume(side: str) -> Column:
        return F.when(F.col("side") == side, F.col("quantity")).otherwise(0.0)

    partials = trades.withColumns(
        {
            **dict.fromkeys(("first", "last"), tick),
            **dict.fromkeys(("high", "low"), F.col("price")),
            "volume": F.col("quantity"),
            "buy_volume": side_volume("BUY"),
            "sell_volume": side_volume("SELL"),
            "turnover": notional(),
            "trade_count": F.lit(1),
        }
    )
    if windows.overlap and not trades.isStreaming:
        return _merge_panes(
            windows.aggregate_panes(partials, *partial_merge_aggregates()), windows
        )
    return windows.aggregate(partials, *partial_merge_aggregates())


def partial_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial candles."""
    return [merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items()]


def _merge_panes(panes: DataFrame, windows: TimeWindows) -> DataFrame:
    """Merge per-pane partial candles into windows, selecting first and last ticks by pane start.

    Tick fields are aggregated separately so that unused ones are pruned before the shuffle.
    """
    selectors = {"first": F.min_by, "last": F.max_by}
    fields = {
        f"{tick}_{field}": selector(f"{tick}.{field}", "event_time")
        for tick, selector in selectors.items()
        for field in _TICK_FIELDS
    }
    tick_aggs = (column.alias(name) for name, column in fields.items())
    ticks = {
        tick: F.struct(
            *(F.col(f"{tick}_{field}").alias(field) for field in _TICK_FIELDS)
        )
        for tick in selectors
    }
    metric_aggs = (
        merge_fn(name).alias(name)
        for name, merge_fn in _MERGE_FUNCTIONS.items()
        if name not in selectors
    )
    return (
        windows.aggregate(panes, *tick_aggs, *metric_aggs)
        .withColumns(ticks)
        .drop(*fields)
    )


def finalize_candles(partials: DataFrame) -> DataFrame:
    """Add ``open``, ``close`` and ``vwap`` to partial candles."""
    with_prices = partials.withColumns(
        {"open": F.col("first.price"), "close": F.col("last.price")}
    )
    vwap = vwap_or_close(F.col("turnover"), F.col("volume"), F.col("close"))
    return with_prices.withColumn("vwap", vwap)


def combine_candles(candles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group of a symbol's consecutive candles into one, adding ``candle_count``."""
    close = F.max_by("close", "window_start")
    turnover = F.sum(F.col("vwap") * F.col("volume"))
    return candles.groupBy(*keys).agg(
        F.min_by("open", "window_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        close.alias("close"),
        *(F.sum(name).alias(name) for name in VOLUME_COLUMNS),
        vwap_or_close(turnover, F.sum("volume"), close).alias("vwap"),
        F.sum("trade_count").alias("trade_count"),
        F.count("*").alias("candle_count"),
    )


def roll_up_candles(
    candles: DataFrame, spans: Sequence[timedelta] = (5 * MINUTE, HOUR, DAY)
) -> DataFrame:
    """Roll up valid candles to each interval in ``spans``, using one scan and one shuffle."""
    periods = [
        F.struct(
            F.lit(span // MINUTE).alias("span_minutes"),
            floor_time("window_start", span).alias("period_start"),
        )
        for span in spans
    ]
    with_periods = candles.filter(is_valid_candle()).select(
        "*", F.inline(F.array(*periods))
    )
    return combine_candles(with_periods, ["span_minutes", "symbol", "period_start"])


def fill_gaps(candles: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Forward-fill the close over missing minutes between candles at most ``max_gap`` apart.

    Longer gaps are treated as outages rather than low activity and are left unfilled.
    """
    with_next = add_running_aggregates(
        candles.filter(is_finite("close")),
        keys=["symbol"],
        order=["window_start"],
        slice_by=floor_time("window_start", DAY),
        next=next_row("window_start"),
    )
    start = F.unix_micros("window_start")
    next_start = F.unix_micros("next.window_start")
    fill_end = F.when(
        next_start - start <= to_micros(max_gap), next_start - 1
    ).otherwise(start)
    minutes = F.sequence(start, fill_end, F.lit(to_micros(MINUTE)))
    is_filled = F.col("minute") > start
    return with_next.withColumn("minute", F.explode(minutes)).select(
        "symbol",
        F.timestamp_micros("minute").alias("window_start"),
        "close",
        F.when(is_filled, 0.0).otherwise(F.col("volume")).alias("volume"),
        F.when(is_filled, 0).otherwise(F.col("trade_count")).alias("trade_count"),
        is_filled.alias("filled"),
    )
