"""Tests for candle aggregation and anomaly detection, using synthetic trades."""

from collections import defaultdict
from itertools import permutations
from math import fsum
from operator import itemgetter
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    assert_same_rows,
    time_at,
    collect_rows,
    make_trade,
    make_trades_df,
    collect_sorted_values,
)
from wickline.functions.times import EPOCH, MINUTE, SECOND
from wickline.operators.anomalies import AnomalyDetector, build_anomalies, score_windows
from wickline.operators.candles import build_candles, build_partial_candles
from wickline.operators.windows import BLOCK_WINDOWS, TimeWindows

FIVE_MINUTES = TimeWindows(5 * MINUTE, 5 * MINUTE)


def make_trades_with_sizes(spark, sizes: list[float], seconds_apart: float = 1):
    rows = (
        make_trade(f"t{n}", n * seconds_apart, price=size)
        for n, size in enumerate(sizes)
    )
    return make_trades_df(spark, rows)


def test_candle_aggregates_one_minute_of_trades(spark):
    trades = [
        make_trade("a", 0, price=20.0, quantity=1.0),
        make_trade("b", 15, price=26.0, quantity=3.0, side="SELL"),
        make_trade("c", 30, price=14.0, quantity=2.0, side="unknown"),
        make_trade("d", 59.999, price=17.0, quantity=2.0),
    ]
    prices = {"open": 20.0, "high": 26.0, "low": 14.0, "close": 17.0, "vwap": 20.0}
    totals = {"volume": 8.0, "buy_volume": 3.0, "sell_volume": 3.0, "trade_count": 4}
    window = {"symbol": "BTC-USD", "window_start": START, "window_end": time_at(60)}
    assert collect_rows(build_candles(make_trades_df(spark, trades))) == [
        window | prices | totals
    ]


def test_trade_id_breaks_open_and_close_ties_regardless_of_arrival_order(spark):
    price_by_id = {"k:10": 1.0, "k:2": 2.0, "k:9": 3.0}
    trades = [
        make_trade(trade_id, symbol=f"S{index}", price=price_by_id[trade_id])
        for index, arrival_order in enumerate(permutations(price_by_id))
        for trade_id in arrival_order
    ]
    assert (
        collect_sorted_values(
            build_candles(make_trades_df(spark, trades)), "open", "close"
        )
        == [(1.0, 3.0)] * 6
    )


def test_window_end_is_exclusive_and_zero_volume_vwap_falls_back_to_close(spark):
    trades = [
        make_trade("a", 0, quantity=0.0),
        make_trade("b", 9, price=7.0, quantity=0.0),
        make_trade("c", 60),
    ]
    candles = build_candles(make_trades_df(spark, trades))
    assert collect_sorted_values(candles, "window_start", "vwap") == [
        (START, 7.0),
        (time_at(60), 100.0),
    ]


def test_window_length_need_not_be_a_multiple_of_slide(spark):
    times = range(0, 200, 7)
    trades = make_trades_df(
        spark, (make_trade(f"t{seconds}", seconds) for seconds in times)
    )
    candles = build_candles(trades, TimeWindows(90 * SECOND, MINUTE))
    assert collect_sorted_values(candles, "window_start", "trade_count") == [
        (time_at(start), sum(start <= seconds < start + 90 for seconds in times))
        for start in range(-60, 200, 60)
    ]


@pytest.mark.parametrize("length, slide", [(300, 60), (90, 60), (50, 7)])
def test_sliding_candles_count_each_trade_once_across_blocks(
    sliced_spark, length, slide
):
    # Synthetic trades before and after the epoch, with null symbols, null sides and duplicate IDs.
    max_offset = 2 * BLOCK_WINDOWS * length
    times = [
        *range(-max_offset, max_offset, 43),
        *range(-max_offset, max_offset, 5 * slide),
    ]
    trades = [
        make_trade(
            f"t{n % 50}",
            trade_ts=1000 * seconds,
            symbol=("A", "", None)[n % 3],
            side=("BUY", "SELL", None, "buy")[n % 4],
            price=1.0 + n % 11,
            quantity=float(n % 5),
        )
        for n, seconds in enumerate(times)
    ]
    trades += trades[::9]
    trades_by_window = defaultdict(list)
    for row in sorted(trades, key=itemgetter("trade_ts", "trade_id", "price")):
        seconds = row["trade_ts"] // 1000
        for start in range(seconds - seconds % slide, seconds - length, -slide):
            trades_by_window[row["symbol"], start].append(row)

    def build_expected_candle(symbol: str | None, start: int) -> dict:
        rows = trades_by_window[symbol, start]
        prices = [row["price"] for row in rows]
        volume = sum(row["quantity"] for row in rows)
        turnover = sum(row["price"] * row["quantity"] for row in rows)
        return {
            "symbol": symbol,
            "window_start": time_at(start, EPOCH),
            "window_end": time_at(start + length, EPOCH),
            **{
                "open": prices[0],
                "high": max(prices),
                "low": min(prices),
                "close": prices[-1],
            },
            "volume": volume,
            "buy_volume": fsum(row["quantity"] for row in rows if row["side"] == "BUY"),
            "sell_volume": fsum(
                row["quantity"] for row in rows if row["side"] == "SELL"
            ),
            "vwap": turnover / volume if volume else prices[-1],
            "trade_count": len(rows),
        }

    trades_df = make_trades_df(sliced_spark, trades)
    null_time_df = trades_df.withColumn("event_time", F.lit(None).cast("timestamp"))
    candles = build_candles(
        trades_df.union(null_time_df), TimeWindows(length * SECOND, slide * SECOND)
    )
    assert_same_rows(candles, [build_expected_candle(*key) for key in trades_by_window])


def test_partial_sliding_candles_retain_first_and_last_ticks_for_merging(spark):
    trades = [
        make_trade("b", price=2.0),
        make_trade("a", price=1.0),
        make_trade("c", 70, price=3.0),
    ]
    partial_candles = build_partial_candles(
        make_trades_df(spark, trades), TimeWindows(2 * MINUTE, MINUTE)
    )
    (candle,) = collect_rows(partial_candles.filter("trade_count = 3"))
    assert candle["first"] == {"event_time": START, "trade_id": "a", "price": 1.0}
    assert candle["last"] == {"event_time": time_at(70), "trade_id": "c", "price": 3.0}


def test_outlier_trade_flags_every_window_containing_it(spark):
    sizes = [50.0 + n % 3 for n in range(19)] + [4000.0]
    stats = {"value": 4000.0, "mean": fmean(sizes), "stddev": stdev(sizes)}
    stats |= {
        "zscore": (4000 - fmean(sizes)) / stdev(sizes),
        "metric": "max_trade_notional",
    }
    expected = [
        {
            "symbol": "BTC-USD",
            "window_start": time_at(start),
            "window_end": time_at(start + 300),
            **stats,
        }
        for start in range(-240, 1, 60)
    ]
    assert_same_rows(build_anomalies(make_trades_with_sizes(spark, sizes)), expected)


@pytest.mark.parametrize(
    "sizes",
    [[50.0] * 18 + [4000.0], [0.1] * 30, [4000.0] * 29 + [0.1], [4000.0]],
    ids=["one trade too few", "all equal", "unusually small", "single"],
)
def test_no_anomalies_with_too_few_trades_or_no_high_outlier(spark, sizes):
    assert build_anomalies(make_trades_with_sizes(spark, sizes)).count() == 0


def test_threshold_and_min_trades_are_configurable(spark):
    trades = make_trades_with_sizes(spark, [8.0, 9.0, 7.0, 600.0])
    assert build_anomalies(trades, AnomalyDetector(FIVE_MINUTES, 1.4, 4)).count() == 1
    assert build_anomalies(trades, AnomalyDetector(FIVE_MINUTES, 1.5, 4)).count() == 0


def test_stddev_is_numerically_stable_when_merging_panes(spark):
    sizes = [1e9 + (n * n) % 7 for n in range(60)]
    scored = score_windows(
        make_trades_with_sizes(spark, sizes, seconds_apart=5), AnomalyDetector().windows
    )
    (actual_stddev,) = collect_sorted_values(
        scored.filter("trade_count = 60"), "stddev"
    )
    assert actual_stddev == pytest.approx(stdev(sizes), rel=1e-6)
