"""Check jobs with no plain SQL equivalent against reference implementations and error bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import cycle
from random import Random
from statistics import fmean, stdev

import pytest

from tests.support import (
    START,
    assert_same_rows,
    time_at,
    make_candle,
    make_df,
    group_rows,
    to_epoch_millis,
    make_trade,
    make_trades_df,
    collect_sorted_values,
)
from wickline.analytics.clipping import find_clipped_outliers
from wickline.analytics.valuation import asset_usd_rates
from wickline.plans.statements import expand_includes
from wickline.reports.lake import drain_throughput, summarize_writes
from wickline.schemas import (
    CANDLE,
    TIMESTAMP,
    LOG_LINE,
    PUBLISH_LOG_ENTRY,
    STORED_CANDLE,
    LONG,
    struct_of,
)
from wickline.serving.api import chart_candles
from wickline.serving.charts import advance_charts

CLOSES = expand_includes(
    "SELECT symbol, window_start, close FROM {{positive_closes}} ORDER BY window_start"
)


def test_smoothed_close_matches_ema_recurrence(folder):
    expected = folder.query(CLOSES)
    for series in group_rows(expected, "symbol").values():
        for span in (12, 26):
            ema, alpha = series[0]["close"], 2 / (span + 1)
            for row in series:
                ema = row[f"ema_{span}"] = alpha * row["close"] + (1 - alpha) * ema
    assert_same_rows(folder.run("smoothed_close"), expected)


def reference_clipped_outliers(trades: list[dict]) -> list[dict]:
    outliers = []
    for remaining in group_rows(trades, "symbol", "window_start").values():
        for round_no in range(1, 11):
            notionals = [row["notional"] for row in remaining]
            if len(notionals) < 20 or min(notionals) == max(notionals):
                break
            mean, stddev = fmean(notionals), stdev(notionals)
            remaining = [
                {**row, "zscore": (row["notional"] - mean) / stddev}
                for row in remaining
            ]
            outliers += [
                {**row, "round_no": round_no} for row in remaining if row["zscore"] >= 3
            ]
            remaining = [row for row in remaining if row["zscore"] < 3]
    return outliers


def test_sigma_clipping_matches_reference(folder):
    sql = """
        SELECT trade_id, symbol, time_bucket(INTERVAL 5 MINUTE, minute) AS window_start, notional
        FROM {{past_trades}}
    """
    expected = reference_clipped_outliers(folder.query(expand_includes(sql)))
    assert bool(expected) == (folder.kind != "empty")
    assert_same_rows(folder.run("clipped_outlier_trades"), expected)


@pytest.mark.parametrize("largest_local_group", [100_000, 35])
def test_sigma_clipping_stops_after_ten_rounds_regardless_of_group_size(
    spark, largest_local_group
):
    notionals = {
        "LADDER-USD": [1 + n / 100 for n in range(30)]
        + [100.0**n for n in range(1, 13)],
        "FLAT-USD": [2.0] * 40 + [500.0],
        "SMALL-USD": [1 + n / 100 for n in range(19)] + [90.0, 9000.0, 900_000.0],
    }
    rows = [
        {
            "trade_id": f"{symbol}{n}",
            "symbol": symbol,
            "window_start": START,
            "notional": notional,
        }
        for symbol in notionals
        for n, notional in enumerate(notionals[symbol])
    ]
    trades_df = make_trades_df(
        spark, (make_trade(**row, price=1.0, quantity=row["notional"]) for row in rows)
    )
    expected = reference_clipped_outliers(rows)
    assert Counter(row["symbol"] for row in expected)["LADDER-USD"] == 10
    assert_same_rows(
        find_clipped_outliers(trades_df, largest_local_group=largest_local_group),
        expected,
    )


def reference_usd_rates(closes: dict[str, float]) -> list[dict]:
    edges = []
    for symbol in sorted(closes):
        assets = symbol.split("-")
        if len(assets) == len(set(assets) - {""}) == 2:
            edges.append((*assets, symbol, closes[symbol]))
            edges.append((*reversed(assets), symbol, 1 / closes[symbol]))
    visited, hops = {"USD": (0, None, 1.0)}, 0
    while frontier := {asset for asset in visited if visited[asset][0] == hops}:
        hops += 1
        for asset, neighbor, symbol, price in edges:
            if neighbor in frontier:
                visited.setdefault(asset, (hops, symbol, visited[neighbor][2] * price))
    return [
        dict(
            zip(
                ("asset", "hops", "via_symbol", "usd_rate"),
                (name, *visited.get(name, [None] * 3)),
            )
        )
        for name in {edge[0] for edge in edges}
    ]


def test_usd_rates_use_shortest_conversion_paths(folder):
    latest_closes = {row["symbol"]: row["close"] for row in folder.query(CLOSES)}
    assert_same_rows(folder.run("asset_usd_rates"), reference_usd_rates(latest_closes))


@pytest.mark.parametrize("anchor", ["USD", "EUR"])
def test_usd_rates_handle_long_or_missing_conversion_paths(spark, anchor):
    closes = {f"A0-{anchor}": 2.0, **{f"A{n + 1}-A{n}": 1.5 + n for n in range(7)}}
    candles_df = make_df(
        spark,
        (make_candle(symbol, 0, closes[symbol]) for symbol in closes),
        STORED_CANDLE,
    )
    assert_same_rows(asset_usd_rates(candles_df), reference_usd_rates(closes))


def reference_charts(
    stored_candles: list[dict], updates: list[dict], bars: int
) -> list[dict]:
    charts = {
        symbol: rows[-bars:]
        for symbol, rows in group_rows(stored_candles, "symbol").items()
    }
    for row in updates:
        chart = charts.setdefault(row["symbol"], [])
        epoch_seconds = [int(bar["window_start"].timestamp()) for bar in [*chart, row]]
        index = epoch_seconds.index(epoch_seconds[-1])
        chart[index : index + 1] = [row]
        del chart[:-bars]
    return [
        {"row_no": row_no, **{name: bar[name] for name in CANDLE.names}}
        for chart in charts.values()
        for row_no, bar in enumerate(chart, start=1)
    ]


def test_live_charts_match_sequential_frame_updates(folder):
    stored_candles = folder.query("FROM candles ORDER BY window_start")
    sql = "FROM {{usable_frames}} WHERE kind = 'candle' ORDER BY received_at, frame_id"
    expected = reference_charts(
        stored_candles, folder.query(expand_includes(sql)), bars=300
    )
    assert_same_rows(folder.run("live_candle_buffer"), expected)


def test_short_charts_handle_bars_evicted_and_reinserted_within_a_minute(spark):
    session, rng = spark.newSession(), Random(2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    symbols = [f"S{index}" for index in range(300)]
    # The first two stored candles start in the same second, so an update could match either.
    stored_candles = [
        make_candle(symbol, minute)
        for symbol in symbols[50:]
        for minute in (0, 0.01, 1)
    ]
    updates = [
        make_candle(
            symbol,
            rng.randrange(num_windows),
            float(n),
            received_at=time_at(n // 2 * 9),
            frame_id=n,
        )
        for symbol, num_windows in zip(symbols, cycle([2, 3, 4, 6]))
        for n in range(rng.randrange(25))
    ]
    charts_df = chart_candles(make_df(session, stored_candles, CANDLE), bars=3)
    updates_df = make_df(
        session, updates, struct_of(CANDLE, received_at=TIMESTAMP, frame_id=LONG)
    )
    expected = reference_charts(stored_candles, updates, bars=3)
    assert_same_rows(advance_charts(charts_df, updates_df, bars=3), expected)


def assert_approx_percentiles(
    samples: list[dict], count: int, percentiles: list[float], max_value: float
) -> None:
    values = sorted(row["value"] for row in samples)
    assert (count, max_value) == (len(values), values[-1])
    assert percentiles == sorted(percentiles) and set(percentiles) <= set(values)
    for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
        assert bisect_right(values, value) / count >= quantile - 0.001
        assert bisect_left(values, value) / count <= quantile + 0.001


def test_approx_latency_percentiles_are_within_rank_error_bound(folder):
    sql = """
        SELECT exchange, time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour_start,
            epoch_us(kafka_timestamp) // 1000 - trade_ts AS value
        FROM {{decoded_messages}}
        WHERE trade_id IS NOT NULL AND exchange IS NOT NULL AND trade_ts IS NOT NULL
    """
    exact = group_rows(folder.query(expand_includes(sql)), "exchange", "hour_start")
    for row in folder.run("approx_latency_percentiles").to_pylist():
        exchange, hour, count, *percentiles, max_value = row.values()
        assert_approx_percentiles(
            exact.pop((exchange, hour)), count, percentiles, max_value
        )
    assert not exact


def test_approx_notional_quantiles_are_within_rank_error_bound(folder):
    sql = expand_includes("SELECT symbol, notional AS value FROM {{past_trades}}")
    exact = group_rows(folder.query(sql), "symbol")
    for row in folder.run("approx_notional_quantiles").to_pylist():
        symbol, count, *percentiles, max_value = row.values()
        assert_approx_percentiles(exact.pop(symbol), count, percentiles, max_value)
    assert not exact


def test_approx_distinct_trade_counts_are_within_tolerance(folder):
    sql = """
        SELECT symbol, period, count(*) AS row_count, count(DISTINCT trade_id) AS trades
        FROM raw_trades, unnest([strftime(event_time, '%Y-%m-%d'), 'all']) AS periods(period)
        WHERE event_time IS NOT NULL GROUP BY ALL
    """
    exact = group_rows(folder.query(sql), "symbol", "period")
    for row in folder.run("approx_distinct_trades").to_pylist():
        (expected,) = exact.pop((row["symbol"], row["period"]))
        assert row["row_count"] == expected["row_count"]
        assert row["approx_trades"] == pytest.approx(
            expected["trades"], rel=0.05, abs=3
        )
    assert not exact


def test_all_hot_keys_are_detected_with_counts_within_tolerance(folder):
    keyed_messages = folder.query(
        "SELECT msg_key FROM trade_topic WHERE msg_key IS NOT NULL"
    )
    counts = Counter(row["msg_key"] for row in keyed_messages)
    total = len(keyed_messages)
    hot_keys = {
        row["msg_key"]: row for row in folder.run("approx_hot_keys").to_pylist()
    }
    assert {key for key in counts if counts[key] >= 0.01 * total} <= set(hot_keys)
    for key, row in hot_keys.items():
        assert row["total_messages"] == total and counts[key] >= 0.008 * total
        assert abs(row["approx_messages"] - counts[key]) <= 0.002 * total


def test_negative_record_count_delays_drain_and_reduces_total(spark):
    def make_add_log_line(second: int, num_records: int) -> dict:
        stats = json.dumps({"numRecords": num_records})
        action = {
            "add": {
                "path": "a",
                "modificationTime": to_epoch_millis(time_at(second)),
                "stats": stats,
            }
        }
        return {
            "table_path": "t",
            "file_name": f"{second:020d}.json",
            "line": json.dumps(action),
        }

    commit_log_df = make_df(
        spark, map(make_add_log_line, range(1, 6), [2, -3, 5, -9, 1]), LOG_LINE
    )
    publish_log = [
        {
            "run_id": message_count,
            "run_mode": "throughput",
            "table_path": "t",
            "sent_at": time_at(start),
        }
        for message_count, start in {2: 0, 3: 0, 5: 2, 6: 0}.items()
        for _ in range(message_count)
    ]
    throughput_df = drain_throughput(
        make_df(spark, publish_log, PUBLISH_LOG_ENTRY), commit_log_df
    )
    assert collect_sorted_values(
        throughput_df, "run_id", "processed_records", "drained", "elapsed_seconds"
    ) == [
        (2, 2, True, 1),
        (3, 4, True, 3),
        (5, 5, True, 1),
        (6, -4, False, 5),
    ]
    assert collect_sorted_values(summarize_writes(commit_log_df), "total_records") == [
        -4
    ]
