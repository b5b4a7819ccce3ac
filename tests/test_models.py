"""Check the ML models for accuracy on held-out data and for data leakage."""

import math
from datetime import UTC, datetime
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    time_at,
    make_candle,
    make_df,
    group_rows,
    collect_rows,
    make_trade,
    make_trades_df,
    collect_sorted_values,
)
from wickline.models.markets import cluster_markets
from wickline.models.scores import score_candles
from wickline.models.sides import infer_sides
from wickline.models.volume import forecast_volume
from wickline.plans.catalog import JOBS
from wickline.plans.statements import expand_includes
from wickline.schemas import STORED_CANDLE


def test_forecast_covers_candles_with_history_from_cutoff_onward(folder):
    series = folder.query("""
        SELECT symbol, window_start, ln(volume) AS log_volume FROM candles
        WHERE isfinite(volume) AND volume > 0 ORDER BY window_start
    """)
    expected = [
        {**row, "previous_log_volume": previous_row["log_volume"]}
        for rows in group_rows(series, "symbol").values()
        for previous_row, row in pairwise(rows)
        if row["window_start"] >= datetime(2025, 3, 7, tzinfo=UTC)
    ]
    actual = folder.run("forecast_volume")
    assert_same_rows(actual.drop_columns("predicted_log_volume"), expected)
    assert all(map(math.isfinite, actual["predicted_log_volume"].to_pylist()))


def test_forecast_beats_naive_baseline_on_held_out_rows(spark, large_dir):
    def rmse(prediction_col: str):
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("log_volume")) ** 2))

    forecast_df = JOBS["forecast_volume"](spark, large_dir)
    metrics_df = forecast_df.agg(
        F.count("*"), rmse("predicted_log_volume"), rmse("previous_log_volume")
    )
    row_count, model_rmse, baseline_rmse = metrics_df.first()
    assert row_count >= 1000 and model_rmse < 0.9 * baseline_rmse


def test_forecast_does_not_leak_current_or_future_candles(spark):
    rng = Random(1)
    history = [
        make_candle("A-USD", minute, volume=rng.uniform(1, 9)) for minute in range(300)
    ]
    perturbed_history = history[:250] + [
        {**row, "volume": 1e6} for row in history[250:]
    ]

    def predict(rows: list[dict]):
        forecast_df = forecast_volume(
            make_df(spark, rows, STORED_CANDLE), cut=time_at(60 * 200)
        )
        return forecast_df.filter(F.col("window_start") <= time_at(60 * 250)).drop(
            "log_volume"
        )

    assert_same_rows(predict(perturbed_history), predict(history))


def test_forecast_uses_same_fitting_method_for_any_training_size(spark):
    """Log volume grows linearly, which a fit captures immediately but a historical mean cannot."""
    rows = [
        make_candle("A-USD", minute, volume=math.exp(minute / 10))
        for minute in range(120)
    ]
    candles_df = make_df(spark, rows, STORED_CANDLE)
    for train_size, expected_change in [(0, 0), (1, 0.1), (99, 0.1), (101, 0.1)]:
        forecast_df = forecast_volume(candles_df, cut=time_at(60 * (train_size + 1)))
        changes_df = forecast_df.selectExpr(
            "round(predicted_log_volume - previous_log_volume, 6) AS c"
        )
        assert set(collect_sorted_values(changes_df, "c")) == {expected_change}


def test_sides_are_inferred_for_all_trades_outside_training_set(folder):
    sql = """
        SELECT trade_id, symbol, if(side IN ('BUY', 'SELL'), side, NULL) AS known_side,
            if(price > lag(price) OVER (PARTITION BY symbol ORDER BY event_time, trade_id),
                'BUY', 'SELL') AS tick_side
        FROM {{past_trades}}
        QUALIFY known_side IS NULL OR event_time >= '2025-03-09 00:00:00+00'
    """
    actual = folder.run("infer_taker_side")
    assert_same_rows(
        actual.drop_columns("predicted_side"), folder.query(expand_includes(sql))
    )
    assert set(actual["predicted_side"].to_pylist()) <= {"BUY", "SELL"}


def test_side_model_matches_or_beats_tick_rule_on_held_out_trades(spark, large_dir):
    def accuracy(prediction_col: str):
        return F.avg((F.col(prediction_col) == F.col("known_side")).cast("int"))

    sides_df = JOBS["infer_taker_side"](spark, large_dir)
    metrics_df = sides_df.agg(
        F.count("known_side"), accuracy("predicted_side"), accuracy("tick_side")
    )
    labeled_count, model_accuracy, tick_rule_accuracy = metrics_df.first()
    assert labeled_count >= 1000 and model_accuracy >= tick_rule_accuracy


def test_side_model_trains_only_on_trades_before_cutoff(spark):
    """Upticks are sells before the cutoff and buys after it, where most of the trades fall."""

    def get_side(index: int) -> str:
        return "SELL" if (index % 2 == 1) == (index < 100) else "BUY"

    rows = [
        make_trade(f"t{n:03}", n, price=100.0 + n % 2, side=get_side(n))
        for n in range(400)
    ]
    inferred_df = infer_sides(make_trades_df(spark, rows), cut=time_at(100)).filter(
        "trade_id < 't399'"
    )
    assert (
        inferred_df.count()
        == inferred_df.filter("predicted_side != known_side").count()
        == 299
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)


def test_market_clustering_converges_and_matches_or_beats_activity_quartiles(folder):
    sql = """
        SELECT symbol, ln(avg(trade_count)) AS activity, avg((high - low) / close) AS mean_range
        FROM {{sound_candles}} WHERE trade_count > 0 GROUP BY symbol HAVING count(*) >= 5
    """
    actual = folder.run("cluster_symbols").sort_by("symbol").sort_by("activity")
    assert_same_rows(
        actual.drop_columns("cluster_id"), folder.query(expand_includes(sql))
    )
    if folder.kind == "empty":
        return
    labels = actual["cluster_id"].to_numpy()
    points = np.column_stack([actual["activity"], actual["mean_range"]])
    points /= points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest_labels == labels) >= 0.95
    activity_quartiles = np.sort(np.arange(len(labels)) % 4)
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= within_cluster_sum_of_squares(points, activity_quartiles)


@pytest.mark.parametrize("trade_counts", [[5] * 20 + [6, 7, 8], [5] * 6, [5, 5, 9]])
def test_market_clustering_uses_at_least_as_many_clusters_as_distinct_points(
    spark, trade_counts
):
    rows = [
        make_candle(f"S{index}", minute, trade_count=count)
        for index, count in enumerate(trade_counts)
        for minute in range(5)
    ]
    cluster_ids = set(
        collect_sorted_values(
            cluster_markets(make_df(spark, rows, STORED_CANDLE)), "cluster_id"
        )
    )
    assert cluster_ids <= {0, 1, 2, 3} and len(cluster_ids) >= len(set(trade_counts))


def test_market_clustering_raises_if_not_converged(spark, edge_dir, monkeypatch):
    monkeypatch.setattr("wickline.models.markets.MAX_STEPS", 2)
    monkeypatch.setattr("wickline.models.markets.SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="not settled"):
        JOBS["cluster_symbols"](spark, edge_dir)


def test_valid_candles_get_finite_score_and_invalid_candles_get_reason(folder):
    actual = folder.run("learned_anomaly_scores")
    key_cols = ["symbol", "window_start"]
    assert_same_rows(
        actual.select(key_cols),
        folder.query("SELECT symbol, window_start FROM candles"),
    )
    scored = actual.filter(actual["score"].is_valid())
    valid_candles_sql = (
        "SELECT symbol, window_start FROM {{sound_candles}} WHERE trade_count >= 0"
    )
    assert_same_rows(
        scored.select(key_cols), folder.query(expand_includes(valid_candles_sql))
    )
    assert all(0 <= score < math.inf for score in scored["score"].to_pylist())
    assert actual["unscored_reason"].is_null() == actual["score"].is_valid()
    assert sum(actual["flagged"].to_pylist()) <= 0.02 * len(actual)


def test_zero_volume_candles_and_new_symbols_are_scored_even_without_history(spark):
    empty_candle = make_candle(
        "A", 9, volume=0.0, buy_volume=0.0, sell_volume=0.0, trade_count=0
    )
    candles_df = make_df(
        spark,
        [empty_candle, make_candle("NEW", 9), make_candle("B", 9, math.nan)],
        STORED_CANDLE,
    )
    for history in ([], [make_candle("A", n, volume=3.0 + n) for n in range(3)]):
        scored_df = score_candles(candles_df, make_df(spark, history, STORED_CANDLE))
        assert collect_sorted_values(
            scored_df.filter("score BETWEEN 0 AND 100"), "symbol"
        ) == ["A", "NEW"]
        assert collect_sorted_values(
            scored_df.filter("score IS NULL"), "unscored_reason"
        ) == ["impossible_price"]


def test_scoring_flags_multivariate_outlier_with_no_extreme_feature(spark):
    rng = Random(3)

    def make_random_candle(
        minute: int, log_volume: float, log_count_scale: float
    ) -> dict:
        volume = math.exp(log_volume)
        buy_ratio = rng.uniform(0.4, 0.6)
        side_volumes = {
            "buy_volume": volume * buy_ratio,
            "sell_volume": volume * (1 - buy_ratio),
        }
        count = round(1000 * math.exp(log_count_scale))
        high = 10 + rng.uniform(0.1, 0.2)
        return make_candle(
            "A-USD", minute, high=high, volume=volume, trade_count=count, **side_volumes
        )

    levels = [rng.gauss(0, 1) for _ in range(700)]
    inliers = [
        make_random_candle(n, level, level + rng.gauss(0, 0.1))
        for n, level in enumerate(levels)
    ]
    held_out = [
        *inliers[500:],
        make_random_candle(700, 2, -2),
        {**inliers[0], "symbol": "NEW-USD"},
    ]
    history_df = make_df(spark, inliers[:500], STORED_CANDLE)
    scored_df = score_candles(make_df(spark, held_out, STORED_CANDLE), history_df)
    assert collect_sorted_values(scored_df.filter("flagged"), "window_start") == [
        time_at(60 * 700)
    ]
    assert all(math.isfinite(row["score"]) for row in collect_rows(scored_df))
