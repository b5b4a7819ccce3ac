"""Multivariate outlier scores for candles, based on range, volume, trade count and imbalance."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import all_of, is_non_negative, is_positive
from wickline.operators.candles import PRICE_COLUMNS, VOLUME_COLUMNS
from wickline.operators.joins import lookup_join
from wickline.storage import checkpoint_to_shared_dir

# Weight of the pooled prior in each symbol's statistics, as an equivalent number of candles.
PRIOR_CANDLES = 2
# Four normally distributed features exceed this distance once in 10,000 candles.
OUTLIER_SCORE_THRESHOLD = 4.85
# Shrinkage toward the identity matrix, which keeps the correlation matrix invertible.
SHRINKAGE = 0.05

FEATURES = ("range", "volume", "trade_count", "imbalance")
# Smaller standard deviations are rounding error and are treated as zero.
_ROUNDING_TOLERANCE = 1e-6
_FEATURE_PAIRS = list(combinations(range(len(FEATURES)), 2))


def score_candles(candles: DataFrame, history: DataFrame) -> DataFrame:
    """Score each candle by its Mahalanobis distance from its symbol's baseline in ``history``.

    Means and variances are estimated per symbol and shrunk toward the pooled statistics. Symbols
    without history use the pooled statistics alone. Correlations are estimated over all symbols,
    so a combination such as high volume from few trades can be an outlier even if no single
    feature is extreme. ``main_feature`` is the one with the largest absolute z-score. Only candles
    with invalid values have no score; they are not flagged, and ``unscored_reason`` says why.
    """
    symbol_stats = checkpoint_to_shared_dir(_compute_symbol_stats(history))
    num_symbols, whitening = _compute_whitening_matrix(symbol_stats)
    candle_features = candles.select(
        "symbol",
        "window_start",
        _build_feature_array().alias("features"),
        _unscorable_reason().alias("unscored_reason"),
    )
    with_stats = lookup_join(
        candle_features, symbol_stats.drop("links"), ["symbol"], num_symbols, "left"
    )

    standardized = {
        name: _standardize_feature(index, *pooled)
        for index, (name, pooled) in enumerate(
            zip(FEATURES, _compute_pooled_stats(symbol_stats))
        )
    }
    z_scores = [F.col(name) for name in FEATURES]
    distance = F.sqrt(sum(_dot(weights, z_scores) ** 2 for weights in whitening))
    max_abs_z_score = F.greatest(*map(F.abs, FEATURES))
    main_feature = F.coalesce(
        *(F.when(F.abs(name) == max_abs_z_score, name) for name in FEATURES)
    )
    scorable = F.isnotnull("features")
    scored = with_stats.withColumns(standardized).select(
        "symbol",
        "window_start",
        F.when(scorable, distance).alias("score"),
        F.when(scorable, main_feature).alias("main_feature"),
        "unscored_reason",
    )
    return scored.withColumn(
        "flagged", (F.col("score") >= OUTLIER_SCORE_THRESHOLD).eqNullSafe(True)
    )


def _unscorable_reason() -> Column:
    """Return the reason a candle can't be scored, or null if it can."""
    return (
        F.when(~all_of(map(is_positive, PRICE_COLUMNS)), "impossible_price")
        .when(~all_of(map(is_non_negative, VOLUME_COLUMNS)), "impossible_volume")
        .when(F.col("trade_count") < 0, "impossible_trade_count")
    )


def _build_feature_array() -> Column:
    """Build the `FEATURES` array, log-transforming skewed features; null for an invalid candle."""
    range_bps = F.least(
        F.abs(F.col("high") - F.col("low")) / F.col("close") * 10_000, F.lit(1e300)
    )
    buy_volume = F.col("buy_volume")
    sell_volume = F.col("sell_volume")
    imbalance = F.zeroifnull(
        F.try_divide(
            buy_volume - sell_volume, F.greatest("volume", buy_volume, sell_volume)
        )
    )
    values = F.array(
        F.log1p(range_bps), F.log1p("volume"), F.log1p("trade_count"), imbalance
    )
    return F.when(_unscorable_reason().isNull(), values)


def _compute_symbol_stats(history: DataFrame) -> DataFrame:
    """Compute feature means, standard deviations and pairwise correlations per symbol."""
    values = [F.col("features")[i] for i in range(len(FEATURES))]
    stddevs = [
        F.when(F.min(value) < F.max(value), F.stddev_pop(value)) for value in values
    ]
    correlations = [
        F.try_divide(F.covar_pop(values[i], values[j]), stddevs[i] * stddevs[j])
        for i, j in _FEATURE_PAIRS
    ]
    return (
        history.select("symbol", _build_feature_array().alias("features"))
        .filter(F.isnotnull("features"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, values)).alias("means"),
            F.array(*stddevs).alias("spreads"),
            F.array(*correlations).alias("links"),
        )
    )


def _compute_pooled_stats(symbol_stats: DataFrame) -> list[tuple[float, float]]:
    """Return each feature's mean and variance over all candles, or zeros if there are none."""

    def weighted_mean(value: Column) -> Column:
        return F.zeroifnull(F.sum(value * F.col("size")) / F.sum("size"))

    moments = []
    for index in range(len(FEATURES)):
        mean, stddev = F.col("means")[index], F.zeroifnull(F.col("spreads")[index])
        moments.append(F.array(weighted_mean(mean), weighted_mean(mean**2 + stddev**2)))
    return [
        (mean, max(mean_square - mean**2, 0))
        for mean, mean_square in symbol_stats.agg(*moments).first()
    ]


def _standardize_feature(
    index: int, pooled_mean: float, pooled_variance: float
) -> Column:
    """Return a feature's z-score under its symbol's shrunk statistics, or 0 if it is constant."""
    pooled_weight = PRIOR_CANDLES / (F.zeroifnull("size") + PRIOR_CANDLES)

    def shrink(symbol_stat: Column, pooled_stat: float) -> Column:
        return (1 - pooled_weight) * F.zeroifnull(
            symbol_stat
        ) + pooled_weight * pooled_stat

    stddev = F.sqrt(shrink(F.col("spreads")[index] ** 2, pooled_variance))
    deviation = F.col("features")[index] - shrink(F.col("means")[index], pooled_mean)
    return F.when(stddev > _ROUNDING_TOLERANCE, deviation / stddev).otherwise(0.0)


def _compute_whitening_matrix(symbol_stats: DataFrame) -> tuple[int, list[list[float]]]:
    """Return the number of symbols and the matrix that decorrelates the standardized features."""
    weighted_correlations = [
        F.sum(F.nanvl(F.col("links")[index], F.lit(0.0)) * F.col("size"))
        / F.sum("size")
        for index in range(len(_FEATURE_PAIRS))
    ]
    num_symbols, *coefficients = symbol_stats.agg(
        F.count("*"), *map(F.zeroifnull, weighted_correlations)
    ).first()
    correlation = np.eye(len(FEATURES))
    for (i, j), coefficient in zip(_FEATURE_PAIRS, coefficients):
        correlation[i, j] = correlation[j, i] = coefficient * (1 - SHRINKAGE)
    return num_symbols, np.linalg.inv(np.linalg.cholesky(correlation)).tolist()


def _dot(weights: Sequence[float], values: Sequence[Column]) -> Column:
    return sum(weight * value for weight, value in zip(weights, values))
