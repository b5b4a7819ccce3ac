"""Forecast each candle's volume from its symbol's history, as a baseline for live activity."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import is_positive
from wickline.functions.times import DAY, floor_time, to_micros, micros_between
from wickline.operators.scans import (
    add_exponential_moving_averages,
    previous_row,
    running_sum,
    add_running_aggregates,
)
from wickline.storage import checkpoint_to_shared_dir

# L2 regularization strength, as an equivalent number of candles. It limits overfitting on small
# training sets and has less effect as they grow.
PRIOR_ROWS = 10

_SMOOTHING_SPANS = {"recent": 5, "usual": 30}


def forecast_volume(candles: DataFrame, cut: datetime) -> DataFrame:
    """Fit on the candles before ``cut`` and predict the log volume of those at or after it.

    A single linear model covers all symbols. It predicts the change from the previous candle, with
    volume features relative to that candle, so it applies to new symbols and those of any size.
    Without training data, it predicts no change.
    """
    examples = checkpoint_to_shared_dir(_add_lagged_averages(candles))
    predicted_change = _fit_change_model(examples.filter(F.col("window_start") < cut))
    return examples.filter(F.col("window_start") >= cut).select(
        "symbol",
        "window_start",
        "log_volume",
        "previous_log_volume",
        (F.col("previous_log_volume") + predicted_change).alias("predicted_log_volume"),
    )


def _add_lagged_averages(candles: DataFrame) -> DataFrame:
    """Add log volume averages over preceding candles only, dropping each symbol's first candle."""
    series = candles.filter(is_positive("volume")).select(
        "symbol", "window_start", F.log("volume").alias("log_volume")
    )
    with_aggregates = add_running_aggregates(
        series,
        keys=["symbol"],
        order=["window_start"],
        slice_by=floor_time("window_start", DAY),
        previous=previous_row("window_start", "log_volume"),
        step=running_sum(F.lit(1)).before(),
        total=running_sum("log_volume").before(),
    )
    with_previous = with_aggregates.filter(F.isnotnull("previous")).select(
        *series.columns,
        "step",
        F.col("previous.window_start").alias("previous_start"),
        F.col("previous.log_volume").alias("previous_log_volume"),
        (F.col("total") / F.col("step")).alias("lifelong"),
    )
    return add_exponential_moving_averages(
        with_previous, ["symbol"], "step", "previous_log_volume", _SMOOTHING_SPANS
    )


def _build_features() -> list[Column]:
    """Build mean-reversion features and cyclical time of day for this and the previous candle."""
    reversion_features = [
        F.col(name) - F.col("previous_log_volume")
        for name in (*_SMOOTHING_SPANS, "lifelong")
    ]
    phases = [
        micros_between(floor_time(time_column, DAY), time_column)
        * (2 * math.pi / to_micros(DAY))
        for time_column in ("window_start", "previous_start")
    ]
    return [*reversion_features, *map(F.sin, phases), *map(F.cos, phases)]


def _fit_change_model(training_df: DataFrame) -> Column:
    num_rows = training_df.count()
    if not num_rows:
        return F.lit(0.0)
    features = {
        f"feature_{index}": column for index, column in enumerate(_build_features())
    }
    change = F.col("log_volume") - F.col("previous_log_volume")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = assembler.transform(
        training_df.withColumns({**features, "label": change})
    )
    model = LinearRegression(solver="normal", regParam=PRIOR_ROWS / num_rows).fit(
        examples
    )
    terms = zip(model.coefficients.toArray().tolist(), features.values())
    return sum((weight * feature for weight, feature in terms), F.lit(model.intercept))
