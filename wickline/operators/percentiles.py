"""Exact and approximate discrete percentiles per key, without interpolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.scans import running_sum, add_running_aggregates

PERCENTILES = (50, 95, 99)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percents: Sequence[int] = PERCENTILES,
    **count_conditions: Column,
) -> DataFrame:
    """Compute ``samples``, percentiles (``p50`` etc.) and ``max`` of the non-null values per key.

    Percentile p is the value at zero-based position p/100 * (samples - 1), rounded half to even.
    Equal values are counted before the shuffle and distinct values are ranked in slices, so no
    task has to hold all of a key's values. Each entry in ``count_conditions`` adds a count of
    the rows matching a predicate on ``value_column``.
    """
    histogram = df.groupBy(*keys, value_column).agg(
        F.count("*").alias("_rows"), F.count(value_column).alias("_values")
    )
    rank = running_sum("_values")
    ranked = add_running_aggregates(
        histogram, keys, [value_column], _reached=rank, _samples=rank.overall()
    )

    def percentile(percent: int) -> Column:
        position = F.bround((F.col("_samples") - 1) * percent / 100)
        return F.min(F.when(F.col("_reached") > position, F.col(value_column))).alias(
            f"p{percent}"
        )

    return ranked.groupBy(*keys).agg(
        *(
            F.sum(F.when(condition, F.col("_rows")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.sum("_values").alias("samples"),
        *map(percentile, percents),
        F.max(value_column).alias("max"),
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percents: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Approximate `exact_percentiles` in one pass, with relative error at most ``rank_error``."""
    fractions = [percent / 100 for percent in percents]
    aggregated = df.groupBy(*keys).agg(
        F.count(value_column).alias("samples"),
        F.percentile_approx(value_column, fractions, round(1 / rank_error)).alias(
            "_picked"
        ),
        F.max(value_column).alias("max"),
    )
    percentile_columns = [
        F.col("_picked")[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    ]
    return aggregated.select(*keys, "samples", *percentile_columns, "max")
