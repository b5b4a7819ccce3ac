"""Mergeable summary statistics: count, mean, variance, minimum and maximum."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Column expressions for the summary statistics of a set of values.

    ``squares`` is the sum of squared deviations from the mean (M2). Raw sums of squares would be
    simpler to merge, but suffer catastrophic cancellation when values are large and close together.
    """

    size: Column
    mean: Column
    squares: Column
    low: Column
    high: Column

    @classmethod
    def of(cls, value: Column | str, window: WindowSpec | None = None) -> Moments:
        """Compute the moments of the non-null values in a group, or over ``window``."""
        count, mean, variance, low, high = (
            _apply_window(agg_fn(value), window)
            for agg_fn in (F.count, F.avg, F.var_pop, F.min, F.max)
        )
        return cls(count, mean, variance * count, low, high)

    @classmethod
    def unpack(cls, struct: Column | str) -> Moments:
        packed = F.col(struct) if isinstance(struct, str) else struct
        return cls(*(packed[name] for name in cls._fields))

    def pack(self) -> Column:
        return F.struct(
            *(column.alias(name) for name, column in self._asdict().items())
        )

    def pooled(self, window: WindowSpec | None = None) -> Moments:
        """Merge the partial moments in a group, or over ``window``.

        The between-group sum of squares, sum(size * (mean - pooled mean)**2), is a difference of
        two co-moments, which Spark accumulates stably and in the same pass as the pooled mean.
        """
        total = self.size * self.mean
        count = _apply_window(F.sum(self.size), window)
        mean = F.try_divide(_apply_window(F.sum(total), window), count)
        ss_between = _apply_window(
            F.regr_sxy(total, self.mean), window
        ) - mean * _apply_window(F.regr_sxy(self.size, self.mean), window)
        return Moments(
            count,
            mean,
            _apply_window(F.sum(self.squares), window)
            + F.greatest(ss_between, F.lit(0.0)),
            _apply_window(F.min(self.low), window),
            _apply_window(F.max(self.high), window),
        )

    def plus(self, other: Moments) -> Moments:
        """Merge with the moments of another set, which may be empty (all null)."""
        other_count = F.zeroifnull(other.size)
        count = self.size + other_count
        delta = F.zeroifnull(other.mean - self.mean)
        weight = other_count / count
        return Moments(
            count,
            self.mean + delta * weight,
            self.squares
            + F.zeroifnull(other.squares)
            + delta * delta * weight * self.size,
            F.least(self.low, other.low),
            F.greatest(self.high, other.high),
        )

    @property
    def stddev(self) -> Column:
        """Sample standard deviation; null if the values are all equal.

        Equality is checked with min and max, since rounding can give equal values nonzero variance.
        """
        return F.when(
            self.low < self.high, F.sqrt(F.try_divide(self.squares, self.size - 1))
        )

    def zscore(self, value: Column) -> Column:
        """Return the z-score of ``value``, or null (never NaN) if it is undefined."""
        return F.nanvl(
            F.try_divide(value - self.mean, self.stddev), F.lit(None).cast("double")
        )


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
