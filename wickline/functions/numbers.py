"""Checks and conversions for doubles. Spark orders NaN above infinity, so NaN passes ``x > 0``."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check that the value is finite and positive, as required for prices."""
    return (_to_column(value) > 0) & (_to_column(value) < math.inf)


def is_non_negative(value: Column | str) -> Column:
    """Check that the value is finite and non-negative, as required for quantities."""
    return (_to_column(value) >= 0) & (_to_column(value) < math.inf)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def lookup_integer(mapping: Mapping[int, int], index: Column) -> Column:
    """Look up an integer by a small index. The mapping is a single literal in the query plan."""
    csv_values = ",".join(
        str(mapping.get(i, 0)) for i in range(max(mapping, default=0) + 1)
    )
    return F.get(F.split(F.lit(csv_values), ",").cast("array<long>"), index)


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, or return null if it is invalid.

    A plain cast would also accept ``1f`` and ``NaN``.
    """
    return F.when(
        _to_column(text).rlike(_DECIMAL_PATTERN), _to_column(text).try_cast("double")
    )


def percent_change(before: Column | str, after: Column | str) -> Column:
    """Return the percent change from ``before`` to ``after``, or null if ``before`` is zero."""
    return (
        F.try_divide(_to_column(after) - _to_column(before), _to_column(before)) * 100
    )


def rate_per_second(
    amount: Column | str, elapsed_micros: Column, decimals: int
) -> Column:
    """Return the per-second rate, rounded half to even, or null unless elapsed time is positive.

    Uses a single division so that intermediate rounding error cannot hide an exact tie.
    """
    return F.when(
        elapsed_micros > 0,
        F.bround(_to_column(amount) * 1e6 / elapsed_micros, decimals),
    )
