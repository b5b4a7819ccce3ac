"""Running aggregates, trailing sums and moving averages for series too large for one task.

A plain window function sorts each key in one task. These operators split each key's series into
slices that are scanned in parallel, and propagate only one summary row per slice across the series.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.times import floor_time, shift_time
from wickline.operators.ordering import SLICE_COLUMN, SortOrder, assign_range_slices
from wickline.storage import checkpoint_to_shared_dir

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over a key's rows, by default up to and including the current row.

    ``inside`` is the window frame within a slice; ``across`` is the frame over slice summaries.
    """

    value: Column | str
    fold: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    inside: tuple[int, int] | None = (_START, 0)
    across: tuple[int, int] = (_START, -1)

    def before(self) -> RunningAggregate:
        """Return this aggregate over preceding rows only; it is null for the first row."""
        return replace(self, inside=(_START, -1))

    def overall(self) -> RunningAggregate:
        """Return this aggregate over all rows of the key."""
        return replace(self, inside=None, across=(_START, _END))


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def previous_row(*columns: str) -> RunningAggregate:
    """Return the previous row's ``columns`` as a struct. The sort columns must come first."""
    return running_max(F.struct(*columns)).before()


def next_row(*columns: str) -> RunningAggregate:
    """Return the next row's ``columns`` as a struct. The sort columns must come first."""
    return RunningAggregate(
        F.struct(*columns), F.min, F.least, inside=(1, 1), across=(1, 1)
    )


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    slice_by: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` along ``order`` within ``keys``, which must be non-null.

    ``slice_by`` must be non-decreasing along ``order`` and should bound a key's rows per slice,
    e.g. the day for candles. If omitted, rows are range-partitioned, which adds a shuffle.
    """
    if slice_by is None:
        sliced = assign_range_slices(rows, [*keys, *order])
    else:
        sliced = rows.withColumn(SLICE_COLUMN, slice_by)

    summary_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    summaries = []
    carry_exprs = {}
    local_exprs = {}
    results = []
    for name, agg in aggregates.items():
        carry_column = f"_carried_{name}"
        summaries.append(agg.fold(agg.value).alias(carry_column))
        carry_exprs[carry_column] = agg.fold(carry_column).over(
            summary_window.rowsBetween(*agg.across)
        )
        result = F.col(carry_column)
        if agg.inside is not None:
            local_exprs[f"_own_{name}"] = agg.fold(agg.value).over(
                slice_window.rowsBetween(*agg.inside)
            )
            result = agg.combine(result, F.col(f"_own_{name}"))
        results.append(result.alias(name))

    per_slice = (
        sliced.groupBy(*keys, SLICE_COLUMN).agg(*summaries).withColumns(carry_exprs)
    )
    # Force a sort-merge join, which is cheap because the rows are already sorted by slice. Without
    # the hint, Spark may broadcast the rows based on size estimates and run each key in one task.
    joined = sliced.withColumns(local_exprs).join(
        per_slice.hint("merge"), [*keys, SLICE_COLUMN]
    )
    return joined.select(*rows.columns, *results)


def add_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    span: timedelta,
    **values: Column,
) -> DataFrame:
    """Add per-key sums of ``values`` over ``(time - span, time]``, or 0 if there are no values.

    Time is split into blocks of one span. A row's range covers the start of its own block and
    the end of the previous one, which is supplied by a copy of each row shifted one span later.
    This takes two running sums per block regardless of row density. Nothing is subtracted, so
    a very large value can't cause precision loss after it leaves the range.
    """
    is_copy = F.col("_echo")
    duplicated = rows.withColumn("_echo", F.explode(F.lit([False, True]))).withColumn(
        "_at",
        F.when(is_copy, shift_time(time_column, span)).otherwise(F.col(time_column)),
    )
    block_window = Window.partitionBy(*keys, SLICE_COLUMN)
    prefix_window = block_window.orderBy("_at")
    suffix_window = block_window.orderBy(F.desc("_at"), "_echo")
    sums = [
        (
            F.zeroifnull(F.sum(F.when(~is_copy, value)).over(prefix_window))
            + F.zeroifnull(F.sum(F.when(is_copy, value)).over(suffix_window))
        ).alias(name)
        for name, value in values.items()
    ]
    with_sums = duplicated.withColumn(SLICE_COLUMN, floor_time("_at", span)).select(
        "*", *sums
    )
    return with_sums.filter(~is_copy).select(*rows.columns, *values)


def add_exponential_moving_averages(
    rows: DataFrame,
    keys: Sequence[str],
    step_column: str,
    value_column: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add an EMA of ``value_column`` for each entry in ``spans``, with alpha = 2 / (span + 1).

    ``step_column`` numbers each key's rows from 1, and each EMA is seeded with the first value.
    The recurrence is linear, so it is computed as a weighted running sum within blocks of steps,
    plus the decayed contributions of earlier blocks. A block's contribution is propagated until
    its weight underflows to zero in double precision.
    """
    if min(spans.values()) < 2:
        raise ValueError("a smoothing span must be at least 2")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    # Weights within a block differ by a factor of at most e**64, well within the range of a double.
    block_size = int(64 / -math.log(min(decays.values())))
    max_carry_blocks = math.ceil(
        math.log(math.ulp(0.0)) / (block_size * math.log(max(decays.values())))
    )

    offset = (F.col(step_column) - 1) % block_size
    blocks = checkpoint_to_shared_dir(
        rows.withColumn(SLICE_COLUMN, F.floor((F.col(step_column) - 1) / block_size))
    )

    def weighted_term(decay: float) -> Column:
        """Return a row's contribution to the EMA, scaled to the first step of its block."""
        alpha = F.when(F.col(step_column) == 1, 1.0).otherwise(1 - decay)
        return F.col(value_column) * alpha * F.pow(decay, -offset)

    block_totals = blocks.groupBy(*keys, SLICE_COLUMN).agg(
        *(F.sum(weighted_term(decay)).alias(name) for name, decay in decays.items())
    )
    remaining_blocks = F.max(SLICE_COLUMN).over(Window.partitionBy(*keys)) - F.col(
        SLICE_COLUMN
    )
    carryover = (
        block_totals.withColumn(
            "_reach", F.least(remaining_blocks, F.lit(max_carry_blocks))
        )
        .filter(F.col("_reach") > 0)
        .withColumn("_ahead", F.explode(F.sequence(F.lit(1), "_reach")))
        .groupBy(*keys, (F.col(SLICE_COLUMN) + F.col("_ahead")).alias(SLICE_COLUMN))
        .agg(
            *(
                F.sum(F.col(name) * F.pow(decay, F.col("_ahead") * block_size)).alias(
                    f"_from_{name}"
                )
                for name, decay in decays.items()
            )
        )
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(step_column)
        .rowsBetween(_START, 0)
    )
    ema_columns = [
        (
            (
                F.zeroifnull(f"_from_{name}")
                + F.sum(weighted_term(decay)).over(running_window)
            )
            * F.pow(decay, offset)
        ).alias(name)
        for name, decay in decays.items()
    ]
    return blocks.join(carryover, [*keys, SLICE_COLUMN], "left").select(
        *rows.columns, *ema_columns
    )
