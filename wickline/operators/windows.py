"""Event-time windows, aligned to the Unix epoch and therefore to midnight UTC."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import (
    floor_time,
    to_interval_string,
    to_micros,
    shift_time,
)
from wickline.session import get_shuffle_partitions

# Window lengths per block; one task aggregates a symbol's block. Boundary rows go to two tasks.
BLOCK_WINDOWS = 24


@dataclass(frozen=True)
class TimeWindows:
    """Half-open windows of ``length`` that start every ``slide``."""

    length: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("a window's slide must be positive and at most its length")

    @property
    def overlap(self) -> bool:
        return self.slide < self.length

    def holding(self, time_column: str) -> Column:
        """Return a ``start``/``end`` struct, producing one row per window containing the time."""
        return F.window(
            time_column, to_interval_string(self.length), to_interval_string(self.slide)
        )

    def pane(self, time_column: str) -> Column:
        """Return the start of the timestamp's pane, an interval that no window boundary splits."""
        pane_micros = math.gcd(to_micros(self.length), to_micros(self.slide))
        return floor_time(time_column, timedelta(microseconds=pane_micros))

    def aggregate_panes(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Pre-aggregate by symbol and pane, setting ``event_time`` to the pane start.

        Overlapping windows then replicate one row per pane instead of one per trade.
        """
        return df.groupBy(self.pane("event_time").alias("event_time"), "symbol").agg(
            *aggregates
        )

    def aggregate(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate by symbol and ``event_time`` window, adding the window's start and end.

        For overlapping windows, batch input should come from `aggregate_panes`, which bounds the
        rows per task for a high-volume symbol.
        """
        if df.isStreaming:
            grouped = df.groupBy("symbol", self.holding("event_time")).agg(*aggregates)
            bounds = {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
            }
            return grouped.withColumns(bounds)
        if self.overlap:
            by_window = self._repeated_in_blocks(df).groupBy(
                "symbol", "_block", "window_start"
            )
            grouped = by_window.agg(*aggregates).drop("_block")
        else:
            panes = self.aggregate_panes(df, *aggregates)
            grouped = panes.withColumnRenamed("event_time", "window_start")
        return grouped.withColumn("window_end", shift_time("window_start", self.length))

    def _repeated_in_blocks(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per containing window, adding ``window_start`` and ``_block``.

        Rows are partitioned by symbol and block of consecutive windows before the explode, so
        the replicated rows are never shuffled.
        """
        block_slide = self.slide * math.ceil(BLOCK_WINDOWS * self.length / self.slide)
        blocks = TimeWindows(block_slide - self.slide + self.length, block_slide)
        with_block = df.withColumn("_block", blocks.holding("event_time")["start"])
        earliest_start = floor_time(
            shift_time("event_time", self.slide - self.length), self.slide
        )
        lower_bound = F.greatest(earliest_start, "_block")
        upper_bound = F.least(
            "event_time", shift_time("_block", block_slide - self.slide)
        )
        window_starts = F.sequence(
            F.unix_micros(lower_bound),
            F.unix_micros(upper_bound),
            F.lit(to_micros(self.slide)),
        )
        # Set the partition count explicitly, or AQE would coalesce based on pre-explode sizes.
        return (
            with_block.repartition(
                get_shuffle_partitions(df.sparkSession), "symbol", "_block"
            )
            .withColumn("window_start", F.explode(window_starts))
            .withColumn("window_start", F.timestamp_micros("window_start"))
        )
