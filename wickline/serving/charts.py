"""Incremental updates to the terminal's charts from arriving candles.

An arrival replaces the bar with the same start second, or is appended and evicts the first bar of
a full chart. Whether a window is still visible therefore depends on all earlier arrivals, so they
must be applied in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import MINUTE, floor_time
from wickline.operators.joins import lookup_join
from wickline.schemas import CANDLE, LONG, struct_of
from wickline.serving.api import CHART_BARS
from wickline.sources.frames import ARRIVAL_COLUMNS
from wickline.storage import cached, checkpoint_to_shared_dir

CHART_ROW = struct_of(struct_of(row_no=LONG), CANDLE)

# A burst is the set of arrivals for one candle window within one minute.
_BURST_KEYS = ["symbol", "second", "minute"]
# Sentinel row number for a burst whose window was evicted between its first and last arrival.
_AMBIGUOUS_MARKER = 0


def advance_charts(
    charts: DataFrame, arrivals: DataFrame, bars: int = CHART_BARS
) -> DataFrame:
    """Apply ``arrivals`` to the charts, leaving symbols without arrivals unchanged.

    Only the first and last arrival of each burst are applied, so the updates per symbol scale
    with time rather than message volume. This is exact unless the window is evicted between the
    two. In that rare case, the symbol is recomputed with just the ambiguous bursts expanded to
    all their arrivals, repeating until no ambiguous bursts remain.
    """
    burst_columns = {
        "second": F.unix_seconds("window_start"),
        "minute": floor_time("received_at", MINUTE),
    }
    with cached(
        arrivals.withColumns({**burst_columns, "in_doubt": F.lit(False)})
    ) as frames:
        updates, symbols, resolved_charts = (
            _select_burst_endpoints(frames),
            frames.select("symbol").distinct(),
            [],
        )
        while True:
            pending_charts = charts.join(symbols, "symbol", "left_semi")
            updated_charts = checkpoint_to_shared_dir(
                _apply_arrivals_in_order(pending_charts, updates, bars)
            )
            ambiguous_bursts = updated_charts.filter(
                F.col("row_no") == _AMBIGUOUS_MARKER
            ).select(*_BURST_KEYS)
            if not (count := ambiguous_bursts.count()):
                break
            symbols = ambiguous_bursts.select("symbol").distinct()
            resolved_charts.append(updated_charts.join(symbols, "symbol", "left_anti"))
            pending_updates = lookup_join(
                updates, symbols, ["symbol"], count, "left_semi"
            )
            unambiguous_updates = lookup_join(
                pending_updates, ambiguous_bursts, _BURST_KEYS, count, "left_anti"
            )
            expanded_updates = lookup_join(
                frames, ambiguous_bursts, _BURST_KEYS, count, "left_semi"
            )
            updates = checkpoint_to_shared_dir(
                unambiguous_updates.unionByName(expanded_updates)
            )
    changed_charts = reduce(
        DataFrame.unionByName, resolved_charts, updated_charts
    ).select(*CHART_ROW.names)
    changed_symbols = changed_charts.filter("row_no = 1").select("symbol")
    return changed_charts.unionByName(
        charts.join(changed_symbols, "symbol", "left_anti")
    )


def _select_burst_endpoints(frames: DataFrame) -> DataFrame:
    """Select the first and last arrival of each burst.

    The last is flagged ``in_doubt`` if intermediate arrivals were skipped.
    """
    arrival = F.struct(*ARRIVAL_COLUMNS)
    endpoints = F.array(
        F.min(arrival).withField("in_doubt", F.lit(False)),
        F.max(arrival).withField("in_doubt", F.count("*") > 2),
    )
    last_bar = F.max_by(F.struct(*CANDLE.names), arrival).alias("bar")
    bursts = frames.groupBy(*reversed(_BURST_KEYS)).agg(
        last_bar, F.array_distinct(endpoints).alias("ends")
    )
    return bursts.select("bar.*", "second", "minute", F.inline("ends"))


def _apply_arrivals_in_order(
    charts: DataFrame, arrivals: DataFrame, bars: int
) -> DataFrame:
    """Replay each symbol's existing bars and arrivals in order, keeping the last ``bars`` rows.

    An ``in_doubt`` arrival whose window was evicted is also emitted as an extra row with
    ``row_no`` set to `_AMBIGUOUS_MARKER`.
    """
    sorted_updates = (
        charts.withColumn("second", F.unix_seconds("window_start"))
        .unionByName(arrivals, allowMissingColumns=True)
        .repartition("symbol")
        .sortWithinPartitions("symbol", *ARRIVAL_COLUMNS, "row_no")
        .select(*CHART_ROW.names, "second", "minute", "in_doubt")
    )

    # Nested so they are serialized with the task and executors don't need the package installed.
    def build_chart(
        updates: Iterator[tuple], ambiguous_positions: list[int]
    ) -> list[tuple[int, int]]:
        """Return one symbol's final bars as (row number, position in batch) pairs."""
        bar_positions, slots_by_second = [], {}
        for position, _, second, row_no, in_doubt in updates:
            # Stored candles may share a second; an arrival replaces the first one still visible.
            slots = slots_by_second.setdefault(second, [])
            while slots and slots[0] < len(bar_positions) - bars:
                del slots[0]
            if slots and row_no is None:
                bar_positions[slots[0]] = position
            else:
                slots.append(len(bar_positions))
                bar_positions.append(position)
                if in_doubt:
                    ambiguous_positions.append(position)
        return list(enumerate(bar_positions[-bars:], 1))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield chart rows per Arrow batch, buffering the last symbol, which may span batches."""
        carryover = []
        for batch in batches:
            rows, ambiguous_positions = pa.concat_batches([*carryover, batch]), []
            columns = (
                rows.select(["symbol", "second", "row_no", "in_doubt"])
                .to_pydict()
                .values()
            )
            by_symbol = groupby(
                zip(range(rows.num_rows), *columns), key=lambda update: update[1]
            )
            visible_bars = [
                bar
                for _, updates in by_symbol
                for bar in build_chart(updates, ambiguous_positions)
            ]
            row_nos, positions = zip(
                *((_AMBIGUOUS_MARKER, position) for position in ambiguous_positions),
                *visible_bars,
            )
            rows = rows.take(positions).set_column(0, "row_no", pa.array(row_nos))
            last_symbol_start = rows.num_rows - row_nos[-1]
            carryover = [rows.slice(last_symbol_start)]
            yield rows.slice(0, last_symbol_start)
        yield from carryover

    return sorted_updates.mapInArrow(process_batches, sorted_updates.schema)
