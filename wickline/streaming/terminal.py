"""Live views for the trading terminal, seeded from stored results and updated from frames.

A view's table holds all of its state. It is seeded once, and every micro-batch overwrites it
exactly once, so a restart neither drops nor duplicates a frame.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wickline.operators.changes import ANOMALIES, CANDLES, LAST_WRITE_COLUMN, ResultKind
from wickline.serving import api, charts, live
from wickline.sinks.tables import Batch, SnapshotTable
from wickline.sources.frames import events_to_frames, extract_frame_rows
from wickline.streaming.runner import start_batches
from wickline.streaming.store import Store

_SEED = "seed"


@dataclass(frozen=True)
class LiveView:
    """A materialized view of one result kind, seeded from stored rows and updated incrementally."""

    name: str
    kind: ResultKind
    schema: StructType
    seed: Callable[[DataFrame], DataFrame]
    advance: Callable[[DataFrame, DataFrame], DataFrame]

    def table(self, store: Store) -> SnapshotTable:
        return SnapshotTable(store.spark, store.settings.path(self.name), self.schema)

    def start(
        self, store: Store, stored_df: DataFrame, frames: DataFrame
    ) -> StreamingQuery:
        """Seed the view from ``stored_df`` if not yet seeded, then update it from ``frames``."""
        table = self.table(store)
        table.update(lambda _: self.seed(stored_df), Batch(_SEED, 0))

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            table.update(lambda current_df: self.advance(current_df, batch_df), batch)

        return start_batches(
            extract_frame_rows(frames, self.kind),
            self.name,
            store.settings,
            write_batch,
        )

    def follow_feed(self, store: Store) -> StreamingQuery:
        """Seed the view from the serving table, then apply subsequent change feed events."""
        if not store.settings.feed_enabled:
            raise ValueError(f"the {self.name} job needs feed_enabled")
        table = self.table(store)
        stored_df = store.serving_table(self.kind).read()
        if table.last_batch(_SEED) is None:
            # Use the latest write time as the seed's batch ID, so a restart uses the same cutoff.
            last_write_micros = stored_df.agg(
                F.unix_micros(F.max(LAST_WRITE_COLUMN))
            ).first()[0]
            table.update(
                lambda _: self.seed(stored_df), Batch(_SEED, last_write_micros or 0)
            )
        events = store.feed(self.kind).stream()
        new_events = events.filter(
            F.unix_micros(LAST_WRITE_COLUMN) > table.last_batch(_SEED)
        )
        return self.start(store, stored_df, events_to_frames(new_events))


WATCHLIST = LiveView(
    "watchlist",
    CANDLES,
    live.WATCHLIST_ROW,
    live.seed_watchlist,
    live.advance_watchlist,
)
CHARTS = LiveView(
    "charts", CANDLES, charts.CHART_ROW, api.chart_candles, charts.advance_charts
)
ANOMALY_FEED = LiveView(
    "anomaly_feed",
    ANOMALIES,
    live.FEED_ROW,
    live.seed_anomaly_feed,
    live.advance_anomaly_feed,
)
