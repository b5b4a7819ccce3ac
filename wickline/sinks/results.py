"""Candle and anomaly sink: stage once, publish change events, then upsert into every table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.times import collect_epoch_hours, epoch_hours_to_datetimes
from wickline.operators.changes import (
    ResultKind,
    batch_changes,
    build_change_events,
    net_changes,
)
from wickline.session import run_concurrently
from wickline.sinks.tables import AppendTable, Batch
from wickline.sources.tables import read_parquet
from wickline.storage import Location, draft_in, get_shared_dir, write_with_metrics

log = logging.getLogger(__name__)

# Default writer id for batches loaded from a staging table.
BACKLOG = "backlog"


class UpsertTable(Protocol):
    """A keyed table backed by Parquet, Delta or a database.

    ``hours`` lists the start of every hour in which an affected window begins. Passing it to
    ``upsert`` avoids an extra scan of the changes.
    """

    spark: SparkSession

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame: ...

    def read_near(self, hours: Sequence[datetime]) -> DataFrame: ...

    def last_batch(self, writer: str) -> int | None: ...

    def upsert(
        self,
        changes: DataFrame,
        batch: Batch | None = None,
        hours: Sequence[datetime] = (),
    ) -> None: ...


@dataclass(frozen=True)
class StagedBatches:
    """Rows staged for a merge, with their count, ``batch_id`` range and affected hours."""

    rows: DataFrame
    count: int
    oldest: int | None
    newest: int | None
    hours: list[datetime]

    @classmethod
    def of(cls, df: DataFrame) -> StagedBatches:
        count, min_id, max_id, hours = df.agg(
            F.count("*"), *_batch_range_aggregates().values()
        ).first()
        return cls(df, count, min_id, max_id, epoch_hours_to_datetimes(hours))

    @classmethod
    def written(cls, df: DataFrame, location: Location) -> StagedBatches:
        """Stage ``df`` at ``location``, collecting its metrics during the write."""
        metrics = write_with_metrics(df, location.path, **_batch_range_aggregates())
        metrics["hours"] = epoch_hours_to_datetimes(metrics["hours"])
        return cls(read_parquet(location.spark, df.schema, location.path), **metrics)

    def after(self, batch_id: int | None) -> DataFrame:
        """Return the rows from batches after ``batch_id``, or all rows if it is None."""
        if batch_id is None or batch_id < self.oldest:
            return self.rows
        return self.rows.filter(F.col("batch_id") > batch_id)


@dataclass(frozen=True)
class ResultSink:
    """Upserts one result kind into ``tables`` and publishes the first table's changes to ``feed``.

    Incoming rows are first written to a staging directory, so a micro-batch is computed once for
    all tables and losing an executor doesn't rerun its stateful plan. Each output tracks its own
    last committed batch, so a replay after a crash updates only the outputs that missed it.
    """

    kind: ResultKind
    tables: Sequence[UpsertTable]
    feed: AppendTable | None = None

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        """Write a streaming micro-batch, which must have unique keys and a ``batch_time``."""
        batch_df = df.withColumn("batch_id", F.lit(batch.number).cast("long"))
        self._apply(batch_df, batch.writer, batch_changes)

    def write_backlog(self, staged_df: DataFrame, writer: str = BACKLOG) -> None:
        """Write any number of staged batches in one merge per table. Duplicates are allowed."""
        self._apply(staged_df, writer, net_changes)

    def _apply(
        self,
        df: DataFrame,
        writer: str,
        reduce_fn: Callable[[DataFrame, ResultKind], DataFrame],
    ) -> None:
        spark = self.tables[0].spark
        with draft_in(Location(spark, get_shared_dir(spark))) as staging_dir:
            staged = StagedBatches.written(df, staging_dir / "staged")
            if not staged.count:
                return
            log.info(
                "%s batch %d: %d rows staged",
                self.kind.name,
                staged.newest,
                staged.count,
            )
            if self.feed is not None:
                existing_df = self.tables[0].read_near(staged.hours)
                publish_change_events(self.feed, existing_df, staged, self.kind, writer)

            def merge_into(table: UpsertTable) -> None:
                pending_df = staged.after(table.last_batch(writer))
                table.upsert(
                    reduce_fn(pending_df, self.kind),
                    Batch(writer, staged.newest),
                    staged.hours,
                )

            run_concurrently(spark, merge_into, self.tables)


def publish_change_events(
    feed: AppendTable,
    existing_df: DataFrame,
    staged: StagedBatches,
    kind: ResultKind,
    writer: str = BACKLOG,
) -> None:
    """Append change events for the staged batches not yet committed to ``feed``."""
    if staged.count:
        events = build_change_events(
            existing_df, staged.after(feed.last_batch(writer)), kind
        )
        feed.append(events, Batch(writer, staged.newest))


def _batch_range_aggregates() -> dict[str, Column]:
    batch_id_bounds = {"oldest": F.min("batch_id"), "newest": F.max("batch_id")}
    return {**batch_id_bounds, "hours": collect_epoch_hours("window_start")}
