"""Record Spark's built-in streaming progress metrics in a table, one row per micro-batch."""

from __future__ import annotations

import logging
import threading
from collections import deque
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from wickline.schemas import TIMESTAMP, DOUBLE, STRING, LONG, struct_of
from wickline.sinks.tables import AppendTable
from wickline.streaming.runner import ROWS_WRITTEN_METRIC, job_name
from wickline.streaming.store import Store

log = logging.getLogger(__name__)

_TIMEOUT_SECONDS = 60

PROGRESS_SCHEMA = struct_of(
    job=STRING,
    batch_id=LONG,
    started_at=TIMESTAMP,
    rows_read=LONG,
    rows_written=LONG,
    rows_late=LONG,
    state_rows=LONG,
    state_bytes=LONG,
    duration_ms=LONG,
    rows_per_sec=DOUBLE,
)


def get_progress_table(store: Store) -> AppendTable:
    return AppendTable(store.spark, store.settings.path("progress"), PROGRESS_SCHEMA)


class ProgressRecorder(StreamingQueryListener):
    """A listener that collects micro-batch progress and appends it to a table for selected queries.

    Spark's listener thread only queues events, so a slow write never blocks other listeners.
    """

    def __init__(self, table: AppendTable) -> None:
        self._table = table
        self._finished: deque[StreamingQueryProgress] = deque()
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def __enter__(self) -> ProgressRecorder:
        self._table.spark.streams.addListener(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._table.spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore start events, which have no batch metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        # Idle queries may also report progress, using the ID of a batch that hasn't run yet.
        if "addBatch" in event.progress.durationMs:
            self._finished.append(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def flush(self, queries: Sequence[StreamingQuery]) -> None:
        """Write queued progress for ``queries``, waiting for terminated queries' final batches."""
        jobs_by_run_id = {query.runId: job_name(query) for query in queries}
        terminated_run_ids = {query.runId for query in queries if not query.isActive}
        with self._news:
            if not self._news.wait_for(
                lambda: terminated_run_ids <= self._ended, _TIMEOUT_SECONDS
            ):
                log.warning(
                    "a job's end was not reported, so its last batches may be missing"
                )
        queued_progress = (self._finished.popleft() for _ in range(len(self._finished)))
        records = [
            _progress_to_record(job, progress)
            for progress in queued_progress
            if (job := jobs_by_run_id.get(str(progress.runId)))
        ]
        if records:
            progress_df = self._table.spark.createDataFrame(
                pa.Table.from_pylist(records)
            )
            self._table.append(progress_df.hint("rebalance"))


def _progress_to_record(job: str, progress: StreamingQueryProgress) -> dict:
    state_operators = progress.stateOperators
    write_metrics = progress.observedMetrics.get(ROWS_WRITTEN_METRIC)
    return {
        "job": job,
        "batch_id": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "rows_read": progress.numInputRows,
        "rows_written": write_metrics["rows"] if write_metrics else 0,
        "rows_late": sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ),
        "state_rows": sum(operator.numRowsTotal for operator in state_operators),
        "state_bytes": sum(operator.memoryUsedBytes for operator in state_operators),
        "duration_ms": progress.batchDuration,
        "rows_per_sec": round(
            progress.numInputRows * 1000 / max(progress.batchDuration, 1), 1
        ),
    }
