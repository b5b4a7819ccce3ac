"""Backfills that reuse the streaming sinks to update every table and the change feed."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.maintenance import TimeRange, rebuild_anomalies, rebuild_candles
from wickline.operators.changes import ANOMALIES, CANDLES, is_withdrawn
from wickline.sinks.tables import Batch
from wickline.storage import Location
from wickline.streaming.store import Store

log = logging.getLogger(__name__)

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f%z"


def read_raw_history(store: Store, time_range: TimeRange | None = None) -> DataFrame:
    """Read the raw trades for windows starting in ``time_range``, pruning all other days."""
    if time_range is None:
        return store.raw_trades.read()
    max_window_length = max(
        store.settings.candles.length, store.settings.detector.windows.length
    )
    return store.raw_trades.read_events(
        time_range[0], time_range[1] + max_window_length
    )


def backfill(
    store: Store,
    raw_trades: DataFrame,
    time_range: TimeRange | None = None,
    withdraw: bool = True,
) -> None:
    """Rebuild candles and anomalies starting in ``time_range``, emitting a change event per write.

    With ``withdraw``, stored anomalies that the history does not reproduce are deleted. The next
    run over the same range resumes an interrupted backfill, keeping its original write timestamp
    and emitting no duplicate events. The streaming jobs for these tables must not be running.
    """
    settings = store.settings
    writer_id = "-".join(
        [
            "backfill",
            *(
                bound.astimezone(UTC).strftime(_TIMESTAMP_FORMAT)
                for bound in time_range or ()
            ),
        ]
    )
    checkpoint_dir = Location(store.spark, settings.checkpoint_path(writer_id))
    run_timestamp = _get_or_create_start_time(checkpoint_dir)
    started_at = datetime.strptime(run_timestamp, _TIMESTAMP_FORMAT)

    changes_by_kind = {
        CANDLES: rebuild_candles(raw_trades, settings.candles, time_range)
    }
    if settings.anomalies_enabled:
        changes_by_kind[ANOMALIES] = rebuild_anomalies(
            raw_trades, settings.detector, time_range
        )
    for kind, changes in changes_by_kind.items():
        changes_to_write = (
            changes if withdraw else changes.filter(~is_withdrawn(changes))
        )
        batch = Batch(writer_id, round(started_at.timestamp() * 1000))
        store.sink(kind).write_batch(
            changes_to_write.withColumn("batch_time", F.lit(started_at)), batch
        )
        log.info("%s rebuilt", kind.table)
    (checkpoint_dir / f"done-{run_timestamp}").create_text("")


def _get_or_create_start_time(checkpoint_dir: Location) -> str:
    """Return the unfinished backfill's start time, or record and return a new one."""
    run_timestamp = (checkpoint_dir.last_name("started-*") or "").removeprefix(
        "started-"
    )
    if not run_timestamp or (checkpoint_dir / f"done-{run_timestamp}").exists():
        run_timestamp = datetime.now(UTC).strftime(_TIMESTAMP_FORMAT)
        (checkpoint_dir / f"started-{run_timestamp}").create_text("")
    return run_timestamp
