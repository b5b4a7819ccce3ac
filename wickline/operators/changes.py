"""Compute net changes, upserts and change events for a keyed table from staged micro-batches.

Each staged row holds ``batch_id`` and ``batch_time``, followed by the full result as of that
batch. The optional `WITHDRAWN` flag marks a tombstone for a result that is no longer valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline import schemas
from wickline.functions.json import to_json_object

WITHDRAWN = "withdrawn"
FIRST_WRITE_COLUMN = "detected_at"
LAST_WRITE_COLUMN = "updated_at"


@dataclass(frozen=True)
class ResultKind:
    """A result table's keys, computed schema and stored schema (which adds write timestamps)."""

    name: str
    table: str
    keys: tuple[str, ...]
    computed: StructType
    stored: StructType


CANDLES = ResultKind(
    name="candle",
    table="candles",
    keys=("symbol", "window_start"),
    computed=schemas.CANDLE,
    stored=schemas.STORED_CANDLE,
)
ANOMALIES = ResultKind(
    name="anomaly",
    table="anomalies",
    keys=("symbol", "window_start", "metric"),
    computed=schemas.ANOMALY,
    stored=schemas.STORED_ANOMALY,
)


def is_withdrawn(df: DataFrame) -> Column:
    return F.col(WITHDRAWN) if WITHDRAWN in df.columns else F.lit(False)


def batch_changes(staged: DataFrame, kind: ResultKind) -> DataFrame:
    """Compute `net_changes` without a shuffle for a single batch with unique keys."""
    return staged.select(
        *kind.computed.names,
        F.col("batch_time").alias(FIRST_WRITE_COLUMN),
        F.col("batch_time").alias(LAST_WRITE_COLUMN),
        is_withdrawn(staged).alias(WITHDRAWN),
    )


def net_changes(staged: DataFrame, kind: ResultKind) -> DataFrame:
    """Return each key's values from its latest batch, with its first and last write timestamps.

    This takes one aggregation, and merging the result is equivalent to merging each batch in
    order. The exception is a row that is withdrawn and reinserted: it keeps its first write time.
    """
    value_columns = [name for name in kind.computed.names if name not in kind.keys]
    withdrawn = is_withdrawn(staged)
    record = F.struct(
        *value_columns,
        F.col("batch_time").alias(LAST_WRITE_COLUMN),
        withdrawn.alias(WITHDRAWN),
    )
    latest = staged.groupBy(*kind.keys).agg(
        F.max_by(record, "batch_id").alias("last"),
        F.min_by("batch_time", F.struct(withdrawn, "batch_id")).alias(
            FIRST_WRITE_COLUMN
        ),
    )
    return latest.select(*kind.keys, "last.*", FIRST_WRITE_COLUMN)


def upsert_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``stored`` after applying ``changes``: at most one insert, update or delete per key.

    Updated rows keep their first write timestamp if the table tracks it.
    """
    keys = list(keys)
    upserts = changes.filter(~is_withdrawn(changes))
    if FIRST_WRITE_COLUMN in stored.columns:
        first_writes = stored.select(*keys, F.col(FIRST_WRITE_COLUMN).alias("_stored"))
        upserts = upserts.join(first_writes, keys, "left").withColumn(
            FIRST_WRITE_COLUMN, F.coalesce("_stored", FIRST_WRITE_COLUMN)
        )
    unchanged = stored.join(changes.select(*keys), keys, "left_anti")
    return upserts.select(*stored.columns).unionByName(unchanged)


def build_change_events(
    stored: DataFrame, staged: DataFrame, kind: ResultKind
) -> DataFrame:
    """Build an insert, update or delete event for each distinct staged write to ``stored``.

    The payload is the full row after the write. Deleting a nonexistent row emits no event. Each
    key is written at most once per batch, so its window partition is bounded by the batch count.
    """
    keys = list(kind.keys)
    tracks_first_write = FIRST_WRITE_COLUMN in kind.stored.names
    writes = staged.withColumn(WITHDRAWN, is_withdrawn(staged)).distinct()
    existing = stored.select(
        *keys,
        F.col(FIRST_WRITE_COLUMN if tracks_first_write else LAST_WRITE_COLUMN).alias(
            "_since"
        ),
    )

    key_window = Window.partitionBy(*keys).orderBy("batch_id")
    is_upsert = ~F.col(WITHDRAWN)
    first_write = F.first(
        F.when(is_upsert, F.col("batch_time")), ignorenulls=True
    ).over(key_window)
    with_state = writes.join(existing, keys, "left").withColumns(
        {
            "_existed": F.coalesce(
                F.lag(is_upsert).over(key_window), F.isnotnull("_since")
            ),
            FIRST_WRITE_COLUMN: F.when(
                F.lit(tracks_first_write), F.coalesce("_since", first_write)
            ),
            LAST_WRITE_COLUMN: F.col("batch_time"),
        }
    )
    change_type = (
        F.when(~is_upsert, "delete")
        .when(F.col("_existed"), "update")
        .otherwise("insert")
    )
    event_columns = {
        "kind": F.lit(kind.name),
        "metric": F.col("metric") if "metric" in keys else F.lit(""),
        "change_type": change_type,
        "payload": to_json_object(*kind.stored.names),
    }
    events = with_state.filter(is_upsert | F.col("_existed")).withColumns(event_columns)
    return events.select(*schemas.CHANGE_EVENT.names)
