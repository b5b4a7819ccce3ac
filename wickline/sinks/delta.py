"""Delta table sink, for sessions that have the Delta Lake extension.

Delta commits don't rely on directory renames, so use this sink on object stores such as S3.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.functions.times import EPOCH, in_range, to_micros
from wickline.operators.changes import FIRST_WRITE_COLUMN, WITHDRAWN, is_withdrawn
from wickline.sinks.tables import Batch
from wickline.sources.tables import create_empty_df


class DeltaTable:
    """A Delta table, created if missing, that supports appends and upserts on ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        create_empty_df(spark, schema).write.format("delta").mode("ignore").save(path)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``window_start`` between ``start`` and ``end``."""
        df = self.spark.read.format("delta").load(self.path)
        return df.filter(in_range("window_start", start, end))

    def read_events(self, start: datetime, end: datetime) -> DataFrame:
        """Read trades between ``start`` and ``end``; Delta data skipping prunes other files."""
        return self.read().filter(in_range("event_time", start, end))

    def read_near(self, hours: Sequence[datetime]) -> DataFrame:
        return self.read(min(hours))

    def last_batch(self, writer: str) -> None:
        """Return None. Batches aren't tracked because re-merging the last one is idempotent."""
        return None

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``. Delta's idempotent writes skip a batch that is already committed."""
        txn_options = (
            {"txnAppId": batch.writer, "txnVersion": batch.number} if batch else {}
        )
        writer = (
            df.select(*self.schema.names).write.format("delta").options(**txn_options)
        )
        writer.mode("append").save(self.path)

    def upsert(
        self,
        changes: DataFrame,
        batch: Batch | None = None,
        hours: Sequence[datetime] = (),
    ) -> None:
        min_micros = (
            to_micros(min(hours) - EPOCH)
            if hours
            else _min_window_start_micros(changes)
        )
        if min_micros is not None:
            source_df = changes.withColumn(WITHDRAWN, is_withdrawn(changes))
            statement = build_merge_statement(
                self.path, self.schema.names, self.keys, min_micros
            )
            self.spark.sql(statement, changes=source_df)


def build_merge_statement(
    path: str, columns: Sequence[str], keys: Sequence[str], oldest: int
) -> str:
    """Build a MERGE statement with ``{changes}`` as its source.

    ``oldest`` is a lower bound on ``window_start``, in epoch microseconds, for data skipping.
    """
    key_condition = " AND ".join(f"old.{key} = new.{key}" for key in keys)
    updates = [
        f"{name} = new.{name}"
        for name in columns
        if name not in (*keys, FIRST_WRITE_COLUMN)
    ]
    return f"""
        MERGE INTO delta.`{path}` AS old USING {{changes}} AS new
        ON {key_condition} AND old.window_start >= timestamp_micros({oldest})
        WHEN MATCHED AND new.{WITHDRAWN} THEN DELETE
        WHEN MATCHED THEN UPDATE SET {", ".join(updates)}
        WHEN NOT MATCHED AND NOT new.{WITHDRAWN} THEN
            INSERT ({", ".join(columns)}) VALUES ({", ".join(f"new.{name}" for name in columns)})
    """


def _min_window_start_micros(df: DataFrame) -> int | None:
    return df.agg(F.unix_micros(F.min("window_start"))).first()[0]
