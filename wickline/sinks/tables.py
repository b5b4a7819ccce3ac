"""Parquet tables with atomic commits.

Each commit is written to a hidden staging directory and published with a single rename. Its
manifest records the last committed batch for each writer, which makes replays idempotent. A table
supports one writer at a time and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.functions.times import (
    DAY,
    HOUR,
    floor_time,
    in_range,
    to_micros,
    micros_between,
    utc_date,
)
from wickline.operators.changes import upsert_rows
from wickline.sources.tables import create_empty_df, read_parquet, stream_parquet
from wickline.storage import StagingDirectory, Location, draft_in, write_with_metrics

# Number of commits for which superseded files stay readable: ten minutes of five-second batches.
RETAINED_COMMITS = 120

_MANIFEST = "_manifest.json"
_NULL_TIME_PARTITION = "unknown"
_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Batch:
    """Identifies a batch by writer and increasing number. A repeated number is a replay."""

    writer: str
    number: int


@dataclass(frozen=True)
class Manifest:
    """Table state at a commit: each writer's last batch, plus partition metadata in ``marks``."""

    commit: int = -1
    batches: Mapping[str, int] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        last_batch_id = self.batches.get(batch.writer) if batch else None
        return last_batch_id is not None and last_batch_id >= batch.number

    def after(self, batch: Batch | None, marks: Mapping[str, int]) -> Manifest:
        batch_entry = {batch.writer: batch.number} if batch else {}
        return Manifest(self.commit + 1, {**self.batches, **batch_entry}, marks)


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions a table into ``name=LABEL`` directories by a time column's UTC day or hour."""

    time: str = "window_start"
    name: str = "period"
    hourly: bool = False

    def label(self) -> Column:
        label = utc_date(self.time).cast("string")
        if self.hourly:
            hour = F.floor(
                micros_between(floor_time(self.time, DAY), self.time) / to_micros(HOUR)
            )
            label = F.concat(label, F.lit("T"), F.lpad(hour.cast("string"), 2, "0"))
        return F.coalesce(label, F.lit(_NULL_TIME_PARTITION))

    def label_of(self, timestamp: datetime) -> str:
        return timestamp.astimezone(UTC).strftime(
            "%Y-%m-%dT%H" if self.hourly else "%Y-%m-%d"
        )

    def could_give(self, label: str) -> bool:
        return label == _NULL_TIME_PARTITION or ("T" in label) == self.hourly


class ParquetTable:
    """Base class for append, snapshot and keyed tables. A table with no commits reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        retained: int = RETAINED_COMMITS,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self._retained = retained
        self._own_commits: dict[int, StagingDirectory] = {}
        self._last_needed: dict[int, int] = {}

    def head(self) -> Manifest:
        latest_commit = self._newest_commit()
        if latest_commit < 0:
            return Manifest()
        manifest_file = self.location / f"{_commit_name(latest_commit)}/{_MANIFEST}"
        return Manifest(**json.loads(manifest_file.read_text()))

    def last_batch(self, writer: str) -> int | None:
        return self.head().batches.get(writer)

    def _newest_commit(self) -> int:
        name = self.location.last_name("commit-*")
        return int(name.partition("-")[2]) if name else -1

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names).to(self.schema)

    def _data_path(self, commit: int) -> str:
        return f"{self.location.path}/{_commit_name(commit)}/data"

    def _publish(self, staging_dir: StagingDirectory, manifest: Manifest) -> None:
        (staging_dir / _MANIFEST).create_text(json.dumps(asdict(manifest)))
        staging_dir.publish(_commit_name(manifest.commit))

    def _retire(
        self, staging_dir: StagingDirectory, commit: int, referenced: set[int]
    ) -> None:
        """Delete this instance's commits once unreferenced for longer than the retention limit."""
        self._own_commits[commit] = staging_dir
        for own_commit in list(self._own_commits):
            if own_commit == commit or own_commit in referenced:
                self._last_needed[own_commit] = commit
            elif commit - self._last_needed[own_commit] > self._retained:
                self._own_commits.pop(own_commit).discard()
                del self._last_needed[own_commit]


class AppendTable(ParquetTable):
    """An append-only table with one commit per non-empty batch."""

    _newest_known: int | None = None

    def read(self) -> DataFrame:
        paths = [self.location.path] if self.location.exists() else []
        return read_parquet(self.spark, self.schema, *paths)

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream from the first commit, reading whole files up to ``max_bytes`` per micro-batch."""
        if not self.location.exists():
            self.location.make_folder()
        return stream_parquet(self.spark, self.schema, self.location.path, max_bytes)

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append ``df`` unless ``batch`` is already committed; return the number of rows added."""
        head = self.head()
        if head.holds(batch):
            return 0
        with draft_in(self.location) as staging_dir:
            row_count, marks = self._write(
                self._conformed(df), staging_dir / "data", head
            )
            if row_count:
                self._publish(staging_dir, head.after(batch, {**head.marks, **marks}))
        return row_count

    def _write(
        self, df: DataFrame, data_dir: Location, head: Manifest
    ) -> tuple[int, dict[str, int]]:
        """Write a commit's data files; return the row count and the updates to ``marks``."""
        return write_with_metrics(df, data_dir.path)["count"], {}

    def _newest_commit(self) -> int:
        """Return the latest commit. Numbers are contiguous, so list once and then probe forward."""
        if self._newest_known is None:
            self._newest_known = super()._newest_commit()
        while (self.location / _commit_name(self._newest_known + 1)).exists():
            self._newest_known += 1
        return self._newest_known


class PartitionedAppendTable(AppendTable):
    """An `AppendTable` whose commits are partitioned by the ``label`` expression.

    The manifest's ``marks`` record the first and last commit of each partition, so readers can
    skip listing commits outside that range.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, label: Column
    ) -> None:
        super().__init__(spark, path, schema)
        self.label = label.cast("string")

    def read_labelled(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose label matches ``predicate``, without opening other files."""
        head = self.head()
        if head.commit >= 0 and 0 not in head.marks.values():
            raise ValueError(
                f"{self.location.path} was begun without folders; copy it anew"
            )
        labels = sorted(
            filter(predicate, {key.partition(" ")[2] for key in head.marks})
        )
        commits = {
            commit
            for label in labels
            for commit in range(
                head.marks[f"first {label}"], head.marks[f"last {label}"] + 1
            )
        }
        if not commits:
            return create_empty_df(self.spark, self.schema)
        df = read_parquet(
            self.spark, self.schema, *map(self._data_path, sorted(commits))
        )
        label_col = F.regexp_extract(
            "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
        )
        return df.filter(label_col.isin(labels)).select(*self.schema.names)

    def _write(
        self, df: DataFrame, data_dir: Location, head: Manifest
    ) -> tuple[int, dict[str, int]]:
        row_count = write_with_metrics(
            df.withColumn(_PARTITION_COLUMN, self.label),
            data_dir.path,
            [_PARTITION_COLUMN],
        )["count"]
        marks, commit = {}, head.commit + 1
        for dir_name in data_dir.names(f"{_PARTITION_COLUMN}=*"):
            label = dir_name.partition("=")[2]
            marks[f"first {label}"] = head.marks.get(f"first {label}", commit)
            marks[f"last {label}"] = commit
        return row_count, marks


class DailyTable(PartitionedAppendTable):
    """An append-only table of trades, partitioned by the UTC date of their event time."""

    DAYS = TimePartitioning("event_time")

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schema, self.DAYS.label())

    def read_events(self, start: datetime, end: datetime) -> DataFrame:
        """Read trades between ``start`` and ``end``, inclusive."""
        start_day = self.DAYS.label_of(start)
        end_day = self.DAYS.label_of(end)
        df = self.read_labelled(lambda day: start_day <= day <= end_day)
        return df.filter(in_range(self.DAYS.time, start, end))


class SnapshotTable(ParquetTable):
    """A table that is fully overwritten on each commit, for views that don't grow with history."""

    def read(self) -> DataFrame:
        commit = self.head().commit
        paths = [self._data_path(commit)] if commit >= 0 else []
        return read_parquet(self.spark, self.schema, *paths)

    def update(
        self, transform: Callable[[DataFrame], DataFrame], batch: Batch | None = None
    ) -> None:
        """Overwrite with ``transform(self.read())`` unless ``batch`` is already committed."""
        head = self.head()
        if head.holds(batch):
            return
        with draft_in(self.location) as staging_dir:
            self._conformed(transform(self.read())).write.parquet(
                (staging_dir / "data").path
            )
            self._publish(staging_dir, head.after(batch, {}))
        self._retire(staging_dir, head.commit + 1, set())


class KeyedTable(ParquetTable):
    """A time-partitioned table with one row per key. A merge rewrites only affected partitions.

    The manifest's ``marks`` map each partition to the commit that contains its files. A row's key
    must determine its partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partitioning: TimePartitioning = TimePartitioning(),
        retained: int = RETAINED_COMMITS,
    ) -> None:
        super().__init__(spark, path, schema, retained)
        self.keys = list(keys)
        self.periods = partitioning

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows between ``start`` and ``end``, inclusive, without listing other partitions."""
        head = self.head()
        labels = set(head.marks)
        if start is not None:
            labels = {
                label for label in labels if label >= self.periods.label_of(start)
            }
        if end is not None:
            labels = {label for label in labels if label <= self.periods.label_of(end)}
        return self._read_periods(head, labels).filter(
            in_range(self.periods.time, start, end)
        )

    def read_newest(
        self, limit: int, where: Column, start: datetime | None = None
    ) -> DataFrame:
        """Read a superset of the latest ``limit`` rows matching ``where``, from ``start`` onward.

        Scans partitions newest first, quadrupling their number until enough rows match or all
        have been read.
        """
        head = self.head()
        min_label = self.periods.label_of(start) if start else ""
        labels = sorted(
            (label for label in head.marks if label >= min_label), reverse=True
        )
        condition = where & in_range(self.periods.time, start, None)
        num_partitions = 1
        while True:
            df = self._read_periods(head, labels[:num_partitions]).filter(condition)
            if num_partitions >= len(labels) or df.limit(limit).count() == limit:
                return df
            num_partitions *= 4

    def read_near(self, hours: Sequence[datetime]) -> DataFrame:
        """Read the partitions that contain the hour start times in ``hours``."""
        return self._read_periods(self.head(), set(map(self.periods.label_of, hours)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, self.head(), kept={}, batch=None)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
        hours: Sequence[datetime] = (),
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``.

        If given, ``hours`` must list the start of every hour present in ``df``. Otherwise ``df``
        is scanned to find the affected partitions.
        """
        head = self.head()
        if head.holds(batch):
            return
        if affected := set(map(self.periods.label_of, hours)) or self._labels_in(df):
            unchanged = {
                label: commit
                for label, commit in head.marks.items()
                if label not in affected
            }
            self._write(
                merge_fn(self._read_periods(head, affected), df), head, unchanged, batch
            )

    def upsert(
        self,
        changes: DataFrame,
        batch: Batch | None = None,
        hours: Sequence[datetime] = (),
    ) -> None:
        """Upsert ``changes`` (one row per key); see `upsert_rows`."""
        self.merge(changes, partial(upsert_rows, keys=self.keys), batch, hours)

    def _labels_in(self, df: DataFrame) -> set[str]:
        """Collect distinct partition labels. The result is bounded by time range, not row count."""
        return {row[0] for row in df.select(self.periods.label()).distinct().collect()}

    def _read_periods(self, head: Manifest, labels: Iterable[str]) -> DataFrame:
        if not all(map(self.periods.could_give, head.marks)):
            raise ValueError(
                f"{self.location.path} was written with periods of another length"
            )
        paths = [
            f"{self._data_path(head.marks[label])}/{self.periods.name}={label}"
            for label in sorted(labels)
            if label in head.marks
        ]
        return read_parquet(self.spark, self.schema, *paths)

    def _write(
        self,
        df: DataFrame,
        head: Manifest,
        kept: Mapping[str, int],
        batch: Batch | None,
    ) -> None:
        partition_col = self.periods.name
        commit = head.commit + 1
        output_df = self._conformed(df).withColumn(partition_col, self.periods.label())
        with draft_in(self.location) as staging_dir:
            data_dir = staging_dir / "data"
            # Rebalance to write each small partition as one file and split skewed ones over tasks.
            rebalanced_df = output_df.hint("rebalance", partition_col)
            # Sort by key so that single-symbol lookups can skip most Parquet pages.
            sorted_df = rebalanced_df.sortWithinPartitions(partition_col, *self.keys)
            sorted_df.write.partitionBy(partition_col).parquet(data_dir.path)
            written = {
                dir_name.partition("=")[2]: commit
                for dir_name in data_dir.names(f"{partition_col}=*")
            }
            self._publish(staging_dir, head.after(batch, {**kept, **written}))
        self._retire(staging_dir, commit, set(kept.values()))


def _commit_name(commit: int) -> str:
    return f"commit-{commit:012d}"
