"""Utilities for shared storage paths and the directory that holds intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def matches_anything(self) -> bool:
        """Return whether the path, which may be a glob, matches any file or directory."""
        return bool(self._files.globStatus(self._handle))

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def file_size(self) -> int:
        return self._files.getFileStatus(self._handle).getLen()

    def row_groups(self) -> int:
        """Return the row group count from the Parquet footer."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(reader_class.open(self._files.getConf(), self._handle)) as reader:
            return reader.getRowGroups().size()

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def names(self, pattern: str) -> list[str]:
        """List the names of entries matching a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        statuses = self._matching(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def date_by_name(self, pattern: str) -> None:
        """Set matching files' modification times in name order, as streams read oldest first."""
        statuses = self._matching(pattern)
        for index in range(1, len(statuses)):
            mtime = statuses[0].getModificationTime() + index
            self._files.setTimes(statuses[index].getPath(), mtime, -1)

    def read_text(self) -> str:
        with closing(self._files.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._files.create(self._handle, False)) as stream:
            stream.write(content)

    def _matching(self, pattern: str):
        return self._files.globStatus((self / pattern)._handle) or []


class StagingDirectory(Location):
    """A new hidden staging directory that readers of its parent ignore.

    The library deletes only staging directories, so it never removes data it didn't create.
    """

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, f"{parent.path}/_draft-{uuid.uuid4().hex}")
        self._parent = parent
        self.published = False

    def publish(self, name: str) -> None:
        """Atomically rename the directory to ``name``, failing if the target already exists."""
        target = self._parent / name
        renamed = not target.exists() and self._files.rename(
            self._handle, target._handle
        )
        # If a concurrent writer publishes first, this directory ends up hidden inside the target.
        if not renamed or (target / self._handle.getName()).exists():
            raise FileExistsError(f"another writer has already published {target.path}")
        self.path, self._handle, self.published = target.path, target._handle, True

    def discard(self) -> None:
        self._files.delete(self._handle, True)


@contextmanager
def draft_in(parent: Location) -> Iterator[StagingDirectory]:
    """Yield a staging directory and delete it on exit unless it was published."""
    staging_dir = StagingDirectory(parent)
    try:
        yield staging_dir
    finally:
        if not staging_dir.published:
            staging_dir.discard()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one process and disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wickline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory for one run's output."""
    return f"{get_shared_dir(spark)}/wickline-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> dict[str, Any]:
    """Write new Parquet files and return the ``count`` and ``metrics`` observed while writing."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    observed_df = rows.observe(
        observation, F.count("*").alias("count"), *metric_columns
    )
    observed_df.write.partitionBy(*partition_by).parquet(path)
    return observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
