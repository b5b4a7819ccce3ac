"""Start streaming queries from settings and supervise them."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickline.functions.times import to_interval_string
from wickline.settings import Settings
from wickline.sinks.tables import Batch
from wickline.storage import Location

log = logging.getLogger(__name__)

# Name of the observed metric that reports each micro-batch's output count in its ``rows`` field.
ROWS_WRITTEN_METRIC = "written"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_query_start_lock = threading.Lock()


class JobFailed(RuntimeError):
    """A streaming job failed, and the other supervised jobs were stopped."""


def start_batches(
    df: DataFrame,
    job: str,
    settings: Settings,
    write_batch: Callable[[DataFrame, Batch], object],
    output_mode: str = "append",
    is_written: Column | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch of ``df``.

    The last micro-batch may be replayed after a restart. The rows-written metric counts all rows,
    or only those matching ``is_written`` if it is given.
    """
    writer_id = _get_writer_id(df.sparkSession, job, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, Batch(writer_id, batch_id))

    writer = (
        _observe_row_count(df, is_written)
        .writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    return _start_query(df.sparkSession, writer.queryName(writer_id), job, settings)


def start_append_query(df: DataFrame, job: str, settings: Settings) -> StreamingQuery:
    """Append ``df`` exactly once to the table named after the job, using Spark's file sink."""
    writer = (
        _observe_row_count(df)
        .writeStream.format("parquet")
        .option("path", settings.path(job))
    )
    writer_id = _get_writer_id(df.sparkSession, job, settings)
    return _start_query(df.sparkSession, writer.queryName(writer_id), job, settings)


def job_name(query: StreamingQuery) -> str:
    return query.name.rpartition("-")[0]


def supervise_queries(
    *queries: StreamingQuery, on_poll: Callable[[], object] = lambda: None
) -> None:
    """Wait for all queries to finish. If one fails, stop the others and raise `JobFailed`."""
    try:
        while True:
            active_queries = [query for query in queries if query.isActive]
            on_poll()
            for query in queries:
                if (error := query.exception()) is not None:
                    log.error("job %s failed", job_name(query))
                    raise JobFailed(f"job {job_name(query)} failed") from error
            if not active_queries:
                return
            with suppress(StreamingQueryException):
                active_queries[0].awaitTermination(1)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _observe_row_count(df: DataFrame, is_written: Column | None = None) -> DataFrame:
    """Attach an observed metric that counts output rows without an extra pass over the data."""
    row_count = F.count("*") if is_written is None else F.count_if(is_written)
    return df.observe(ROWS_WRITTEN_METRIC, row_count.alias("rows"))


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, job: str, settings: Settings
) -> StreamingQuery:
    if settings.trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(settings.trigger))
    with _streaming_defaults(spark, settings):
        return writer.option(
            "checkpointLocation", settings.checkpoint_path(job)
        ).start()


def _get_writer_id(spark: SparkSession, job: str, settings: Settings) -> str:
    """Get or create a writer ID that is stable for the lifetime of the job's checkpoint.

    Batch IDs restart from 0 with a new checkpoint. If the old writer ID were reused, the tables
    would treat those batches as replays and skip them.
    """
    checkpoint_dir = Location(spark, settings.checkpoint_path(job))
    writer_id = checkpoint_dir.last_name(f"{job}-*")
    if writer_id is None:
        writer_id = f"{job}-{uuid.uuid4().hex[:12]}"
        (checkpoint_dir / writer_id).create_text("")
    return writer_id


@contextmanager
def _streaming_defaults(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; a query clones the session when it starts."""
    defaults = {
        # The number of state partitions cannot change after the query's first start.
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        # Keep deduplication state off-heap, and checkpoint only each batch's changes.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        # Counting state rows costs a lookup per write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": settings.progress_enabled,
        # Micro-batches are cached too briefly to justify the cost of compression.
        "spark.sql.inMemoryColumnarStorage.compressed": False,
        # Merge session windows before the shuffle, or all of a symbol's trades go to one task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
    }
    if Location(spark, settings.checkpoint_path("")).uri().startswith("file:"):
        # On a local filesystem, the default manager spawns several processes per checkpoint file.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
    with _query_start_lock:
        original_conf = {key: spark.conf.get(key, None) for key in defaults}
        overrides = {
            key: value for key, value in defaults.items() if original_conf[key] is None
        }
        if settings.state_partitions is not None:
            overrides["spark.sql.shuffle.partitions"] = settings.state_partitions
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in overrides:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
