"""Batch and streaming readers for Parquet tables, always using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickline import schemas
from wickline.storage import Location

# Tables in a data directory. Each is a file or directory named NAME.parquet.
TABLE_SCHEMAS = {
    "trade_topic": schemas.TOPIC_MESSAGE,
    "raw_trades": schemas.RAW_TRADE,
    "venue_messages": schemas.VENUE_MESSAGE,
    "replay_lines": schemas.FILE_LINE,
    "subscriptions": schemas.SUBSCRIPTION,
    "candles": schemas.STORED_CANDLE,
    "candles_staging": schemas.STAGED_CANDLE,
    "anomalies": schemas.STORED_ANOMALY,
    "anomalies_staging": schemas.STAGED_ANOMALY,
    "feed_frames": schemas.FEED_FRAME,
    "commit_log": schemas.LOG_LINE,
    "publish_log": schemas.PUBLISH_LOG_ENTRY,
}

# The smallest partition worth a separate parsing task, and Spark's minimum input split size.
_MIN_PARTITION_BYTES = 128 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_columns).limit(0)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Recursively read all non-hidden files under ``paths``, without partition discovery."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream.

    Each micro-batch reads whole files, oldest first, up to ``max_bytes_per_trigger``. It always
    includes at least one file, even if that exceeds the limit.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if not Location(spark, path).is_file():
        return reader.parquet(path)
    # Spark only streams directories and globs, so wrap the file name in a single-match glob.
    directory, separator, file_name = path.rpartition("/")
    return repartition_single_file(
        reader.parquet(f"{directory}{separator}{{{file_name}}}"), path
    )


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table from ``data_dir``. With ``missing_ok``, treat a missing table as empty."""
    path = table_path(data_dir, table_name)
    if missing_ok and not Location(spark, path).exists():
        return create_empty_df(spark, TABLE_SCHEMAS[table_name])
    return (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        .parquet(path)
        .select(*TABLE_SCHEMAS[table_name].names)
    )


def read_table_for_parsing(
    spark: SparkSession, data_dir: str, table_name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table with `read_table`, repartitioning if needed to parallelize JSON parsing."""
    df = read_table(spark, data_dir, table_name, missing_ok)
    return repartition_single_file(df, table_path(data_dir, table_name))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream with no micro-batch size limit."""
    return stream_parquet(
        spark, TABLE_SCHEMAS[table_name], table_path(data_dir, table_name)
    )


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single mid-sized file across cores, as parsing costs far more than a shuffle.

    Spark splits Parquet only at row group boundaries, and such files often have one row group.
    Directories and files that already provide enough parallelism are not shuffled.
    """
    location = Location(df.sparkSession, path)
    if not location.is_file():
        return df
    size_bytes = location.file_size()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = min(location.row_groups(), 1 + size_bytes // _MIN_SPLIT_BYTES)
    num_partitions = min(num_cores, size_bytes // _MIN_PARTITION_BYTES)
    # Hash partitioning avoids the sort that round-robin needs to make retries deterministic.
    return (
        df.repartition(num_partitions, *df.columns)
        if num_partitions > 2 * num_splits
        else df
    )
