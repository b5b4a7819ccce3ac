"""Deduplicate, rank and number rows without sorting all of a key's rows in a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import lookup_integer
from wickline.storage import (
    Location,
    checkpoint_to_shared_dir,
    draft_in,
    get_shared_dir,
)

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_place"

SortOrder = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark also applies this rank limit before the shuffle, so each task emits one row per key
    regardless of duplicates. Unlike an aggregate over whole rows, it also lets unused columns be
    pruned from the scan.
    """
    # Sort by hash first: sorting is fast when 8-byte prefixes differ, and IDs often share a prefix.
    key_window = Window.partitionBy("_hash", *keys).orderBy(*order)
    ranked = df.withColumn("_hash", F.xxhash64(*keys)).withColumn(
        "_rank", F.row_number().over(key_window)
    )
    return ranked.filter("_rank = 1").drop("_hash", "_rank")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key according to ``order``, treating nulls as lowest."""
    return first_per_key(df, keys, [F.desc_nulls_last(name) for name in order])


def top_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``row_no``. Tasks emit only their local top N."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(limit).select(row_number.alias("row_no"), "*")


def assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add `SLICE_COLUMN`, the ID of a balanced range partition, non-decreasing along ``order``.

    There are at most as many slices as shuffle partitions. Range boundaries are sampled, so the
    result is checkpointed to keep slices stable across downstream reads and task retries.
    """
    return checkpoint_to_shared_dir(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def iter_ordered_chunks(
    df: DataFrame, order: SortOrder, chunk_size: int
) -> Iterator[DataFrame]:
    """Yield chunks of about ``chunk_size`` rows along ``order``. Consume each during iteration."""
    num_chunks = math.ceil(df.count() / chunk_size)
    if num_chunks <= 1:
        yield df
        return
    spark = df.sparkSession
    with draft_in(Location(spark, get_shared_dir(spark))) as temp_dir:
        staging_dir = temp_dir / "stretches"
        partitioned = df.repartitionByRange(num_chunks, *order).withColumn(
            "stretch", F.spark_partition_id()
        )
        partitioned.write.partitionBy("stretch").parquet(staging_dir.path)
        for partition_dir in sorted(staging_dir.names("stretch=*"), key=len):
            yield spark.read.schema(df.schema).parquet(
                (staging_dir / partition_dir).path
            )


def add_row_numbers(
    df: DataFrame, order: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based ``row_no`` by ``order`` within ``keys``, which must be non-null.

    Rows are numbered within balanced slices, then offset by the row counts of preceding slices.
    Without keys there is only one offset per shuffle partition, so no join is needed.
    """
    ordered = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    index_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    indexed = checkpoint_to_shared_dir(ordered.withColumns(index_columns))
    slice_stats = indexed.groupBy(*keys, SLICE_COLUMN).agg(
        F.count("*").alias("_size"), F.max(POSITION_COLUMN).alias("_last")
    )
    if keys:
        cumulative_count = F.sum("_size").over(
            Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        )
        offsets = slice_stats.select(
            *keys, SLICE_COLUMN, (cumulative_count - F.col("_last")).alias("_shift")
        )
        with_offsets = indexed.join(offsets, [*keys, SLICE_COLUMN])
    else:
        offset_by_slice, total = {}, 0
        for slice_id, row_count, last_position in sorted(slice_stats.collect()):
            total += row_count
            offset_by_slice[slice_id] = total - last_position
        with_offsets = indexed.withColumn(
            "_shift", lookup_integer(offset_by_slice, F.col(SLICE_COLUMN))
        )
    return with_offsets.select(
        (F.col(POSITION_COLUMN) + F.col("_shift")).alias("row_no"), *df.columns
    )
