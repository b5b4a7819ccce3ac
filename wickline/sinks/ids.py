"""An append-only table that supports trade id lookups without a full table scan."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.operators.joins import BROADCAST_ROWS
from wickline.sinks.tables import Batch, PartitionedAppendTable

NUM_BUCKETS = 64
# Ids that differ only in their trailing characters share a bucket. Venues assign sequential ids,
# so a micro-batch covers only a few buckets and a narrow id range in each.
_VARYING_CHARACTERS = 6


class TradeIdTable(PartitionedAppendTable):
    """A table hash-partitioned by ``trade_id`` prefix. Lookups are exact, even for late ids."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        id_prefix = F.left("trade_id", F.length("trade_id") - _VARYING_CHARACTERS)
        super().__init__(
            spark, path, schema, F.pmod(F.xxhash64(id_prefix), F.lit(NUM_BUCKETS))
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append ``df``, rebalanced by bucket to avoid small files and sorted by id."""
        rebalanced_df = df.withColumn("bucket", self.label).hint("rebalance", "bucket")
        return super().append(
            rebalanced_df.sortWithinPartitions("bucket", "trade_id"), batch
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is not in the table.

        ``df`` must have unique ids and is evaluated more than once. The scan is pruned to its
        buckets and id ranges. A micro-batch's ids are broadcast to avoid shuffling the table.
        """
        stats_df = df.groupBy(self.label.alias("bucket")).agg(
            F.min("trade_id").alias("low"),
            F.max("trade_id").alias("high"),
            F.count("*").alias("n"),
        )
        bucket_stats = {row.bucket: row for row in stats_df.collect()}
        id_filters = (
            F.col("trade_id").between(row.low, row.high)
            for row in bucket_stats.values()
        )
        candidate_ids = self.read_labelled(bucket_stats.__contains__).select("trade_id")
        stored_ids = candidate_ids.filter(
            reduce(operator.or_, id_filters, F.lit(False))
        )
        if sum(row.n for row in bucket_stats.values()) <= BROADCAST_ROWS:
            stored_ids = stored_ids.join(
                F.broadcast(df.select("trade_id")), "trade_id", "left_semi"
            )
        return df.join(stored_ids, "trade_id", "left_anti")
