"""The trade topic, keyed by symbol and backed by Kafka or by Parquet files with the same schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.ordering import iter_ordered_chunks
from wickline.operators.trades import encode_trades
from wickline.schemas import TOPIC_MESSAGE
from wickline.sinks.tables import AppendTable, Batch, Manifest
from wickline.storage import Location, write_with_metrics

# Maximum messages per Kafka write, which also caps how many a single task can receive.
MESSAGES_PER_SEND = 10_000_000


class FileTopic(AppendTable):
    """A file-backed topic with no broker. Unlike Kafka, it writes replayed batches exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, name: str = "trades", partitions: int = 3
    ) -> None:
        super().__init__(spark, path, TOPIC_MESSAGE)
        self.name = name
        self.partitions = partitions

    def publish(
        self, trades: DataFrame, order_by: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Append one message per trade, with non-contiguous offsets that follow ``order_by``.

        Each task writes one ``order_by`` range for all topic partitions. This spreads a hot symbol
        across tasks. It also lets a rate-limited stream advance all partitions together, so one
        partition cannot push the watermark past the others. ``trades`` is sampled first to
        determine the range boundaries.
        """
        next_offset = max(self.head().marks.values(), default=0)
        metadata_columns = {
            "kafka_partition": F.pmod(F.hash("symbol"), F.lit(self.partitions)),
            "kafka_offset": next_offset + F.monotonically_increasing_id(),
            "kafka_topic": F.lit(self.name),
            "kafka_timestamp": F.current_timestamp(),
        }
        self.append(
            encode_trades(trades.orderBy(*order_by)).withColumns(metadata_columns),
            batch,
        )

    def _write(
        self, df: DataFrame, data_dir: Location, head: Manifest
    ) -> tuple[int, dict[str, int]]:
        metrics = write_with_metrics(
            df, data_dir.path, first_free=F.max("kafka_offset") + 1
        )
        data_dir.date_by_name("part-*")
        return metrics.pop("count"), metrics


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector.

    Delivery is at-least-once; the stateful jobs deduplicate trades by ID.
    """

    spark: SparkSession
    servers: str
    name: str
    starting_offsets: str = "latest"

    def read_options(self, max_offsets: int | None = None) -> dict[str, str]:
        """Return options that skip expired offsets and split large partitions across all cores."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return (
            options
            if max_offsets is None
            else {**options, "maxOffsetsPerTrigger": str(max_offsets)}
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, max_offsets: int | None = None) -> DataFrame:
        options = {
            **self.read_options(max_offsets),
            "startingOffsets": self.starting_offsets,
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def publish(
        self, trades: DataFrame, order_by: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Send one message per trade, sorted by ``order_by`` within each symbol.

        Kafka only guarantees ordering per producer, so each symbol is sent by a single task. Large
        inputs are sent in sequential chunks so that no task holds a symbol's entire history.
        """
        for chunk in iter_ordered_chunks(trades, order_by, MESSAGES_PER_SEND):
            sorted_trades = chunk.repartition("symbol").sortWithinPartitions(*order_by)
            self._send(
                encode_trades(sorted_trades).selectExpr(
                    "msg_key AS key", "msg_value AS value"
                )
            )

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Send each ``msg_value`` with no key or ordering guarantee, and return the count."""
        count = df.count()
        if count:
            self._send(df.selectExpr("msg_value AS value"))
        return count

    def _send(self, records: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            # Prevent producer retries from duplicating or reordering messages.
            "kafka.enable.idempotence": "true",
            "kafka.compression.type": "lz4",
        }
        records.write.save(format="kafka", **options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic message schema."""
    return records.select(
        F.col("partition").cast("long").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("topic").alias("kafka_topic"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


Topic = FileTopic | KafkaTopic
