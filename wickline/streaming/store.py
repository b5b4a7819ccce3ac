"""Access to the topic and tables configured by a `Settings` instance."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.operators.changes import ResultKind
from wickline.settings import Settings
from wickline.sinks.delta import DeltaTable
from wickline.sinks.ids import TradeIdTable
from wickline.sinks.jdbc import JdbcTable
from wickline.sinks.results import ResultSink, UpsertTable
from wickline.sinks.tables import AppendTable, DailyTable, KeyedTable, TimePartitioning
from wickline.sources.topics import FileTopic, KafkaTopic, Topic

# Output schemas of the jobs that use Spark's file sink. Each table is named after its job.
_APPEND_TABLE_SCHEMAS = {
    "unique_trades": schemas.UNIQUE_TRADE,
    "closed_candles": schemas.CANDLE,
    "closed_anomalies": schemas.ANOMALY,
    "bursts": schemas.BURST,
    "trade_alerts": schemas.TRADE_ALERT,
}


@dataclass(frozen=True)
class Store:
    """Resolves each output's location and format, keeping storage details out of the jobs."""

    spark: SparkSession
    settings: Settings

    @cached_property
    def topic(self) -> Topic:
        settings = self.settings
        if settings.kafka_servers:
            return KafkaTopic(
                self.spark,
                settings.kafka_servers,
                settings.topic,
                settings.starting_offsets,
            )
        path = settings.topic_path or settings.path("topic")
        return FileTopic(self.spark, path, settings.topic, settings.topic_partitions)

    def messages(self) -> DataFrame:
        """Return a new stream of the topic's messages with the configured rate limit."""
        settings = self.settings
        rate_limit = (
            settings.intake if settings.kafka_servers else settings.intake_bytes
        )
        return self.topic.stream(rate_limit)

    @cached_property
    def raw_trades(self) -> DailyTable | DeltaTable:
        table_cls = DeltaTable if self.settings.lake_format == "delta" else DailyTable
        return table_cls(
            self.spark, self.settings.path("lake/raw_trades"), schemas.RAW_TRADE
        )

    @cached_property
    def dead_letters(self) -> AppendTable | KafkaTopic:
        settings = self.settings
        if settings.kafka_servers:
            return KafkaTopic(
                self.spark, settings.kafka_servers, settings.dead_letter_topic
            )
        return AppendTable(
            self.spark, settings.path("dead_letters"), schemas.DEAD_LETTER
        )

    @cached_property
    def trades(self) -> TradeIdTable:
        """The table of complete trades, deduplicated across its full history."""
        return TradeIdTable(
            self.spark, self.settings.path("trades"), schemas.STORED_TRADE
        )

    def serving_table(self, kind: ResultKind) -> KeyedTable | JdbcTable:
        """Return the table of results and write timestamps that the API and dashboard read."""
        settings = self.settings
        if settings.jdbc_url:
            table_args = kind.table, kind.stored, kind.keys
            return JdbcTable(
                self.spark, settings.jdbc_url, *table_args, settings.jdbc_properties
            )
        path = settings.path(f"serving/{kind.table}")
        return KeyedTable(self.spark, path, kind.stored, kind.keys, self._periods)

    def lake_table(self, kind: ResultKind) -> UpsertTable:
        path = self.settings.path(f"lake/{kind.table}")
        if self.settings.lake_format == "delta":
            return DeltaTable(self.spark, path, kind.computed, kind.keys)
        return KeyedTable(self.spark, path, kind.computed, kind.keys, self._periods)

    def feed(self, kind: ResultKind) -> AppendTable:
        """Return the change feed table for a result kind."""
        path = self.settings.path(f"feed/{kind.name}")
        return AppendTable(self.spark, path, schemas.CHANGE_EVENT)

    def sink(self, kind: ResultKind) -> ResultSink:
        """Return a sink that writes to all enabled outputs for a result kind."""
        lake_tables = [self.lake_table(kind)] if self.settings.lake_enabled else []
        feed = self.feed(kind) if self.settings.feed_enabled else None
        return ResultSink(kind, [self.serving_table(kind), *lake_tables], feed)

    def appended(self, job: str) -> DataFrame:
        """Read the committed output of an append-only job."""
        return self.spark.read.schema(_APPEND_TABLE_SCHEMAS[job]).parquet(
            self.settings.path(job)
        )

    @property
    def _periods(self) -> TimePartitioning:
        return TimePartitioning(hourly=self.settings.hourly_tables)
