"""Parquet table tests: atomic commits, idempotent batch writes and partition pruning."""

import json
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    time_at,
    make_candle,
    make_df,
    collect_rows,
    make_trade,
    collect_sorted_values,
)
from wickline.operators.changes import CANDLES
from wickline.operators.trades import decode_messages
from wickline.schemas import STORED_CANDLE, TRADE, LONG, struct_of
from wickline.serving.api import matches_symbol, symbol_candles
from wickline.sinks.ids import TradeIdTable
from wickline.sinks.tables import (
    AppendTable,
    Batch,
    KeyedTable,
    TimePartitioning,
    SnapshotTable,
)
from wickline.sources.topics import FileTopic, KafkaTopic

ID_SCHEMA = struct_of(id=LONG)


@pytest.fixture
def candles(spark):
    return lambda *rows: make_df(spark, rows, STORED_CANDLE)


def make_hourly_table(spark, path: Path, **options) -> KeyedTable:
    partitioning = TimePartitioning(hourly=True)
    return KeyedTable(
        spark, str(path), STORED_CANDLE, CANDLES.keys, partitioning, **options
    )


def test_append_is_idempotent_per_writer_and_batch(spark, tmp_path):
    table, reopened_table = (
        AppendTable(spark, str(tmp_path / "ids"), ID_SCHEMA) for _ in range(2)
    )
    assert table.read().count() == 0 and reopened_table.last_batch("a") is None
    assert table.append(spark.range(2), Batch("a", 0)) == 2
    assert table.append(spark.range(2, 3), Batch("a", 1)) == 1
    assert reopened_table.append(spark.range(2, 3), Batch("a", 1)) == 0
    assert reopened_table.append(spark.range(9, 10), Batch("b", 0)) == 1
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2, 9]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, candles):
    table = make_hourly_table(spark, tmp_path)
    table.upsert(
        candles(make_candle("A", 0), make_candle("A", 60), make_candle("B", 61))
    )
    table.upsert(
        candles(make_candle("A", 60, close=11.0), make_candle("a", 60, close=12.0))
    )
    closes = collect_sorted_values(table.read(), "symbol", "close")
    assert closes == [("A", 10), ("A", 11), ("B", 10), ("a", 12)]
    assert [path.name for path in tmp_path.glob("commit-*1/data/p*")] == [
        "period=2025-03-10T01"
    ]


def test_time_range_read_prunes_partitions(spark, tmp_path, candles):
    table = make_hourly_table(spark, tmp_path)
    table.upsert(
        candles(*(make_candle("A", minute) for minute in (59, 60, 70, 71, 120)))
    )
    filtered_df = table.read(time_at(60 * 60), time_at(60 * 70))
    assert collect_sorted_values(filtered_df, "window_start") == [
        time_at(60 * 60),
        time_at(60 * 70),
    ]
    assert len(filtered_df.inputFiles()) == 1


def test_upsert_rejects_partitioning_mismatch_to_prevent_duplicate_keys(
    spark, tmp_path, candles
):
    make_hourly_table(spark, tmp_path).upsert(candles(make_candle("A", 0)))
    daily_table = KeyedTable(spark, str(tmp_path), STORED_CANDLE, CANDLES.keys)
    with pytest.raises(ValueError, match="periods"):
        daily_table.upsert(candles(make_candle("A", 0)))


def test_replayed_and_empty_batches_write_no_files(spark, tmp_path, candles):
    table = make_hourly_table(spark, tmp_path)
    table.upsert(candles(make_candle("A", 0)), Batch("job", 5))
    files_before = set(tmp_path.rglob("*"))
    table.upsert(candles(make_candle("A", 0, close=99.0)), Batch("job", 5))
    table.upsert(candles(), Batch("job", 6))
    assert set(tmp_path.rglob("*")) == files_before


def test_upsert_is_atomic_with_snapshot_isolation(spark, tmp_path, candles):
    table = make_hourly_table(spark, tmp_path)
    table.upsert(candles(make_candle("A", 0), make_candle("B", 60)))
    snapshot_df = table.read()
    files_before = set(tmp_path.rglob("*"))
    changes_df = candles(
        make_candle("A", 0, close=1.0), make_candle("B", 60, close=2.0)
    )
    failing_expr = F.when(F.col("symbol") == "A", F.col("close")).otherwise(
        F.raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(changes_df.repartition(2).withColumn("close", failing_expr))
    assert set(tmp_path.rglob("*")) == files_before

    table.upsert(changes_df)
    assert collect_sorted_values(table.read(), "close") == [1, 2]
    assert collect_sorted_values(snapshot_df, "close") == [10, 10]


def test_merge_fails_instead_of_overwriting_concurrent_commit(spark, tmp_path, candles):
    slow_writer = make_hourly_table(spark, tmp_path)
    fast_writer = make_hourly_table(spark, tmp_path)

    def merge_with_concurrent_write(existing_df, changes_df):
        fast_writer.upsert(candles(make_candle("QUICK", 0)))
        return changes_df

    with pytest.raises(FileExistsError):
        slow_writer.merge(candles(make_candle("SLOW", 0)), merge_with_concurrent_write)
    assert collect_sorted_values(slow_writer.read(), "symbol") == ["QUICK"]


def test_writer_deletes_only_its_own_superseded_commits(spark, tmp_path, candles):
    make_hourly_table(spark, tmp_path).upsert(candles(make_candle("A", 60)))
    table = make_hourly_table(spark, tmp_path, retained=1)
    table.upsert(candles(make_candle("A", 0)))
    for close in (1.0, 2.0, 3.0, 4.0):
        table.upsert(candles(make_candle("A", 60, close)))
    assert sorted(int(path.name[-1]) for path in tmp_path.iterdir()) == [0, 1, 4, 5]
    assert collect_sorted_values(table.read(), "close") == [4, 10]


def test_snapshot_update_is_idempotent_per_batch(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ID_SCHEMA)
    for batch_id in (0, 1, 1):
        table.update(lambda df: df.union(spark.range(1)), Batch("job", batch_id))
    assert table.read().count() == 2


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = AppendTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(0, 60_000, 1, 2).mapInArrow(fail_first_attempt, ID_SCHEMA))
    assert table.read().count() == table.read().distinct().count() == 60_000


def test_file_topic_preserves_per_symbol_order_with_increasing_offsets(
    sliced_spark, tmp_path
):
    trades = [
        make_trade(str(n), n, symbol="HOT" if n % 3 else f"S{n % 21}")
        for n in range(300)
    ]
    topic = FileTopic(sliced_spark, str(tmp_path), partitions=4)
    for batch_id, batch in [(0, trades[:200]), (1, trades[200:]), (1, trades[200:])]:
        reversed_df = make_df(sliced_spark, reversed(batch), TRADE)
        topic.publish(reversed_df, ["trade_ts"], Batch("producer", batch_id))

    published_df = decode_messages(topic.read()).withColumn(
        "id", F.col("trade_id").cast("int")
    )
    assert collect_sorted_values(published_df, "id") == list(range(300))
    assert published_df.select("msg_key", "kafka_partition").distinct().count() == 8
    offsets = [
        offset
        for _, offset in collect_sorted_values(published_df, "id", "kafka_offset")
    ]
    assert offsets == sorted(set(offsets))


def test_large_backlog_is_published_to_kafka_in_ordered_chunks(spark, monkeypatch):
    sent_chunks = []
    monkeypatch.setattr("wickline.sources.topics.MESSAGES_PER_SEND", 25)
    monkeypatch.setattr(
        KafkaTopic,
        "_send",
        lambda topic, records_df: sent_chunks.append(collect_rows(records_df)),
    )
    reversed_df = make_df(
        spark, (make_trade(str(n), n) for n in reversed(range(300))), TRADE
    )
    KafkaTopic(spark, "broker:9092", "trades").publish(reversed_df, ["trade_ts"])
    ids = [
        int(json.loads(record["value"])["trade_id"])
        for chunk in sent_chunks
        for record in chunk
    ]
    assert ids == list(range(300)) and max(map(len, sent_chunks)) <= 50


def corrupt_files(files) -> None:
    """Overwrite files with invalid Parquet data so that any job reading them fails."""
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_read_events_prunes_date_partitions(make_store, tmp_path):
    store, day = make_store(), 86_400
    for time_offsets in ([-day], [-1, 0, None], [day], [5, day + 1], [2 * day]):
        rows = (
            {"event_time": None if seconds is None else time_at(seconds)}
            for seconds in time_offsets
        )
        store.raw_trades.append(make_df(store.spark, rows, store.raw_trades.schema))
    assert store.raw_trades.read().count() == 8
    corrupt_files(
        [file for file in tmp_path.rglob("*.parquet") if "2025-03-10" not in str(file)]
    )
    filtered_df = store.raw_trades.read_events(time_at(0), time_at(day - 1))
    assert collect_sorted_values(filtered_df, "event_time") == [time_at(0), time_at(5)]
    assert {
        file.partition("/data/")[0][-1] for file in filtered_df.inputFiles()
    } == set("123")
    assert (
        store.raw_trades.read_events(time_at(9 * day), time_at(10 * day)).count() == 0
    )


def test_trade_id_lookup_reads_only_matching_buckets(spark, tmp_path):
    def make_ids_df(*numbers: int):
        return make_df(
            spark, ({"trade_id": f"kraken:{n}"} for n in numbers), "trade_id string"
        )

    table = TradeIdTable(spark, str(tmp_path), make_ids_df().schema)
    table.append(make_ids_df(1_000_001, 1_000_005))
    (bucket,) = (file.parent.name for file in tmp_path.rglob("*.parquet"))
    table.append(make_ids_df(1_000_007, *range(2_000_000, 9_000_000, 500_000)))
    corrupt_files(
        [file for file in tmp_path.rglob("*.parquet") if file.parent.name != bucket]
    )
    unseen_df = table.unseen(make_ids_df(1_000_001, 1_000_002, 1_000_007))
    assert collect_sorted_values(unseen_df, "trade_id") == ["kraken:1000002"]
    assert table.unseen(make_ids_df()).count() == 0


@pytest.mark.parametrize("symbol, periods", [("BUSY", 1), ("STOPPED", 4), ("NEVER", 9)])
def test_read_newest_scans_latest_partitions_first(
    spark, tmp_path, candles, symbol, periods
):
    table = make_hourly_table(spark, tmp_path)
    active_candles = (make_candle("BUSY", minute) for minute in range(0, 540, 20))
    table.upsert(
        candles(
            *active_candles,
            *(make_candle("STOPPED", minute) for minute in range(0, 400, 30)),
        )
    )
    latest_df = table.read_newest(3, matches_symbol(symbol))
    assert len(latest_df.inputFiles()) == periods
    assert_same_rows(
        symbol_candles(latest_df, symbol, 3), symbol_candles(table.read(), symbol, 3)
    )
