"""Tests for the result sink on Parquet and JDBC, its change feed, and the optional connectors."""

import json
import math
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from tests.support import (
    START,
    make_anomaly,
    assert_same_rows,
    time_at,
    make_candle,
    make_df,
    collect_rows,
    collect_sorted_values,
)
from wickline import schemas
from wickline.operators.changes import (
    ANOMALIES,
    CANDLES,
    WITHDRAWN,
    build_change_events,
)
from wickline.sinks.delta import build_merge_statement
from wickline.sinks.jdbc import JdbcTable
from wickline.sinks.results import ResultSink
from wickline.sinks.tables import Batch, KeyedTable
from wickline.sources.frames import (
    build_alert_log,
    events_to_frames,
    extract_frame_rows,
)
from wickline.sources.topics import from_kafka_records

STAGED_SCHEMA = schemas.struct_of(
    schemas.STAGED_ANOMALY, **{WITHDRAWN: schemas.BOOLEAN}
)


def make_staged_anomaly(batch_id: int, symbol: str, zscore: float) -> dict:
    batch_fields = {
        "batch_id": batch_id,
        "batch_time": time_at(batch_id),
        WITHDRAWN: zscore < 3,
    }
    return make_anomaly(symbol, 0, zscore, **batch_fields)


UNSCORED_ANOMALY = {
    **make_staged_anomaly(0, "ALL EQUAL", 0.0),
    "stddev": None,
    "zscore": None,
}
BATCHES = [
    [
        make_staged_anomaly(0, "KEPT", 3.5),
        make_staged_anomaly(0, "CLEARED", 4.0),
        make_staged_anomaly(0, "NEVER", 1.0),
        UNSCORED_ANOMALY,
    ],
    [
        make_staged_anomaly(1, "KEPT", 5.0),
        make_staged_anomaly(1, "CLEARED", 2.0),
        make_staged_anomaly(1, "NEW", 6.0),
    ],
]
EXPECTED_ANOMALIES = [
    ("KEPT", 5.0, time_at(0), time_at(1)),
    ("NEW", 6.0, time_at(1), time_at(1)),
]
EXPECTED_ALERTS = [
    (0, "CLEARED", "raised"),
    (0, "KEPT", "raised"),
    (1, "CLEARED", "withdrawn"),
    (1, "KEPT", "revised"),
    (1, "NEW", "raised"),
]


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Return an in-memory JDBC URL for Spark's bundled Derby, which needs no server or port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["parquet", "database"])
def sink(request, make_store) -> ResultSink:
    url = request.getfixturevalue("database") if request.param == "database" else None
    return make_store(jdbc_url=url, feed_enabled=True).sink(ANOMALIES)


def write(sink: ResultSink, batch_id: int) -> None:
    sink.write_batch(
        make_df(sink.feed.spark, BATCHES[batch_id], STAGED_SCHEMA),
        Batch("job", batch_id),
    )


def assert_expected_sink_state(sink: ResultSink) -> None:
    serving_df, lake_df = (table.read() for table in sink.tables)
    assert (
        collect_sorted_values(
            serving_df, "symbol", "zscore", "detected_at", "updated_at"
        )
        == EXPECTED_ANOMALIES
    )
    assert collect_sorted_values(lake_df, "symbol", "zscore") == [
        row[:2] for row in EXPECTED_ANOMALIES
    ]
    assert (
        collect_sorted_values(
            build_alert_log(sink.feed.read()), "batch_id", "symbol", "action"
        )
        == EXPECTED_ALERTS
    )


def test_inserts_updates_and_deletes_are_idempotent_on_replay(sink):
    for batch_id in (0, 1, 1, 0):
        write(sink, batch_id)
    assert_expected_sink_state(sink)


def test_backlog_with_duplicates_matches_sequential_batch_writes(sink):
    backlog_df = make_df(
        sink.feed.spark, [*BATCHES[1], *BATCHES[0], *BATCHES[1]], STAGED_SCHEMA
    )
    sink.write_backlog(backlog_df)
    sink.write_backlog(backlog_df)
    assert_expected_sink_state(sink)


def test_replay_completes_partially_written_batch(sink, monkeypatch):
    def fail_upsert(*args):
        raise OSError("the lake is unreachable")

    write(sink, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sink.tables[1], "upsert", fail_upsert)
        write(sink, 1)
    write(sink, 1)
    assert_expected_sink_state(sink)


def test_jdbc_upsert_is_atomic(spark, database):
    table = JdbcTable(spark, database, "candles", schemas.STORED_CANDLE, CANDLES.keys)
    duplicate_rows = [make_candle("A", 0)] * 2
    table.upsert(make_df(spark, duplicate_rows, schemas.STORED_CANDLE), Batch("job", 0))
    conflicting_rows = [
        make_candle("A", 0, close=1.0),
        make_candle("B", 0, close=2.0),
        make_candle("B", 0, close=3.0),
    ]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.upsert(
            make_df(spark, conflicting_rows, schemas.STORED_CANDLE), Batch("job", 1)
        )
    assert collect_rows(table.read()) == [make_candle("A", 0)]
    assert table.last_batch("job") == 0


def test_jdbc_user_and_driver_apply_to_every_connection(make_store, database):
    """Derby gives each user a schema, so a connection without the username would miss the table."""
    # The username and password are dummy test values.
    credentials = {"user": "market", "password": "made-up"}
    properties = {
        **credentials,
        "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
    }
    store = make_store(jdbc_url=database, jdbc_properties=properties)
    store.serving_table(CANDLES).upsert(
        make_df(store.spark, [make_candle("A", 0)], CANDLES.stored)
    )
    assert store.serving_table(CANDLES).read().count() == 1
    assert make_store(jdbc_url=database).serving_table(CANDLES).read().count() == 0


def test_jdbc_read_is_partitioned_across_connections(spark, database):
    table = JdbcTable(
        spark, database, "candles", CANDLES.stored, CANDLES.keys, connections=3
    )
    rows = [make_candle("A", minute) for minute in range(-500, 500, 50)]
    table.upsert(make_df(spark, rows, schemas.STORED_CANDLE))
    assert_same_rows(table.read(), rows)
    assert collect_sorted_values(table.read(START, time_at(3000)), "window_start") == [
        START,
        time_at(3000),
    ]
    assert table.read().select(F.spark_partition_id()).distinct().count() == 3


def test_staged_batches_are_not_reapplied_after_reopening_table(spark, tmp_path):
    rows = [
        make_candle("A", 0, close=float(n), batch_id=n, batch_time=time_at(n))
        for n in (1, 2, 3)
    ]
    backlog_df = make_df(spark, rows, schemas.STAGED_CANDLE)
    for max_batch_id, expected_close in [(2, 2), (1, 2), (3, 3)]:
        table = KeyedTable(spark, str(tmp_path), schemas.STORED_CANDLE, CANDLES.keys)
        ResultSink(CANDLES, [table]).write_backlog(
            backlog_df.filter(F.col("batch_id") <= max_batch_id)
        )
        assert collect_sorted_values(table.read(), "close", "updated_at") == [
            (expected_close, time_at(expected_close))
        ]


def test_row_with_non_finite_float_round_trips_through_change_feed(spark):
    row = make_candle(
        "A",
        0.5,
        high=math.inf,
        vwap=0.1 + 0.2,
        batch_id=4,
        batch_time=time_at(1.000001),
    )
    empty_df = make_df(spark, [], schemas.STORED_CANDLE)
    events_df = build_change_events(
        empty_df, make_df(spark, [row], schemas.STAGED_CANDLE), CANDLES
    )
    payload = json.loads(collect_sorted_values(events_df, "payload")[0])
    assert list(payload) == schemas.STORED_CANDLE.names
    assert (payload["high"], payload["updated_at"]) == (
        "Infinity",
        time_at(1.000001).isoformat(),
    )
    decoded_df = extract_frame_rows(events_to_frames(events_df), CANDLES).select(
        *schemas.CANDLE.names
    )
    assert collect_rows(decoded_df) == [
        {name: row[name] for name in schemas.CANDLE.names}
    ]


def test_delta_merge_is_valid_sql_and_preserves_detected_at(spark):
    statement = build_merge_statement(
        "/lake", schemas.STORED_ANOMALY.names, ANOMALIES.keys, oldest=0
    )
    assert "updated_at = new" in statement and "detected_at = new" not in statement
    # Without the Delta extension, only parsing can be tested: Spark fails at table resolution.
    with pytest.raises((AnalysisException, Py4JJavaError)) as exc_info:
        spark.sql(statement, changes=make_df(spark, [], STAGED_SCHEMA))
    assert not isinstance(exc_info.value, ParseException) and "delta" in str(
        exc_info.value
    )


def test_kafka_source_applies_rate_limit_and_matches_file_topic_schema(make_store):
    store = make_store(kafka_servers="broker:9092", intake=70)
    options = store.topic.read_options(store.settings.intake)
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("trades", "70")
    assert store.dead_letters.name == "trades_dlq"

    record = dict(
        key=b"A-B", value=b"{}", topic="trades", partition=2, offset=9, timestamp=START
    )
    schema_ddl = "key binary, value binary, topic string, partition int, offset long"
    messages_df = from_kafka_records(
        make_df(store.spark, [record], f"{schema_ddl}, timestamp timestamp")
    )
    assert messages_df.schema == schemas.TOPIC_MESSAGE
    assert collect_sorted_values(messages_df, *messages_df.columns) == [
        (2, 9, "trades", START, "A-B", b"{}")
    ]
