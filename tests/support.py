"""Helpers to build test inputs and compare results, ignoring row order and float rounding."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.plans.catalog import JOBS
from wickline.schemas import TOPIC_MESSAGE, UNIQUE_TRADE
from wickline.sources.tables import TABLE_SCHEMAS, table_path
from wickline.streaming.store import Store

START = datetime(2025, 3, 10, tzinfo=UTC)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class TableFolder:
    """A directory of input tables and the SparkSession used to run jobs against them."""

    kind: str
    path: str
    spark: SparkSession

    def run(self, job_name: str) -> pa.Table:
        return JOBS[job_name](self.spark, self.path).toArrow()

    def query(self, sql: str) -> list[dict]:
        return run_sql(self.path, sql).to_pylist()


def time_at(seconds: float, start: datetime = START) -> datetime:
    return start + timedelta(seconds=seconds)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)


def make_trade(trade_id: object, seconds: float = 0, **overrides: object) -> dict:
    """Build a valid trade payload timestamped ``seconds`` after `START`, then apply overrides."""
    return {
        "trade_id": trade_id,
        "exchange": "kraken",
        "symbol": "BTC-USD",
        "price": 100.0,
        "quantity": 1.0,
        "side": "BUY",
        "trade_ts": to_epoch_millis(time_at(seconds)),
        "ingest_ts": to_epoch_millis(time_at(seconds)) + 40,
        **overrides,
    }


def make_message(offset: int, value: dict | bytes | None, **overrides: object) -> dict:
    return {
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_topic": "trades",
        "kafka_timestamp": START,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        **overrides,
    }


def make_candle(
    symbol: str, minute: float, close: float = 10.0, **overrides: object
) -> dict:
    """Build a valid candle table row whose window starts ``minute`` minutes after `START`."""
    return {
        "symbol": symbol,
        "window_start": time_at(60 * minute),
        "window_end": time_at(60 * minute + 60),
        **dict.fromkeys(("open", "high", "low", "close", "vwap"), close),
        **{"volume": 3.0, "buy_volume": 2.0, "sell_volume": 1.0, "trade_count": 2},
        "updated_at": START,
        **overrides,
    }


def make_anomaly(
    symbol: str, minute: float, zscore: float = 4.0, **overrides: object
) -> dict:
    """Build an anomaly table row whose window starts ``minute`` minutes after `START`."""
    return {
        "symbol": symbol,
        "window_start": time_at(60 * minute),
        "window_end": time_at(60 * minute + 300),
        "metric": "max_trade_notional",
        **{"value": 10.0 + zscore, "mean": 10.0, "stddev": 1.0, "zscore": zscore},
        "detected_at": START,
        "updated_at": START,
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows: Iterable[dict], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct), struct)


def make_trades_df(spark, trades: Iterable[dict]) -> DataFrame:
    """Create an analytics input DataFrame from trade payloads, deriving ``event_time``."""
    rows = (
        {**row, "event_time": time_at(row["trade_ts"] / 1000, _EPOCH)} for row in trades
    )
    return make_df(spark, rows, UNIQUE_TRADE)


def publish_messages(
    store: Store, *values: dict | bytes | None, **overrides: object
) -> None:
    """Append one file of messages to the store's topic, assigning unused offsets."""
    topic_dir = Path(store.settings.path("topic"))
    base_offset = 1000 * len(list(topic_dir.glob("*")))
    messages = (
        make_message(base_offset + i, value, **overrides)
        for i, value in enumerate(values)
    )
    append_parquet_file(topic_dir, messages, TOPIC_MESSAGE)


def append_parquet_file(
    directory: str | Path, rows: Iterable[dict], schema: StructType
) -> None:
    """Atomically add a Parquet file to a directory that a streaming query may be reading."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(directory.iterdir())):05d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), directory / f"_{filename}")
    (directory / f"_{filename}").rename(directory / filename)


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else table


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted(row[0] if len(columns) == 1 else row for row in rows)


def group_rows(rows: Iterable[dict], *keys: str) -> dict[object, list[dict]]:
    """Group rows by one column or a tuple of columns, preserving input order within each group."""
    groups = {}
    for row in rows:
        groups.setdefault(itemgetter(*keys)(row), []).append(row)
    return groups


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = row.keys() == expected_row.keys() and all(
            _values_match(row[name], expected_row[name]) for name in row
        )
        assert (
            rows_match
        ), f"found {row}\nwanted {expected_row}\nin {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the SQL result's column names, column order, types and rows."""
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        both_nan = math.isnan(value) and math.isnan(expected)
        return both_nan or math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float columns first, so float rounding doesn't reorder rows."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in values
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.6e}" for value in values if isinstance(value, float)
    ]
