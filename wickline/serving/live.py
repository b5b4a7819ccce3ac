"""Incremental updates to the terminal's watchlist and anomaly feed.

Both use arrival order rather than event time. Rows loaded from storage have null arrival columns
and are treated as the earliest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.operators.ordering import last_per_key, add_row_numbers, top_rows
from wickline.schemas import ANOMALY, CANDLE, TIMESTAMP, LONG, struct_of
from wickline.serving import api
from wickline.sources.frames import ARRIVAL_COLUMNS

FEED_LENGTH = 50

_ARRIVAL_SCHEMA = struct_of(received_at=TIMESTAMP, frame_id=LONG)
_ROW_NUMBER_SCHEMA = struct_of(row_no=LONG)
_SUMMARY_SCHEMA = StructType(
    [CANDLE[name] for name in ("symbol", *api.SUMMARY_COLUMNS)]
)

WATCHLIST_ROW = struct_of(_SUMMARY_SCHEMA, _ARRIVAL_SCHEMA)
FEED_ROW = struct_of(_ROW_NUMBER_SCHEMA, ANOMALY, _ARRIVAL_SCHEMA)


def seed_watchlist(candles: DataFrame) -> DataFrame:
    return _add_null_arrival_columns(api.build_summary(candles))


def advance_watchlist(watchlist: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Upsert the latest arrival for each symbol, even if it belongs to an older window."""
    combined = watchlist.unionByName(arrivals.select(*WATCHLIST_ROW.names))
    return last_per_key(combined, ["symbol"], ARRIVAL_COLUMNS)


def sorted_watchlist(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist's display columns, with rows numbered in symbol order."""
    return add_row_numbers(watchlist.select(*_SUMMARY_SCHEMA.names), ["symbol"])


def seed_anomaly_feed(anomalies: DataFrame, length: int = FEED_LENGTH) -> DataFrame:
    return _add_null_arrival_columns(api.recent_anomalies(anomalies, length)).select(
        *FEED_ROW.names
    )


def advance_anomaly_feed(
    feed: DataFrame, arrivals: DataFrame, length: int = FEED_LENGTH
) -> DataFrame:
    """Return the last ``length`` events, newest first. Updates to a window are not deduplicated."""
    entries = feed.withColumnRenamed("row_no", "was").unionByName(
        arrivals, allowMissingColumns=True
    )
    newest_first = [*map(F.desc_nulls_last, ARRIVAL_COLUMNS), "was", "symbol"]
    return top_rows(entries, newest_first, length).select(*FEED_ROW.names)


def _add_null_arrival_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in _ARRIVAL_SCHEMA}
    )
