"""Timestamp and duration helpers. Arithmetic uses epoch microseconds, so it is always in UTC."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Years 1900 to 9999 in epoch milliseconds, the range every Parquet timestamp encoding supports.
_VALID_MILLIS_RANGE = (-2_208_988_800_000, 253_402_300_799_999)

_ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def in_range(
    timestamp_col: str, start: datetime | None, end: datetime | None
) -> Column:
    """Check that the timestamp is between ``start`` and ``end``, inclusive. None is unbounded."""
    start_condition = F.lit(True) if start is None else F.col(timestamp_col) >= start
    return (
        start_condition
        if end is None
        else start_condition & (F.col(timestamp_col) <= end)
    )


def collect_epoch_hours(timestamp: Column | str) -> Column:
    """Aggregate timestamps into a set of epoch hours, whose size is bounded by the time range."""
    return F.collect_set(F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds()))


def epoch_hours_to_datetimes(epoch_hours: Iterable[int]) -> list[datetime]:
    """Convert the result of `collect_epoch_hours` to datetimes in ascending order."""
    return [EPOCH + hour * HOUR for hour in sorted(epoch_hours)]


def utc_date(timestamp: Column | str) -> Column:
    days = F.floor(F.unix_seconds(timestamp) / DAY.total_seconds())
    return F.date_from_unix_date(days.cast("int"))


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if it can't be converted or stored."""
    return F.when(millis.between(*_VALID_MILLIS_RANGE), F.timestamp_millis(millis))


def parse_timestamp(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds, or return null if it is invalid.

    Defaults to UTC if there is no offset. The format is validated first because a plain cast
    interprets ``12:30`` as a time on the current date.
    """
    text = F.replace(F.replace(text, F.lit("t"), F.lit("T")), F.lit("z"), F.lit("Z"))
    text_with_zone = F.when(text.rlike(_ISO_TIME + _ISO_ZONE + r"\z"), text).when(
        text.rlike(_ISO_TIME + r"\z"), F.concat(text, F.lit("Z"))
    )
    return text_with_zone.try_cast("timestamp_ltz")
