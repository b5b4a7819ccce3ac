"""As-of joins and skew-resistant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.times import to_micros
from wickline.operators.ordering import SLICE_COLUMN
from wickline.storage import checkpoint_to_shared_dir

BROADCAST_ROWS = 200_000
# Keys with more rows than this are hot and are salted into buckets of about this size.
ROWS_PER_SHARE = 50_000
# Only the most frequent keys are salted. Any other key has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join ``rows`` on possibly skewed ``keys`` to a lookup table with one row per key.

    The lookup is broadcast if ``lookup_row_count`` is small. Otherwise rows are counted by key
    and hot keys are salted. Only lookup rows for hot keys are replicated, once per salt bucket.
    """
    keys = list(keys)
    if lookup_row_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), keys, how)
    bucket_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SHARE).alias("_shares")
    )
    hot_keys = checkpoint_to_shared_dir(
        bucket_counts.filter("_shares > 1")
        .orderBy(F.desc("_shares"))
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.coalesce("_shares", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*hashable_columns), num_buckets))
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def asof_join(
    rows: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    at: Column | str,
    quoted_at: str,
    tolerance: timedelta,
    slice_span: timedelta,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Add the value columns of the nearest quote with the same key, or nulls if none matches.

    A quote matches if its timestamp equals ``at`` or is within ``tolerance`` in ``direction``.
    Quotes must be unique by key and time. To avoid a range join, rows and quotes are unioned and
    sorted within slices of ``slice_span``, and each slice's last quote is carried over to the
    following slices within tolerance.
    """
    sign = 1 if direction == "backward" else -1
    value_columns = [name for name in quotes.columns if name not in (*keys, quoted_at)]

    def slice_index(position: Column) -> Column:
        return F.floor(position / to_micros(slice_span))

    def assign_slices(df: DataFrame, time_column: Column | str) -> DataFrame:
        position = F.unix_micros(time_column) * sign
        return df.withColumns({"_at": position, SLICE_COLUMN: slice_index(position)})

    sliced_quotes = assign_slices(quotes, quoted_at).select(
        *keys, SLICE_COLUMN, "_at", F.struct("_at", *value_columns).alias("_quote")
    )
    max_slice = slice_index(F.col("_at") + to_micros(tolerance))
    carryover_quotes = (
        sliced_quotes.groupBy(*keys, SLICE_COLUMN)
        .agg(F.max("_at").alias("_at"), F.max("_quote").alias("_quote"))
        .filter(max_slice > F.col(SLICE_COLUMN))
        .withColumn(
            SLICE_COLUMN, F.explode(F.sequence(F.col(SLICE_COLUMN) + 1, max_slice))
        )
    )
    combined = (
        assign_slices(rows, at)
        .withColumn("_asks", F.lit(True))
        .unionByName(
            sliced_quotes.unionByName(carryover_quotes), allowMissingColumns=True
        )
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy("_at", F.asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = F.col("_at") - F.col("_nearest._at") <= to_micros(tolerance)
    matched_columns = [
        F.when(within_tolerance, F.col("_nearest")[name]).alias(name)
        for name in value_columns
    ]
    return (
        combined.withColumn(
            "_nearest", F.last("_quote", ignorenulls=True).over(running_window)
        )
        .filter("_asks")
        .select(*rows.columns, *matched_columns)
    )
