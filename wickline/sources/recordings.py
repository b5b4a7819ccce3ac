"""Read recorded JSON Lines files and parse their trades for replay."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.json import expand_struct, whole_object
from wickline.functions.numbers import parse_number
from wickline.functions.symbols import normalize_symbol
from wickline.operators.joins import lookup_join
from wickline.operators.ordering import add_row_numbers
from wickline.operators.trades import is_accepted
from wickline.schemas import FILE_LINE, STRING, TRADE, LONG, struct_of
from wickline.sources.tables import create_empty_df
from wickline.storage import Location, checkpoint_to_shared_dir

log = logging.getLogger(__name__)

REPLAY_VENUE = "synthetic"

_RECORDED_TRADE_SCHEMA = struct_of(
    trade_id=STRING,
    symbol=STRING,
    price=STRING,
    quantity=STRING,
    side=STRING,
    trade_ts=LONG,
    ingest_ts=LONG,
)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files as one row per line, with the full file path and a 1-based line number.

    Each path may be a file, directory or glob. Paths that match nothing are skipped. Large files
    are read and numbered in parallel.
    """
    existing_paths = [
        path for path in paths if Location(spark, path).matches_anything()
    ]
    for path in sorted(set(paths) - set(existing_paths)):
        log.warning("nothing to read at %s", path)
    if not existing_paths:
        return create_empty_df(spark, FILE_LINE)
    lines = spark.read.text(existing_paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place_in_block"),
        F.col("value").alias("line"),
    )
    numbered_lines = add_row_numbers(
        lines, ["block", "place_in_block"], keys=["file_name"]
    )
    return numbered_lines.select("file_name", F.col("row_no").alias("line_no"), "line")


def parse_recorded_trades(lines: DataFrame, symbols: DataFrame) -> DataFrame:
    """Parse valid trades for the subscribed ``symbols`` and assign them to the replay venue.

    Subscription symbols are normalized here, but recorded symbols must already be normalized.
    ``row_no`` orders each file's trades by event time. Blank and malformed lines are skipped.
    """
    parsed_trade = whole_object(F.col("line"), _RECORDED_TRADE_SCHEMA)
    trades = lines.select(
        "file_name", "line_no", expand_struct(parsed_trade)
    ).withColumns(
        {
            "trade_id": F.concat(F.lit(f"{REPLAY_VENUE}:"), "trade_id"),
            "exchange": F.lit(REPLAY_VENUE),
            "price": parse_number("price"),
            "quantity": parse_number("quantity"),
        }
    )
    is_valid = (
        is_accepted() & F.isnotnull("trade_ts") & F.col("side").isin("BUY", "SELL")
    )
    subscriptions = symbols.select(normalize_symbol("symbol").alias("symbol"))
    subscribed_trades = lookup_join(
        trades.filter(is_valid), subscriptions, ["symbol"], symbols.count(), "left_semi"
    )
    numbered_trades = add_row_numbers(
        checkpoint_to_shared_dir(subscribed_trades),
        ["trade_ts", "line_no"],
        keys=["file_name"],
    )
    return numbered_trades.select("file_name", "line_no", "row_no", *TRADE.names)
