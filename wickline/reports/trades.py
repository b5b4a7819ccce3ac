"""Data profiling for the raw trades table: duplicate IDs, distinct counts and trade sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import utc_date
from wickline.operators.percentiles import approx_percentiles
from wickline.operators.trades import notional
from wickline.schemas import KAFKA_POSITION
from wickline.storage import checkpoint_to_shared_dir

# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
SKETCH_BITS = 14
# Each hash is 8 bytes, so this caps the broadcast at 16 MB.
BROADCAST_HASHES = 2_000_000

_TRADE_VALUE_COLUMNS = ("exchange", "symbol", "price", "quantity", "side", "trade_ts")


def duplicate_trades(raw_trades: DataFrame) -> DataFrame:
    """Find duplicate trade IDs and classify each by cause.

    ``replayed`` means the same message was stored more than once, ``resent`` means the same trade
    arrived in multiple messages, and ``conflict`` means different trades share an ID.
    """
    variants = (
        _find_duplicate_candidates(raw_trades)
        .groupBy("trade_id", *_TRADE_VALUE_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*KAFKA_POSITION.names).alias("messages"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
        )
    )
    cause = F.when(F.count("*") > 1, "conflict").when(F.sum("messages") > 1, "resent")
    classified = variants.groupBy("trade_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("messages").alias("messages"),
        F.count("*").alias("variants"),
        cause.otherwise("replayed").alias("cause"),
        F.try_subtract(F.max("last_ingest"), F.min("first_ingest")).alias(
            "ingest_span_ms"
        ),
    )
    return classified.filter(F.col("row_count") > 1)


def _find_duplicate_candidates(raw_trades: DataFrame) -> DataFrame:
    """Prefilter to rows with a duplicate ID hash; collisions may add a few false positives.

    Returns all rows if there are too many hashes to broadcast: a join would then shuffle every
    copy of a hot ID, which aggregating the unfiltered rows avoids.
    """
    hashed = raw_trades.withColumn("id_hash", F.xxhash64("trade_id"))
    duplicate_hashes = checkpoint_to_shared_dir(
        hashed.groupBy("id_hash").count().filter("count > 1").drop("count")
    )
    if duplicate_hashes.count() > BROADCAST_HASHES:
        return raw_trades
    return hashed.join(F.broadcast(duplicate_hashes), "id_hash", "left_semi")


def estimate_distinct_trades(raw_trades: DataFrame) -> DataFrame:
    """Count rows and estimate distinct IDs per symbol and UTC date, with an ``all`` dates rollup.

    The rollup merges the daily sketches, so trades are scanned once and no IDs are shuffled.
    """
    daily = (
        raw_trades.filter(F.isnotnull("event_time"))
        .groupBy("symbol", utc_date("event_time").alias("date"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("trade_id", SKETCH_BITS).alias("ids"),
        )
    )
    periods = F.array(F.col("date").cast("string"), F.lit("all"))
    return (
        daily.withColumn("period", F.explode(periods))
        .groupBy("symbol", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_trades"),
        )
    )


def notional_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate notional percentiles per symbol, for setting trade size limits."""
    notionals = trades.select("symbol", notional().alias("notional"))
    percentiles = approx_percentiles(notionals, ["symbol"], "notional")
    return percentiles.withColumnsRenamed(
        {"samples": "trade_count", "max": "max_notional"}
    )
