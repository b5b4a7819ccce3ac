"""Decode, encode, validate and repair Kafka trade messages in batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.functions.json import expand_struct, leading_object, to_json_object
from wickline.functions.numbers import is_non_negative, is_positive, parse_number
from wickline.functions.times import from_millis
from wickline.operators.ordering import first_per_key
from wickline.schemas import (
    DEAD_LETTER,
    KAFKA_POSITION,
    RAW_TRADE,
    STRING,
    TRADE,
    UNIQUE_TRADE,
    struct_of,
)


def notional() -> Column:
    """Return a trade's notional value in its quote currency."""
    return F.col("price") * F.col("quantity")


def has_valid_amounts() -> Column:
    return is_positive("price") & is_non_negative("quantity")


def is_accepted() -> Column:
    """Return whether a decoded message passes ingestion validation; never null."""
    has_identifiers = F.col("trade_id").isNotNull() & F.col("symbol").isNotNull()
    return has_identifiers & has_valid_amounts().eqNullSafe(True)


def is_malformed() -> Column:
    """Return whether a decoded message has no trade ID."""
    return F.col("trade_id").isNull()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value`` into trade fields and add ``event_time``. Unparseable fields are null."""
    trade = leading_object(F.col("msg_value").cast("string"), TRADE)
    decoded = messages.select("*", expand_struct(trade))
    return decoded.withColumn("event_time", from_millis(F.col("trade_ts")))


def encode_trades(trades: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the symbol) and ``msg_value`` (the trade fields as UTF-8 JSON)."""
    value = to_json_object(*TRADE.names).cast("binary")
    return trades.withColumns({"msg_key": F.col("symbol"), "msg_value": value})


def select_accepted_trades(decoded: DataFrame) -> DataFrame:
    """Return the messages that pass ingestion validation, in the raw table's schema."""
    return decoded.filter(is_accepted()).select(*RAW_TRADE.names)


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the messages without a trade ID, preserving their raw bytes."""
    return decoded.filter(is_malformed()).select(*DEAD_LETTER.names)


def classify_messages(decoded: DataFrame) -> DataFrame:
    """Add ``verdict`` (the first failed validation rule, or "valid") and an ``accepted`` flag.

    Ingestion enforces the first four rules. The rest apply only to the producer, so violations
    indicate that another client is writing to the topic.
    """
    symbol = F.col("symbol")
    rules = {
        "malformed": ~is_malformed(),
        "no_symbol": symbol.isNotNull(),
        "bad_price": is_positive("price"),
        "bad_quantity": is_non_negative("quantity"),
        "missing_field": (
            F.isnotnull("exchange") & F.isnotnull("trade_ts") & F.isnotnull("ingest_ts")
        ),
        "bad_side": F.col("side").isin("BUY", "SELL"),
        "symbol_case": symbol == F.upper(symbol),
    }
    violations = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    verdict = F.coalesce(*violations, F.lit("valid"))
    return decoded.withColumns({"verdict": verdict, "accepted": is_accepted()})


def recover_quoted_amounts(decoded: DataFrame) -> DataFrame:
    """Recover rejected messages that are valid once a quoted price or quantity is parsed."""
    amount_schema = struct_of(price=STRING, quantity=STRING)
    raw_amounts = leading_object(F.col("msg_value").cast("string"), amount_schema)
    repaired = {
        name: F.coalesce(name, parse_number(f"{name}_text"))
        for name in amount_schema.names
    }
    return (
        decoded.filter(~is_malformed() & ~is_accepted())
        .select("*", expand_struct(raw_amounts).alias("price_text", "quantity_text"))
        .withColumns(repaired)
        .filter(is_accepted())
        .select(*KAFKA_POSITION.names, *TRADE.names)
    )


def build_trade_history(
    raw_trades: DataFrame, schema: StructType = UNIQUE_TRADE
) -> DataFrame:
    """Deduplicate valid raw trades by trade ID, keeping the first by Kafka partition and offset."""
    valid_trades = raw_trades.filter(
        F.col("event_time").isNotNull() & has_valid_amounts()
    )
    return first_per_key(valid_trades, ["trade_id"], KAFKA_POSITION.names).select(
        *schema.names
    )
