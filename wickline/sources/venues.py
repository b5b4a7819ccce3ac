"""Normalize raw Coinbase, Binance and Kraken feed messages to a common trade schema.

Each venue defines only its message schema and field mapping. All venues are read in a single scan
and validated with the same rules, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wickline.functions.json import (
    expand_struct,
    bind_once,
    whole_object,
    whole_object_with_lists,
)
from wickline.functions.numbers import parse_number
from wickline.functions.symbols import normalize_symbol
from wickline.functions.times import parse_timestamp
from wickline.operators.trades import is_accepted
from wickline.schemas import BOOLEAN, STRING, TRADE, LONG, struct_of

# IDs and amounts are declared as strings to accept both JSON strings and JSON numbers.
_COINBASE_TRADE_SCHEMA = struct_of(
    trade_id=STRING,
    product_id=STRING,
    price=STRING,
    size=STRING,
    side=STRING,
    time=STRING,
)
_COINBASE_MESSAGE_SCHEMA = struct_of(
    channel=STRING,
    events=ArrayType(struct_of(trades=ArrayType(_COINBASE_TRADE_SCHEMA))),
)

_BINANCE_TRADE_SCHEMA = struct_of(
    e=STRING, a=STRING, s=STRING, p=STRING, q=STRING, m=BOOLEAN, T=LONG
)
_BINANCE_MESSAGE_SCHEMA = struct_of(_BINANCE_TRADE_SCHEMA, data=_BINANCE_TRADE_SCHEMA)

_KRAKEN_TRADE_SCHEMA = struct_of(
    trade_id=STRING,
    symbol=STRING,
    price=STRING,
    qty=STRING,
    side=STRING,
    timestamp=STRING,
)
_KRAKEN_MESSAGE_SCHEMA = struct_of(channel=STRING, data=ArrayType(_KRAKEN_TRADE_SCHEMA))


def _parse_coinbase_entries(raw: Column) -> Column:
    """Parse the trade arrays nested in ``events``. ``side`` is the maker side (buy if missing)."""

    def to_entry(trade: Column) -> Column:
        is_taker_buy = F.lower(trade["side"]) != "buy"
        return _build_entry(
            trade,
            "trade_id",
            "product_id",
            "price",
            "size",
            is_taker_buy,
            text=trade["time"],
        )

    def get_entries(message: Column) -> Column:
        trades = F.flatten(F.array_compact(message["events"]["trades"]))
        return _extract_entries(
            message, message["channel"] == "market_trades", trades, to_entry
        )

    return bind_once(
        whole_object_with_lists(raw, _COINBASE_MESSAGE_SCHEMA), get_entries
    )


def _parse_binance_entries(raw: Column) -> Column:
    """Parse a single trade, top-level or nested in ``data``. ``m`` is true if the taker sold."""

    def to_entry(trade: Column) -> Column:
        return _build_entry(
            trade, "a", "s", "p", "q", ~trade["m"].eqNullSafe(True), millis=trade["T"]
        )

    def get_entries(message: Column) -> Column:
        trade = F.coalesce(message["data"], message.dropFields("data"))
        return _extract_entries(
            message, trade["e"] == "aggTrade", F.array(trade), to_entry
        )

    return bind_once(whole_object(raw, _BINANCE_MESSAGE_SCHEMA), get_entries)


def _parse_kraken_entries(raw: Column) -> Column:
    """Parse a flat array of trades. ``side`` is the taker side; anything but buy means sell."""

    def to_entry(trade: Column) -> Column:
        is_taker_buy = F.lower(trade["side"]) == "buy"
        return _build_entry(
            trade,
            "trade_id",
            "symbol",
            "price",
            "qty",
            is_taker_buy,
            text=trade["timestamp"],
        )

    def get_entries(message: Column) -> Column:
        return _extract_entries(
            message, message["channel"] == "trade", message["data"], to_entry
        )

    return bind_once(whole_object_with_lists(raw, _KRAKEN_MESSAGE_SCHEMA), get_entries)


_VENUE_PARSERS = {
    "coinbase": _parse_coinbase_entries,
    "binance": _parse_binance_entries,
    "kraken": _parse_kraken_entries,
}
VENUES = tuple(_VENUE_PARSERS)


def validate_venues(venues: Sequence[str]) -> None:
    if not venues or not set(venues) <= set(VENUES):
        raise ValueError(
            f"sources must be among {', '.join(VENUES)}, not {list(venues)}"
        )


def parse_trade_entries(venues: Sequence[str] = VENUES) -> Column:
    """Parse a raw message into an array of unvalidated trade entries, or null if it is malformed.

    Messages from venues not listed in ``venues`` have no entries.
    """
    validate_venues(venues)
    raw = F.col("raw")
    entries = F.when(
        whole_object(raw, struct_of(channel=STRING)).isNotNull(), F.array()
    )
    for venue in venues:
        entries = F.when(F.col("venue") == venue, _VENUE_PARSERS[venue](raw)).otherwise(
            entries
        )
    return entries


def normalize_venue_messages(
    messages: DataFrame, venues: Sequence[str] = VENUES
) -> DataFrame:
    """Extract valid trades and their lineage columns from a batch or stream of raw messages.

    ``entry_no`` is the 1-based position within the message. Invalid entries are dropped without
    affecting the rest of the message. ``ingest_ts`` is the receipt time, so reruns are
    deterministic.
    """
    exploded_entries = messages.filter(F.col("venue").isin(*venues)).select(
        "message_id", "received_at", "venue", F.posexplode(parse_trade_entries(venues))
    )
    entry = F.col("col")
    trade_ts = F.coalesce(
        entry["millis"], F.unix_millis(parse_timestamp(entry["text"]))
    )
    trade = F.struct(
        F.concat("venue", F.lit(":"), entry["id"]).alias("trade_id"),
        F.col("venue").alias("exchange"),
        normalize_symbol(entry["symbol"]).alias("symbol"),
        parse_number(entry["price"]).alias("price"),
        parse_number(entry["quantity"]).alias("quantity"),
        F.when(entry["bought"], "BUY").otherwise("SELL").alias("side"),
        trade_ts.alias("trade_ts"),
        F.unix_millis("received_at").alias("ingest_ts"),
    )
    entry_no = (F.col("pos") + 1).cast("long").alias("entry_no")
    return (
        exploded_entries.select(
            "received_at", "message_id", entry_no, expand_struct(trade)
        )
        .filter(is_accepted() & F.col("trade_ts").isNotNull())
        .select("received_at", "message_id", "entry_no", *TRADE.names)
    )


def _extract_entries(
    message: Column,
    is_trade_message: Column,
    trades: Column,
    to_entry: Callable[[Column], Column],
) -> Column:
    entries = F.when(is_trade_message, F.transform(trades, to_entry))
    return F.when(message.isNotNull(), F.coalesce(entries, F.array()))


def _build_entry(
    trade: Column,
    trade_id_field: str,
    symbol_field: str,
    price_field: str,
    quantity_field: str,
    is_taker_buy: Column,
    text: Column | None = None,
    millis: Column | None = None,
) -> Column:
    """Build the common entry struct. Pass the trade time as ``text`` or as epoch ``millis``."""
    return F.struct(
        trade[trade_id_field].alias("id"),
        trade[symbol_field].alias("symbol"),
        trade[price_field].alias("price"),
        trade[quantity_field].alias("quantity"),
        is_taker_buy.alias("bought"),
        F.lit(text).cast("string").alias("text"),
        F.lit(millis).cast("long").alias("millis"),
    )
