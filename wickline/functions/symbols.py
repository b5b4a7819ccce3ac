"""Normalize trading pair symbols to BASE-QUOTE and convert them to venue-specific formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote assets recognized as the suffix of a symbol that has no separator.
QUOTE_ASSETS = ("USDT", "USDC", "USD", "EUR", "GBP", "BTC", "ETH")

_CONCATENATED_PAIR_PATTERN = rf"^([^-]+)({'|'.join(QUOTE_ASSETS)})\z"


def normalize_symbol(symbol: Column | str) -> Column:
    """Normalize symbols such as ``btc/usd`` and ``BTCUSD`` to ``BTC-USD``.

    Does not trim whitespace or infer unknown quote assets.
    """
    hyphenated = F.replace(F.upper(symbol), F.lit("/"), F.lit("-"))
    return F.regexp_replace(hyphenated, _CONCATENATED_PAIR_PATTERN, "$1-$2")


def to_binance_stream(symbol: Column | str) -> Column:
    """Convert a symbol to a Binance stream name, e.g. ``BTC-USD`` to ``btcusd@aggTrade``."""
    return F.concat(F.lower(F.replace(symbol, F.lit("-"))), F.lit("@aggTrade"))


def to_kraken_symbol(symbol: Column | str) -> Column:
    """Convert a symbol to Kraken's format, e.g. ``BTC-USD`` to ``BTC/USD``."""
    return F.replace(symbol, F.lit("-"), F.lit("/"))


def is_pair(symbol: Column | str) -> Column:
    """Check that the symbol is two non-empty assets separated by a single hyphen."""
    return F.rlike(symbol, F.lit(r"^[^-]+-[^-]+\z"))


def base_asset(pair: Column | str) -> Column:
    return F.substring_index(pair, "-", 1)


def quote_asset(pair: Column | str) -> Column:
    return F.substring_index(pair, "-", -1)
