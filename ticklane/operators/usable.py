"""Filters that select valid trades for analysis.

The history retains every message, including malformed ones, so each analysis first applies the filter it needs.
Trades are never deduplicated, and strings are never trimmed or case-normalized.
"""

from pyspark.sql import DataFrame

from ticklane.functions.numbers import is_positive
from ticklane.functions.trades import all_not_null


def filter_with_symbol_and_time(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null symbol and time."""
    return trades.filter(all_not_null("symbol", "original_time"))


def filter_valid_price(trades: DataFrame) -> DataFrame:
    """Return trades with a symbol, a time and a finite, positive price."""
    return filter_with_symbol_and_time(trades).filter(is_positive("price"))


def filter_valid_price_and_quantity(trades: DataFrame) -> DataFrame:
    """Return trades with a symbol, a time and a finite, positive price and quantity."""
    return filter_valid_price(trades).filter(is_positive("quantity"))
