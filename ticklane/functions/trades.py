"""Column expressions for trade fields and feed topics."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, as_column

# Trade side values and the public trade topic prefix, as defined by the exchange.
BUY = "Buy"
SELL = "Sell"
TOPIC_PREFIX = "publicTrade."


def all_not_null(*values: ColumnOrName) -> Column:
    """Check that all values are non-null."""
    return reduce(and_, (as_column(value).isNotNull() for value in values), F.lit(True))


def buy_flag(side: ColumnOrName = "side") -> Column:
    """Return 1.0 if the side is exactly ``Buy``, and 0.0 for any other value, including null."""
    return as_column(side).eqNullSafe(BUY).cast("double")


def price_direction(price: ColumnOrName, next_price: ColumnOrName) -> Column:
    """Return 1 if the next price is strictly higher, 0 if it is equal or lower, and null if either is missing."""
    return (as_column(next_price) > as_column(price)).cast("int")


def trade_value() -> Column:
    """Return the trade's notional value in the quote currency."""
    return F.col("price") * F.col("quantity")


def predicted_class(prediction: ColumnOrName) -> Column:
    """Cast a prediction to an integer class, defaulting nulls to 0 ("not up")."""
    return F.coalesce(as_column(prediction).cast("int"), F.lit(0))


def topic_name(symbol: ColumnOrName) -> Column:
    """Return the feed topic for a symbol's trades."""
    return F.concat(F.lit(TOPIC_PREFIX), as_column(symbol))


def topic_names_any(topic: ColumnOrName, symbols: ColumnOrName) -> Column:
    """Check whether the topic equals the trade topic of any symbol in the array. The result is never null."""
    return F.exists(
        symbols, lambda symbol: as_column(topic) == topic_name(symbol)
    ).eqNullSafe(True)


def topic_ends_with_any(topic: ColumnOrName, symbols: ColumnOrName) -> Column:
    """Check whether the topic ends with any symbol in the array (case-sensitive). The result is never null."""
    return F.exists(symbols, lambda symbol: F.endswith(topic, symbol)).eqNullSafe(True)


def topic_ends_with_one_of(topic: ColumnOrName, symbols: Iterable[str]) -> Column:
    """Like ``topic_ends_with_any``, but for literal symbols, using one set lookup per distinct symbol length."""
    symbols_by_length: dict[int, list[str]] = {}
    for symbol in symbols:
        symbols_by_length.setdefault(len(symbol), []).append(symbol)
    conditions = (
        F.right(topic, F.lit(length)).isin(suffixes)
        for length, suffixes in symbols_by_length.items()
    )
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)
