"""Label each trade by whether the next price is higher."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.numbers import is_finite
from ticklane.functions.trades import buy_flag, price_direction, all_not_null
from ticklane.operators.series import BlockWindowFunction, Series, next_value
from ticklane.schemas import HISTORY_ORDER, TRAINING_COLUMNS
from ticklane.sources import exports
from ticklane.sources.scratch import materialize, scratch_scope
from ticklane.sources.tables import Table

BY_SYMBOL = ("symbol",)
ACROSS_SYMBOLS = ()


def filter_labellable_trades(
    trades: DataFrame, keys: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Keep trades with non-null keys, a timestamp and finite features, and add the ``is_buy`` flag."""
    valid_trades = trades.filter(
        all_not_null(*keys, "original_time") & is_finite("price", "quantity")
    )
    return valid_trades.withColumn("is_buy", buy_flag())


def with_next_price(
    trades: DataFrame,
    keys: Sequence[str] = BY_SYMBOL,
    order: Sequence[str] = HISTORY_ORDER,
    **measures: BlockWindowFunction,
) -> DataFrame:
    """Return the labellable trades with the ``next_price`` in their series, regardless of the time gap.

    Additional window functions passed as ``measures`` are computed over the same series in the same shuffle.
    """
    return Series.of_events(
        filter_labellable_trades(trades, keys), keys, order
    ).measure(next_price=next_value("price"), **measures)


def with_target(trades: DataFrame) -> DataFrame:
    """Add ``target`` and drop the last trade of each series, which has no next price."""
    return trades.filter(F.col("next_price").isNotNull()).withColumn(
        "target", price_direction("price", "next_price")
    )


def label_trades(
    trades: DataFrame,
    keys: Sequence[str] = BY_SYMBOL,
    order: Sequence[str] = HISTORY_ORDER,
    **measures: BlockWindowFunction,
) -> DataFrame:
    """Return trades with their features and ``target``: 1 if the next price is strictly higher, else 0."""
    return with_target(with_next_price(trades, keys, order, **measures))


def build_training_set(
    history: DataFrame, output_path: str, keys: Sequence[str] = ACROSS_SYMBOLS
) -> DataFrame:
    """Export the history, label the export and write the training CSV. Returns the examples.

    Writes the JSON ``export``, the ``examples`` table, which keeps each example's record id, and
    the ``csv``. By default all trades form one series regardless of symbol; with ``BY_SYMBOL``
    each price is compared only with the next price of the same symbol.
    """
    spark = history.sparkSession
    exports.write_json(history, f"{output_path}/export")
    exported = exports.read_json(spark, f"{output_path}/export", history.schema)
    table = Table(spark, f"{output_path}/examples")
    with scratch_scope(spark):
        # Labelling makes several passes, so materialize to parse the JSON only once.
        trades = materialize(
            exported.select(*keys, *HISTORY_ORDER, "price", "quantity", "side")
        )
        table.replace(label_trades(trades, keys).select("record_id", *TRAINING_COLUMNS))
    examples = table.read()
    exports.write_training_csv(examples, f"{output_path}/csv")
    return examples
