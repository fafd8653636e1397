"""Convert between log messages and history records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import event_time, iso_timestamp
from ticklane.functions.trades import buy_flag
from ticklane.operators.wire import decode_trades, encode_trade
from ticklane.sources.history import history_table, with_trade_date
from ticklane.sources.log import publish

# Trade columns exposed to charts and search indexes.
DISPLAY_COLUMNS = (
    "trade_id",
    "price",
    "quantity",
    "symbol",
    "side",
    "is_block_trade",
    "reduce_position_indicator",
    "timestamp",
    "is_buy",
    "prediction",
)


def with_derived_columns(trades: DataFrame) -> DataFrame:
    """Add the UTC date, the exact ``event_time``, the second-precision ``timestamp`` string and the buy flag."""
    return with_trade_date(trades).withColumns(
        {
            "event_time": event_time("original_time"),
            "timestamp": iso_timestamp("original_time"),
            "is_buy": buy_flag(),
        }
    )


def to_records(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Convert every batch or streaming message to an unscored history record, including malformed and late ones."""
    records = with_derived_columns(decode_trades(messages, payload_col)).drop(
        payload_col, "is_readable"
    )
    return records.withColumn("prediction", F.lit(None).cast("int"))


def backfill_history(log: DataFrame, path: str) -> DataFrame:
    """Rebuild the full history from the retained log and read it back."""
    history = history_table(log.sparkSession, path)
    history.replace(to_records(log))
    return history.read()


def replay_to_log(history: DataFrame, location: str) -> None:
    """Publish all records as wire messages in ``record_id`` order, to repopulate a log for reprocessing."""
    publish(
        history.select("record_id", encode_trade().alias("message")),
        location,
        ["record_id"],
    )
