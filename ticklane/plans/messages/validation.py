"""Validate trade messages and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.numbers import is_positive
from ticklane.functions.trades import BUY, SELL
from ticklane.operators.wire import TRADE_COLUMNS, decode_trades
from ticklane.sources.quarantine import TableWithQuarantine

OK = "ok"
_LOG_POSITION_COLUMNS = ("message_id", "log_shard", "log_offset", "logged_at")


def first_validation_error() -> Column:
    """Return a decoded message's first validation error, or ``ok``. The two boolean flags are not validated."""
    return (
        F.when(~F.col("is_readable"), "unreadable")
        .when(_is_blank("trade_id"), "bad_id")
        .when(_is_blank("symbol"), "bad_symbol")
        .when(F.col("original_time").isNull(), "bad_time")
        .when(~is_positive("price"), "bad_price")
        .when(~is_positive("quantity"), "bad_quantity")
        .when(F.col("side").isin(BUY, SELL), OK)
        .otherwise("bad_side")
    )


def quarantine_messages(log_df: DataFrame, output_path: str) -> None:
    """Route each message to either the accepted or the quarantine table in one pass, and commit both atomically.

    Valid messages are written as typed trades. Invalid messages are quarantined with their raw
    payload, log position and rejection ``reason``, so that they can be repaired and replayed.
    """
    validated_df = decode_trades(log_df).withColumn("reason", first_validation_error())
    get_validated_tables(log_df.sparkSession, output_path).replace(
        validated_df, F.col("reason") == OK
    )


def get_validated_tables(spark: SparkSession, output_path: str) -> TableWithQuarantine:
    """Return the accepted and quarantine tables written by ``quarantine_messages``."""
    return TableWithQuarantine(
        spark,
        output_path,
        (*_LOG_POSITION_COLUMNS, *TRADE_COLUMNS),
        (*_LOG_POSITION_COLUMNS, "payload", "reason"),
    )


def _is_blank(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit("")) == ""
