"""Entry points that run the trade log batch jobs and individual decoding steps on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.operators.json_text import decode_utf8
from ticklane.operators.wire import TRADE_COLUMNS, decode_trades
from ticklane.plans.messages import inspection, lag, rollup, validation
from ticklane.sources.dataset import read_table
from ticklane.sources.scratch import scratch_path


def quarantine_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log and read each message's outcome back from the accepted and quarantine tables."""
    output_path = scratch_path(spark, "validated")
    validation.quarantine_messages(_read_log(spark, data_dir), output_path)
    tables = validation.get_validated_tables(spark, output_path)
    accepted_df = tables.accepted().select(
        "message_id", F.lit(validation.OK).alias("outcome")
    )
    return accepted_df.union(tables.quarantined().select("message_id", "reason"))


def message_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in the log."""
    return inspection.profile_keys(_read_log(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion lag and out-of-order message counts."""
    return lag.build_lag_report(_read_log(spark, data_dir))


def refresh_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup incrementally from daily loads and read it back."""
    path = scratch_path(spark, "rollup")
    rollup.refresh_rollup(_read_log(spark, data_dir), path)
    return rollup.rollup_table(spark, path).read()


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload as text, returning null if it is missing or not valid UTF-8."""
    return _read_log(spark, data_dir).select(
        "message_id", decode_utf8("payload").alias("text")
    )


def unread_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message parses as a trade and which of its decoded fields are null."""
    null_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in TRADE_COLUMNS)
    )
    return decode_trades(_read_log(spark, data_dir)).select(
        "message_id", "is_readable", null_fields.alias("null_fields")
    )


def typed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into the eight typed trade columns."""
    return decode_trades(_read_log(spark, data_dir)).select(
        "message_id", *TRADE_COLUMNS
    )


def trade_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's price and quantity as doubles, with null for non-numeric values."""
    return typed_trades(spark, data_dir).select("message_id", "price", "quantity")


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_log")
