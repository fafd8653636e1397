"""Queries that run the history jobs and compute derived columns against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane import schemas
from ticklane.functions.epoch import parse_instant
from ticklane.functions.trades import predicted_class
from ticklane.operators.series import Series, series_row_number
from ticklane.operators.wire import TRADE_COLUMNS, decode_trades, encode_trade
from ticklane.plans.history import copies, quality, records
from ticklane.sources import exports
from ticklane.sources.dataset import read_table
from ticklane.sources.history import (
    history_table,
    filter_time_range,
    read_indexes,
    with_trade_date,
    write_indexes,
)
from ticklane.sources.log import read_log
from ticklane.sources.scratch import scratch_path

RANGE_START = "2025-03-27T06:30:00Z"
RANGE_END = "2025-03-29T18:00:00Z"


def backfill_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the log and read it back."""
    history = records.backfill_history(
        read_table(spark, data_dir, "trade_log"), scratch_path(spark, "history")
    )
    return history.select(
        "message_id", *TRADE_COLUMNS, "trade_date", "timestamp", "is_buy"
    )


def export_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as JSON Lines and read it back."""
    path = scratch_path(spark, "export")
    exports.write_json(_read_history(spark, data_dir), path)
    return exports.read_json(spark, path, schemas.TRADE_HISTORY)


def scan_history_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "trades*"
) -> DataFrame:
    """Write each index to its own table and return the union of those whose names match the pattern."""
    path = scratch_path(spark, "indexes")
    write_indexes(_read_history(spark, data_dir), path)
    matching = read_indexes(spark, path, pattern)
    return matching.select(
        "record_id",
        "index_name",
        "trade_id",
        "symbol",
        "original_time",
        "price",
        "quantity",
    )


def history_time_range(
    spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Write the history partitioned by date and read a time range using partition pruning."""
    table = history_table(spark, scratch_path(spark, "history"))
    table.replace(with_trade_date(_read_history(spark, data_dir)))
    return filter_time_range(
        table.read(), parse_instant(start), parse_instant(end)
    ).select(
        "record_id",
        "trade_id",
        "symbol",
        "side",
        "original_time",
        "price",
        "quantity",
        "trade_date",
    )


def replay_history_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history as wire messages, then read them back from the log and decode them."""
    location = scratch_path(spark, "log")
    records.replay_to_log(_read_history(spark, data_dir), location)
    message = F.col("payload").cast("string")
    decoded_columns = (
        "trade_id",
        "original_time",
        "price",
        "quantity",
        "side",
        "symbol",
    )
    return decode_trades(read_log(spark, location, origin="record_id bigint")).select(
        "record_id",
        message.alias("message"),
        F.array_join(F.json_object_keys(message), ",").alias("key_list"),
        *decoded_columns,
    )


def dedupe_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated history and return each trade with its ``copy_count``."""
    deduplicated = copies.dedupe_history(
        _read_history(spark, data_dir), scratch_path(spark, "deduplicated")
    )
    output_columns = (
        "record_id",
        "symbol",
        "trade_id",
        "original_time",
        "price",
        "quantity",
        "prediction",
    )
    return deduplicated.select(*output_columns, "copy_count", "has_conflict")


def merge_log_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the history by trade, upsert the log into it, and read the result back."""
    output = scratch_path(spark, "merged")
    copies.init_keyed_history(_read_history(spark, data_dir), output)
    merged = copies.merge_log(read_table(spark, data_dir, "trade_log"), output)
    return merged.select(
        "symbol", "trade_id", "original_time", "price", "quantity", "side", "outcome"
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per index."""
    return quality.quality_report(_read_history(spark, data_dir))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading gaps longer than ten minutes."""
    return quality.trading_gaps(_read_history(spark, data_dir))


def index_sizes(
    spark: SparkSession, data_dir: str, pattern: str = "trades*"
) -> DataFrame:
    """Return the record count and time range of each index that matches the pattern."""
    by_index = scan_history_pattern(spark, data_dir, pattern).groupBy("index_name")
    time_bounds = (
        F.min("original_time").alias("first_ms"),
        F.max("original_time").alias("last_ms"),
    )
    return by_index.agg(F.count("*").alias("record_count"), *time_bounds)


def exported_display_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the display columns used by charts as JSON and read them back."""
    path = scratch_path(spark, "export")
    display_rows = displayed_trades(spark, data_dir)
    exports.write_json(display_rows, path)
    return exports.read_json(spark, path, display_rows.schema)


def trades_in_range(
    spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Return the records in a time range from a history that is not partitioned by date."""
    return filter_time_range(
        _read_history(spark, data_dir), parse_instant(start), parse_instant(end)
    )


def trades_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each timestamped record a global sequence number, ``seq_no``, across all symbols."""
    timestamped = filter_time_range(_read_history(spark, data_dir)).select(
        "record_id", "original_time", "trade_id"
    )
    return Series.of_events(timestamped, [], schemas.HISTORY_ORDER).measure(
        seq_no=series_row_number()
    )


def displayed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with the ten display columns used by charts."""
    return _read_enriched_history(spark, data_dir).select(
        "record_id", *records.DISPLAY_COLUMNS
    )


def trade_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's epoch time as a timestamp and a UTC date."""
    return _read_enriched_history(spark, data_dir).select(
        "record_id", "event_time", "trade_date"
    )


def iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's time as an ISO-8601 string."""
    return _read_enriched_history(spark, data_dir).select("record_id", "timestamp")


def buy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's side and the ``is_buy`` model feature derived from it."""
    return _read_enriched_history(spark, data_dir).select("record_id", "side", "is_buy")


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's prediction as an integer class, defaulting to 0 for unscored records."""
    return _read_history(spark, data_dir).select(
        "record_id", predicted_class("prediction").alias("prediction")
    )


def reencoded_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each record through the wire format."""
    encoded = _read_history(spark, data_dir).select(
        "record_id", encode_trade().cast("binary").alias("payload")
    )
    return decode_trades(encoded).select("record_id", *TRADE_COLUMNS)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_history")


def _read_enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.with_derived_columns(_read_history(spark, data_dir))
