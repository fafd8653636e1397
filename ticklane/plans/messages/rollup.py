"""An hourly rollup per symbol, maintained incrementally from daily loads of the log.

Each load's partial aggregates are stored alongside the rollup. When a day gains new messages,
its partial aggregates are replaced and only the affected hours are recomputed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    bucket_number,
    parse_instant,
    utc_date,
)
from ticklane.functions.trades import trade_value
from ticklane.operators.buckets import time_bucket
from ticklane.operators.usable import filter_valid_price_and_quantity
from ticklane.operators.wire import decode_trades
from ticklane.sources.scratch import materialize, scratch_scope
from ticklane.sources.tables import KeyedTable, collect_partition_values, union_existing

_KEYS = ("symbol", "bucket_ms")
_MERGE_AGGREGATES = {
    "trade_count": F.sum,
    "volume": F.sum,
    "turnover": F.sum,
    "low_price": F.min,
    "high_price": F.max,
}
# Separates the date from the message count in a load's commit tag.
_TAG_SIZE_SEPARATOR = "-of-"


def rollup_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the rollup table, which has one row per symbol and hour."""
    return KeyedTable(spark, path, _KEYS, slot=_trade_day())


def refresh_rollup(
    log_df: DataFrame, path: str, before: date | None = None
) -> list[date]:
    """Apply loads with new messages, oldest first and up to ``before`` (exclusive), and return their dates.

    A load contains all messages logged on one UTC date, so the job can run at any time of day.
    """
    table = rollup_table(log_df.sparkSession, path)
    applied_sizes = _get_applied_load_sizes(table)
    load_sizes = _get_load_sizes(log_df, applied_sizes)
    pending_dates = [
        day
        for day, size in sorted(load_sizes.items())
        if size > applied_sizes.get(day, 0) and (not before or day < before)
    ]
    for day in pending_dates:
        apply_load(log_df, day, path)
    if not table.changes.exists():
        table.upsert(
            _merge_partial_aggregates(summarize_hours(log_df.filter(F.lit(False))))
        )
    return pending_dates


def apply_load(log_df: DataFrame, day: date, path: str) -> bool:
    """Merge one day's messages into their trade hours, however late. Return False if already applied."""
    spark = log_df.sparkSession
    load_df = log_df.filter(
        (F.col("logged_at") >= _midnight(day))
        & (F.col("logged_at") < _midnight(day, days_later=1))
    )
    table = rollup_table(spark, path)
    tag = f"{day}{_TAG_SIZE_SEPARATOR}{load_df.count()}"
    if table.changes.tagged(tag):
        return False
    partials_table = KeyedTable(
        spark, f"{path}/_loads", (*_KEYS, "load_date"), slot=_trade_day()
    )
    with scratch_scope(spark):
        partials_df = materialize(
            summarize_hours(load_df).withColumn("load_date", F.lit(day))
        )
        existing_df = partials_table.read_slots(
            collect_partition_values(partials_df, _trade_day())
        )
        other_loads_df = (
            None
            if existing_df is None
            else existing_df.filter(F.col("load_date") != day).join(
                partials_df, list(_KEYS), "semi"
            )
        )
        partials_table.upsert(partials_df, tag)
        return table.upsert(
            _merge_partial_aggregates(union_existing(partials_df, other_loads_df)), tag
        )


def summarize_hours(load_df: DataFrame) -> DataFrame:
    """Compute one load's partial aggregates by symbol and trade hour."""
    trades_df = filter_valid_price_and_quantity(decode_trades(load_df))
    return trades_df.groupBy("symbol", time_bucket(HOUR_MS)).agg(
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.sum(trade_value()).alias("turnover"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()
    )
    return partials_df.groupBy(*_KEYS).agg(
        *agg_exprs, F.count("*").cast("int").alias("load_count")
    )


def _get_applied_load_sizes(table: KeyedTable) -> dict[date, int]:
    """Return the message count of each load when it was last applied."""
    parsed_tags = (
        commit.tag.split(_TAG_SIZE_SEPARATOR)
        for commit in table.changes.commits()
        if _TAG_SIZE_SEPARATOR in commit.tag
    )
    return {date.fromisoformat(day): int(size) for day, size in parsed_tags}


def _get_load_sizes(
    log_df: DataFrame, applied_sizes: dict[date, int]
) -> dict[date, int]:
    """Count messages per day. Days before the latest applied load are rescanned only on a total count mismatch."""

    def count_by_day(messages_df: DataFrame) -> dict[date, int]:
        return dict(
            messages_df.groupBy(utc_date(F.unix_millis("logged_at"))).count().collect()
        )

    if applied_sizes:
        load_sizes = applied_sizes | count_by_day(
            log_df.filter(F.col("logged_at") >= _midnight(max(applied_sizes)))
        )
        if sum(load_sizes.values()) == log_df.count():
            return load_sizes
    return count_by_day(log_df)


def _midnight(day: date, days_later: int = 0) -> Column:
    return F.timestamp_millis(
        F.lit(parse_instant(day.isoformat()) + days_later * DAY_MS)
    )


def _trade_day() -> Column:
    return bucket_number("bucket_ms", DAY_MS)
