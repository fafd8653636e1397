"""Single-pass, bounded-memory aggregations for cases where a documented approximation error is acceptable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import DAY_MS, HOUR_MS, iso_date, utc_date
from ticklane.functions.numbers import is_finite
from ticklane.functions.trades import all_not_null, trade_value
from ticklane.operators.buckets import time_bucket
from ticklane.operators.terms import MEDIAN_ACCURACY, top_per_group
from ticklane.operators.usable import (
    filter_with_symbol_and_time,
    filter_valid_price_and_quantity,
)

ALL_DAYS = "all"

# HyperLogLog with 2**14 registers estimates distinct counts with a standard error of 0.8%.
_HLL_BITS = 14
# A KLL quantile sketch of this size has a rank error of about 0.1%.
_KLL_SIZE = 3_000
_PERCENTILES = (50, 90, 99)


def median_price(
    trades: DataFrame, key: str = "symbol", width_ms: int = HOUR_MS
) -> DataFrame:
    """Compute the count and approximate median price (0.1% rank error) per key and bucket, batch or streaming."""
    valid_trades = trades.filter(
        all_not_null(key, "original_time") & is_finite("price")
    )
    medians = valid_trades.groupBy(time_bucket(width_ms), key).agg(
        F.count("*").alias("trade_count"),
        F.percentile_approx("price", 0.5, MEDIAN_ACCURACY).alias("median_price"),
    )
    return medians.select(key, "bucket_ms", "trade_count", "median_price")


def active_symbols(history: DataFrame, size: int = 5) -> DataFrame:
    """Return each day's top symbols by trade count.

    Counting by symbol and day uses less memory and is faster than a frequent-items sketch, and can
    spill to disk if needed. ``estimated_count`` is therefore exact.
    """
    counts = (
        filter_with_symbol_and_time(history)
        .groupBy(time_bucket(DAY_MS), "symbol")
        .count()
    )
    totals = counts.groupBy("bucket_ms").agg(F.sum("count").alias("day_count"))
    top_symbols = top_per_group(
        counts, ["bucket_ms"], [F.desc("count"), "symbol"], size, "activity_rank"
    )
    daily_top = top_symbols.join(totals, "bucket_ms").withColumn(
        "trade_date", utc_date("bucket_ms")
    )
    return daily_top.select(
        "trade_date",
        "activity_rank",
        "symbol",
        F.col("count").alias("estimated_count"),
        "day_count",
    )


def distinct_trades(history: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trades per day, merging the daily sketches for the overall estimate."""
    trades = filter_with_symbol_and_time(history).filter(F.col("trade_id").isNotNull())
    daily_sketches = trades.groupBy(time_bucket(DAY_MS)).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("symbol", "trade_id"), _HLL_BITS).alias("sketch"),
    )
    by_period = _explode_daily_and_overall(daily_sketches).groupBy("trade_day")
    return by_period.agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_trades"),
    )


def trade_value_percentiles(history: DataFrame) -> DataFrame:
    """Estimate trade value percentiles per symbol, by day and overall. The count and maximum are exact."""
    daily_sketches = (
        filter_valid_price_and_quantity(history)
        .groupBy("symbol", time_bucket(DAY_MS))
        .agg(
            F.count("*").alias("trade_count"),
            F.max(trade_value()).alias("max_value"),
            F.kll_sketch_agg_double(trade_value(), _KLL_SIZE).alias("sketch"),
        )
    )
    by_period = _explode_daily_and_overall(daily_sketches).groupBy(
        "symbol", "trade_day"
    )
    merged = by_period.agg(
        F.sum("trade_count").alias("trade_count"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    percentiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(percent / 100)).alias(
            f"p{percent}_value"
        )
        for percent in _PERCENTILES
    )
    return merged.select(
        "symbol", "trade_day", "trade_count", *percentiles, "max_value"
    )


def _explode_daily_and_overall(daily_sketches: DataFrame) -> DataFrame:
    return daily_sketches.withColumn(
        "trade_day", F.explode(F.array(iso_date("bucket_ms"), F.lit(ALL_DAYS)))
    )
