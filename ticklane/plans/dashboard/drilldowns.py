"""Per-symbol drill-downs for the dashboard panels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import MINUTE_MS, hour_of_day
from ticklane.functions.numbers import is_finite
from ticklane.functions.trades import BUY, SELL
from ticklane.operators.buckets import with_time_bucket
from ticklane.operators.joins import lookup_join
from ticklane.operators.quantiles import exact_median
from ticklane.operators.usable import (
    filter_with_symbol_and_time,
    filter_valid_price_and_quantity,
)

HOURS_PER_DAY = 24


def trades_by_hour(history: DataFrame) -> DataFrame:
    """Return each symbol's total ``trade_count`` and ``by_hour``, an array of 24 counts indexed by UTC hour."""
    counts = (
        filter_with_symbol_and_time(history)
        .groupBy("symbol", hour_of_day("original_time").alias("hour"))
        .count()
    )
    histograms = counts.groupBy("symbol").agg(
        F.sum("count").alias("trade_count"), _histogram_map("hour", "count")
    )
    hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    by_hour = F.transform(
        hours, lambda hour: F.coalesce(F.try_element_at("bars", hour), F.lit(0))
    )
    return histograms.select("symbol", "trade_count", by_hour.alias("by_hour"))


def hour_of_day_activity(history: DataFrame) -> DataFrame:
    """Return 24 rows per symbol with hourly trade counts and percentages. Peak ties go to the earliest hour."""
    hourly_counts = trades_by_hour(history).select(
        "symbol",
        F.col("trade_count").alias("total"),
        (F.array_position("by_hour", F.array_max("by_hour")) - 1).alias("peak"),
        F.posexplode("by_hour").alias("hour_of_day", "count"),
    )
    return hourly_counts.select(
        "symbol",
        "hour_of_day",
        F.col("count").alias("trade_count"),
        (100.0 * F.col("count") / F.col("total")).alias("pct"),
        (F.col("hour_of_day") == F.col("peak")).alias("is_peak"),
    )


def price_by_side_and_symbol(
    history: DataFrame, width_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute the trade count and exact median price per symbol and time bucket, pivoted by side."""
    trades = filter_with_symbol_and_time(history).filter(
        is_finite("price") & F.col("side").isin(BUY, SELL)
    )
    medians = exact_median(
        with_time_bucket(trades, width_ms),
        ["bucket_ms", "symbol", "side"],
        "price",
        "median",
    )
    sides = {"buy": F.col("side") == BUY, "sell": F.col("side") == SELL}
    return medians.groupBy("symbol", "bucket_ms").agg(
        *(
            F.sum(F.when(is_side, F.col("row_count")).otherwise(0)).alias(
                f"{name}_count"
            )
            for name, is_side in sides.items()
        ),
        *(
            F.max(F.when(is_side, F.col("median"))).alias(f"median_{name}_price")
            for name, is_side in sides.items()
        ),
    )


def price_histogram(history: DataFrame, bins: int = 20) -> DataFrame:
    """Compute trade count and volume in equal-width bins between each symbol's minimum and maximum price.

    Empty bins are included. A symbol with only one distinct price gets a single bin.
    """
    trades = filter_valid_price_and_quantity(history).select(
        "symbol", "price", "quantity"
    )
    ranges = trades.groupBy("symbol").agg(
        F.min("price").alias("low"), (F.max("price") - F.min("price")).alias("span")
    )
    low, span = F.col("low"), F.col("span")
    bin_no = F.when(
        span > 0,
        F.least(F.floor((F.col("price") - low) / span * bins), F.lit(bins - 1)),
    ).otherwise(0)
    binned = lookup_join(trades, ranges, ["symbol"]).withColumn(
        "bin_no", bin_no.cast("int")
    )
    sparse_bins = binned.groupBy("symbol", "low", "span", "bin_no").agg(
        F.struct(
            F.count("*").alias("trade_count"), F.sum("quantity").alias("volume")
        ).alias("totals")
    )
    histograms = sparse_bins.groupBy("symbol", "low", "span").agg(
        _histogram_map("bin_no", "totals")
    )
    dense_bins = histograms.withColumn(
        "bin_no",
        F.explode(F.sequence(F.lit(0), F.when(span > 0, bins - 1).otherwise(0))),
    )
    totals = F.try_element_at("bars", "bin_no")
    return dense_bins.select(
        "symbol",
        "bin_no",
        (low + F.col("bin_no") * span / bins).alias("bin_start"),
        F.coalesce(totals["trade_count"], F.lit(0)).alias("trade_count"),
        F.coalesce(totals["volume"], F.lit(0.0)).alias("volume"),
    )


def _histogram_map(bin_col: str, value_col: str) -> Column:
    """Collect a symbol's pre-aggregated histogram into a map, whose size is bounded by the fixed bin count."""
    return F.map_from_entries(F.collect_list(F.struct(bin_col, value_col))).alias(
        "bars"
    )
