"""Aggregate trades into price bars, the input to nearly every market analysis.

Bars use partial aggregation, so high-volume symbols are reduced map-side before the shuffle. The
number of bars per symbol is bounded by the time range, regardless of trade count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, bucket_start
from ticklane.functions.trades import trade_value
from ticklane.operators.buckets import explode_steps, time_bucket
from ticklane.operators.series import Series, next_value
from ticklane.operators.usable import (
    filter_valid_price,
    filter_valid_price_and_quantity,
)
from ticklane.schemas import HISTORY_ORDER
from ticklane.sources.scratch import materialize


def open_price(order_by: Sequence[str] = HISTORY_ORDER) -> Column:
    """Return an aggregate expression for the price of a group's first trade."""
    return F.min_by("price", F.struct(*order_by)).alias("open_price")


def close_price(order_by: Sequence[str] = HISTORY_ORDER) -> Column:
    """Return an aggregate expression for the price of a group's last trade."""
    return F.max_by("price", F.struct(*order_by)).alias("close_price")


def build_price_bars(
    trades: DataFrame, width_ms: int, order_by: Sequence[str] = HISTORY_ORDER
) -> DataFrame:
    """Build one bar per symbol and non-empty time bucket from a batch or streaming DataFrame."""
    grouped = filter_valid_price_and_quantity(trades).groupBy(
        time_bucket(width_ms), "symbol"
    )
    return grouped.agg(
        open_price(order_by),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        close_price(order_by),
        F.sum("quantity").alias("volume"),
        F.sum(trade_value()).alias("turnover"),
        F.count("*").alias("trade_count"),
    )


def ohlcv_bars(
    history: DataFrame, widths_ms: Sequence[int] = (MINUTE_MS, HOUR_MS, DAY_MS)
) -> DataFrame:
    """Build OHLCV bars of several widths in one scan by rolling up the narrowest bars."""
    min_width_ms = min(widths_ms)
    if any(width % min_width_ms for width in widths_ms):
        raise ValueError(
            f"Every width must be a multiple of the narrowest, got {widths_ms}"
        )
    widths = F.explode(F.lit(list(widths_ms)).cast("array<bigint>"))
    base_bars = (
        build_price_bars(history, min_width_ms)
        .withColumnRenamed("bucket_ms", "part_ms")
        .withColumn("width_ms", widths)
    )
    return base_bars.groupBy(
        "symbol",
        "width_ms",
        bucket_start("part_ms", F.col("width_ms")).alias("bucket_ms"),
    ).agg(
        F.min_by("open_price", "part_ms").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "part_ms").alias("close_price"),
        F.sum("volume").alias("volume"),
        (F.sum("turnover") / F.sum("volume")).alias("vwap"),
        F.sum("trade_count").alias("trade_count"),
    )


def get_close_prices(
    history: DataFrame, width_ms: int, *aggregates: Column
) -> DataFrame:
    """Return the close price per symbol and non-empty time bucket, regardless of trade quantity."""
    return (
        filter_valid_price(history)
        .groupBy(time_bucket(width_ms), "symbol")
        .agg(close_price(), *aggregates)
    )


def build_close_series(history: DataFrame, width_ms: int = MINUTE_MS) -> Series:
    """Materialize the close prices and return them as one time series per symbol."""
    return Series.of_buckets(
        materialize(get_close_prices(history, width_ms)), ["symbol"], width_ms
    )


def filled_prices(history: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Resample and forward-fill each symbol's close price from its first trade to the last trade of any symbol."""
    aggregates = (
        F.count("*").alias("trade_count"),
        F.max("original_time").alias("last_trade_ms"),
    )
    bars = materialize(get_close_prices(history, width_ms, *aggregates))
    intervals = Series.of_buckets(bars, ["symbol"], width_ms).measure(
        next_ms=next_value("bucket_ms")
    )
    fill_end_ms = F.coalesce(
        F.col("next_ms") - width_ms, bars.agg(F.max("bucket_ms")).scalar()
    )
    return explode_steps(
        intervals, "step", F.col("bucket_ms"), fill_end_ms, width_ms, spread=True
    ).select(
        "symbol",
        F.col("step").alias("bucket_ms"),
        F.when(F.col("step") == F.col("bucket_ms"), F.col("trade_count"))
        .otherwise(0)
        .alias("trade_count"),
        "close_price",
        "last_trade_ms",
    )
