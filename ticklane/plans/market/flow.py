"""Trading volume and order flow metrics over time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import HOUR_MS, MINUTE_MS
from ticklane.functions.trades import BUY, SELL, trade_value
from ticklane.operators.buckets import time_bucket
from ticklane.operators.joins import join_splitting_hot_keys
from ticklane.operators.series import Series, running_sum
from ticklane.operators.terms import top_per_group
from ticklane.operators.time_windows import with_rolling_aggregates
from ticklane.operators.usable import filter_valid_price_and_quantity
from ticklane.sources.scratch import materialize


def rolling_trade_stats(
    history: DataFrame, length_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """For each trade, compute its symbol's trade count, volume, VWAP and price range over the trailing window.

    Both window bounds are inclusive, so trades in the same millisecond get the same statistics.
    """
    trades = filter_valid_price_and_quantity(history)
    per_ms_stats = trades.groupBy("original_time", "symbol").agg(
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.sum(trade_value()).alias("turnover"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
    rolling_stats = with_rolling_aggregates(
        per_ms_stats,
        ["symbol"],
        "original_time",
        length_ms,
        sums=["trade_count", "volume", "turnover"],
        minima=["low_price"],
        maxima=["high_price"],
    )
    id_columns = ("record_id", "symbol", "original_time")
    joined = join_splitting_hot_keys(
        trades.select(*id_columns),
        rolling_stats,
        ["original_time", "symbol"],
        "record_id",
    )
    vwap = (F.col("turnover") / F.col("volume")).alias("vwap")
    return joined.select(
        *id_columns, "trade_count", "volume", vwap, "low_price", "high_price"
    )


def order_flow_balance(history: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Compute each symbol's buy volume as a fraction of buy and sell volume, per time bucket and cumulatively."""

    def sum_volume(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("quantity")).otherwise(0.0))

    def compute_buy_share(buy_column: str, sell_column: str) -> Column:
        return F.col(buy_column) / (F.col(buy_column) + F.col(sell_column))

    grouped = (
        filter_valid_price_and_quantity(history)
        .filter(F.col("side").isin(BUY, SELL))
        .groupBy("symbol", time_bucket(width_ms))
    )
    volumes = grouped.agg(
        sum_volume(BUY).alias("buy_volume"), sum_volume(SELL).alias("sell_volume")
    )
    running_totals = Series.of_buckets(
        materialize(volumes), ["symbol"], width_ms
    ).measure(bought=running_sum("buy_volume"), sold=running_sum("sell_volume"))
    return running_totals.select(
        *volumes.columns,
        compute_buy_share("buy_volume", "sell_volume").alias("buy_share"),
        compute_buy_share("bought", "sold").alias("running_buy_share"),
    )


def compute_hourly_turnover(history: DataFrame) -> DataFrame:
    """Compute and materialize turnover and trade count per symbol and hour."""
    grouped = filter_valid_price_and_quantity(history).groupBy(
        "symbol", time_bucket(HOUR_MS)
    )
    return materialize(
        grouped.agg(
            F.sum(trade_value()).alias("turnover"), F.count("*").alias("trade_count")
        )
    )


def explode_trailing_windows(hourly_stats: DataFrame, max_age_hours: int) -> DataFrame:
    """Explode each row into its own hourly bucket and the next ``max_age_hours``, with the offset in ``age``.

    Grouping the result gives trailing totals for every clock hour, including hours without trades.
    """
    exploded = hourly_stats.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max_age_hours).cast("bigint")))
    )
    # Drop buckets whose timestamp would overflow a 64-bit integer.
    return exploded.withColumn(
        "bucket_ms", F.try_add("bucket_ms", F.col("age") * HOUR_MS)
    ).dropna(subset="bucket_ms")


def volume_ranking(history: DataFrame, size: int = 100) -> DataFrame:
    """Return the top symbols for each hour by trailing 24-hour turnover, including that hour."""
    hourly_turnover = compute_hourly_turnover(history)
    exploded = explode_trailing_windows(hourly_turnover, 23).filter(
        F.col("bucket_ms") <= hourly_turnover.agg(F.max("bucket_ms")).scalar()
    )
    trailing_totals = exploded.groupBy("bucket_ms", "symbol").agg(
        F.sum("turnover").alias("turnover_24h"),
        F.sum("trade_count").alias("trade_count_24h"),
    )
    top_symbols = top_per_group(
        trailing_totals,
        ["bucket_ms"],
        [F.desc("turnover_24h"), "symbol"],
        size,
        "volume_rank",
    )
    return top_symbols.select(
        "bucket_ms", "symbol", "volume_rank", "turnover_24h", "trade_count_24h"
    )
