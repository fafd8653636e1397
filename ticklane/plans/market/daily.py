"""Performance metrics per symbol and UTC day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions.epoch import DAY_MS, MINUTE_MS, bucket_start, utc_date
from ticklane.operators.buckets import time_bucket
from ticklane.operators.series import cumulative_frame
from ticklane.operators.terms import top_per_group
from ticklane.operators.usable import filter_valid_price
from ticklane.plans.market.bars import close_price, get_close_prices, open_price


def volatility(history: DataFrame) -> DataFrame:
    """Compute daily realised volatility (not annualised) and maximum drawdown from one-minute close prices."""
    close = F.col("close_price")
    bars = get_close_prices(history, MINUTE_MS).withColumn(
        "day_ms", bucket_start("bucket_ms", DAY_MS)
    )
    # Each window partition has at most 1,440 rows, one per minute of the day.
    day_window = Window.partitionBy("symbol", "day_ms").orderBy("bucket_ms")
    bar_metrics = bars.withColumns(
        {
            "log_return": F.log(close / F.lag(close).over(day_window)),
            "drawdown": 1 - close / F.max(close).over(cumulative_frame(day_window)),
        }
    )
    daily_metrics = bar_metrics.groupBy("symbol", "day_ms").agg(
        utc_date("day_ms").alias("trade_date"),
        F.count("*").alias("bar_count"),
        F.sqrt(
            F.coalesce(F.sum(F.col("log_return") * F.col("log_return")), F.lit(0.0))
        ).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )
    return daily_metrics.drop("day_ms")


def top_movers(history: DataFrame, size: int = 5) -> DataFrame:
    """Return each day's top gainers and losers by open-to-close percentage change, excluding unchanged symbols."""
    change_pct = F.col("change_pct")
    daily_changes = (
        filter_valid_price(history)
        .groupBy("symbol", time_bucket(DAY_MS))
        .agg(open_price(), close_price())
        .withColumn("trade_date", utc_date("bucket_ms"))
        .withColumn(
            "change_pct", 100 * (F.col("close_price") / F.col("open_price") - 1)
        )
        .filter(change_pct != 0)
        .withColumn("direction", F.when(change_pct > 0, "gainer").otherwise("loser"))
    )
    movers = top_per_group(
        daily_changes,
        ["bucket_ms", "direction"],
        [F.abs(change_pct).desc(), "symbol"],
        size,
        "mover_rank",
    )
    return movers.select(
        "trade_date",
        "direction",
        "mover_rank",
        "symbol",
        "open_price",
        "close_price",
        "change_pct",
    )
