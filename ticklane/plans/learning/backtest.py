"""Backtest stored predictions against actual price movements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import DAY_MS, MINUTE_MS, utc_date
from ticklane.operators.buckets import with_time_bucket
from ticklane.operators.joins import join_splitting_hot_keys
from ticklane.operators.time_windows import with_value_at_horizon
from ticklane.operators.usable import filter_valid_price
from ticklane.plans.learning.labels import label_trades
from ticklane.plans.market.bars import close_price


def prediction_accuracy(history: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy of stored predictions against the next price, per symbol and day.

    Unscored trades are excluded from the metrics but still supply next prices.
    """

    def count_outcome(prediction: int, target: int) -> Column:
        return F.count_if(
            (F.col("prediction") == prediction) & (F.col("target") == target)
        )

    scored = with_time_bucket(_filter_scored(label_trades(history)), DAY_MS)
    daily_metrics = scored.groupBy("symbol", "bucket_ms").agg(
        utc_date("bucket_ms").alias("trade_date"),
        count_outcome(1, 1).alias("true_up"),
        count_outcome(1, 0).alias("false_up"),
        count_outcome(0, 0).alias("true_down"),
        count_outcome(0, 1).alias("false_down"),
        ((count_outcome(1, 1) + count_outcome(0, 0)) / F.count("*")).alias("accuracy"),
    )
    return daily_metrics.drop("bucket_ms")


def forward_returns(history: DataFrame, horizon_ms: int = MINUTE_MS) -> DataFrame:
    """Aggregate forward returns over ``horizon_ms`` by symbol and stored prediction."""
    trades = filter_valid_price(history)
    ticks = trades.groupBy("original_time", "symbol").agg(close_price())
    horizon_prices = with_value_at_horizon(
        ticks, ["symbol"], "original_time", "close_price", horizon_ms, "later_price"
    )
    scored = join_splitting_hot_keys(
        _filter_scored(trades), horizon_prices, ["original_time", "symbol"], "record_id"
    )
    price = F.col("price")
    later_price = F.col("later_price")
    return scored.groupBy("symbol", "prediction").agg(
        F.count("*").alias("trade_count"),
        F.count_if(later_price > price).alias("up_count"),
        F.count_if(later_price < price).alias("down_count"),
        F.avg(later_price / price).alias("mean_price_ratio"),
    )


def _filter_scored(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("prediction").isin(0, 1))
