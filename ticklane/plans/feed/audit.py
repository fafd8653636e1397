"""Audit feed frames and reconcile their trades against the trade log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import HOUR_MS
from ticklane.functions.trades import all_not_null, topic_ends_with_any, topic_names_any
from ticklane.operators.buckets import time_bucket
from ticklane.operators.wire import decode_trades
from ticklane.plans.feed.frames import decode_frames, explode_trades, with_subscriptions

_TRADE_KEY = ("symbol", "trade_id", "original_time")


def audit_frames(frames: DataFrame, connections: DataFrame) -> DataFrame:
    """Count frames and trades per connection and topic filter ``outcome``.

    Monitor ``suffix_only``: those frames pass the filter even though their topic was not subscribed to.
    """
    outcome = (
        F.when(F.col("symbols").isNull(), "unknown_connection")
        .when(~F.col("is_readable"), "unreadable")
        .when(F.col("topic").isNull(), "no_topic")
        .when(topic_names_any("topic", "symbols"), "exact")
        .when(topic_ends_with_any("topic", "symbols"), "suffix_only")
        .otherwise("unsubscribed")
    )
    classified = with_subscriptions(decode_frames(frames), connections).withColumn(
        "outcome", outcome
    )
    return classified.groupBy("connection_id", "outcome").agg(
        F.count("*").alias("frame_count"),
        F.count_distinct("frame_id").alias("distinct_frames"),
        F.sum(F.size("data")).alias("trade_count"),
    )


def extract_feed_trades(frames: DataFrame) -> DataFrame:
    """Extract typed trades from all raw frames, regardless of topic or connection."""
    return decode_trades(explode_trades(decode_frames(frames)), "message")


def reconcile(frames: DataFrame, trade_log: DataFrame) -> DataFrame:
    """Count distinct trades per symbol and hour that appear in the feed only, the log only, or both.

    Uses a union and aggregation instead of a join, so partial aggregation removes duplicates before the shuffle.
    """
    feed_trades = extract_feed_trades(frames).select(
        *_TRADE_KEY, F.lit(True).alias("from_feed")
    )
    log_trades = decode_trades(trade_log).select(
        *_TRADE_KEY, F.lit(False).alias("from_feed")
    )
    combined = feed_trades.unionByName(log_trades).filter(all_not_null(*_TRADE_KEY))
    trades = combined.groupBy(*_TRADE_KEY).agg(
        F.bool_or("from_feed").alias("in_feed"),
        F.bool_or(~F.col("from_feed")).alias("in_log"),
    )
    return trades.groupBy("symbol", time_bucket(HOUR_MS)).agg(
        F.count_if(F.col("in_feed") & F.col("in_log")).alias("in_both"),
        F.count_if(~F.col("in_log")).alias("feed_only"),
        F.count_if(~F.col("in_feed")).alias("log_only"),
    )
