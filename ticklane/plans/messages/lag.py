"""Ingestion lag and out-of-order metrics for the trade log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import HOUR_MS, bucket_start, saturating_subtract
from ticklane.operators.quantiles import nearest_rank, values_at_ranks
from ticklane.operators.series import Series, preceding_max
from ticklane.operators.wire import decode_trades
from ticklane.sources.scratch import materialize

_PERCENTILES = {
    "p50_lag_ms": nearest_rank(50, 100),
    "p99_lag_ms": nearest_rank(99, 100),
}


def build_lag_report(log_df: DataFrame) -> DataFrame:
    """Compute exact lag percentiles and out-of-order message counts per ingestion hour.

    A message is out of order if any message at a lower offset in its shard, from any hour, has a later trade time.
    """
    logged_ms = F.unix_millis("logged_at")
    trades_df = decode_trades(log_df).filter(F.col("original_time").isNotNull())
    lag_df = materialize(
        trades_df.select(
            "message_id",
            "log_shard",
            "log_offset",
            "original_time",
            bucket_start(logged_ms, HOUR_MS).alias("bucket_ms"),
            saturating_subtract(logged_ms, F.col("original_time")).alias("lag_ms"),
        )
    )
    # Break offset ties by trade time, so that tied messages are never out of order relative to each other.
    shard_series = Series.of_events(
        lag_df, ["log_shard"], ["log_offset", "original_time", "message_id"]
    )
    preceding_max_df = shard_series.measure(
        latest_before=preceding_max("original_time")
    )
    hourly_stats_df = preceding_max_df.groupBy("bucket_ms").agg(
        F.count("*").alias("message_count"),
        F.count_if(F.col("latest_before") > F.col("original_time")).alias(
            "out_of_order_count"
        ),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    return hourly_stats_df.join(
        values_at_ranks(lag_df, ["bucket_ms"], "lag_ms", _PERCENTILES), "bucket_ms"
    ).select(
        "bucket_ms", "message_count", "out_of_order_count", *_PERCENTILES, "max_lag_ms"
    )
