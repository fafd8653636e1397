"""Data quality checks and gap detection for the trade history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import MINUTE_MS, saturating_subtract
from ticklane.functions.numbers import is_positive
from ticklane.functions.trades import BUY, SELL, all_not_null
from ticklane.operators.buckets import time_bucket
from ticklane.operators.series import Series, previous_value
from ticklane.operators.usable import filter_with_symbol_and_time
from ticklane.sources.scratch import materialize


def quality_report(history: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, per index. A row can fail multiple checks."""
    keyed_row_count = F.count_if(all_not_null("symbol", "trade_id"))
    return history.groupBy("index_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("original_time").isNull()).alias("missing_time"),
        F.count_if(F.coalesce("symbol", F.lit("")) == "").alias("missing_symbol"),
        F.count_if(~is_positive("price")).alias("bad_price"),
        F.count_if(~is_positive("quantity")).alias("bad_quantity"),
        F.count_if(~F.coalesce("side", F.lit("")).isin(BUY, SELL)).alias("odd_side"),
        F.count_if(F.col("prediction").isNull()).alias("unscored"),
        (keyed_row_count - F.count_distinct("symbol", "trade_id")).alias(
            "surplus_copies"
        ),
    )


def trading_gaps(history: DataFrame, longer_than_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Find per-symbol and market-wide trading gaps. A per-symbol gap suggests a dropped connection.

    The bucket width equals the threshold, so every gap crosses a bucket boundary and only each
    bucket's first and last trade times need to be shuffled.
    """
    by_bucket = filter_with_symbol_and_time(history).groupBy(
        "symbol", time_bucket(longer_than_ms)
    )
    buckets = by_bucket.agg(
        F.min("original_time").alias("first_ms"),
        F.max("original_time").alias("last_ms"),
    )
    series = buckets.groupingSets(
        [["symbol", "bucket_ms"], ["bucket_ms"]], "symbol", "bucket_ms"
    ).agg(F.min("first_ms").alias("end_ms"), F.max("last_ms").alias("last_ms"))
    series = series.withColumns(
        {
            "is_market": F.col("symbol").isNull(),
            "symbol": F.coalesce("symbol", F.lit("")),
        }
    )
    ordered = Series.of_buckets(
        materialize(series), ["is_market", "symbol"], longer_than_ms
    )
    gaps = ordered.measure(start_ms=previous_value("last_ms")).select(
        "is_market",
        "symbol",
        "start_ms",
        "end_ms",
        saturating_subtract("end_ms", F.col("start_ms")).alias("gap_ms"),
    )
    return gaps.filter(F.col("gap_ms") > longer_than_ms)
