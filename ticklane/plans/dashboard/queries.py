"""Dashboard panels and their underlying aggregations, as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.epoch import HOUR_MS, MINUTE_MS
from ticklane.operators.buckets import (
    TimeAxis,
    fill_time_axis,
    numeric_bucket,
    with_time_bucket,
)
from ticklane.operators.terms import (
    Count,
    Median,
    aggregate,
    top_and_other,
    top_terms,
    with_percent_of_total,
)
from ticklane.plans.dashboard import drilldowns, estimates, panels, refresh
from ticklane.sources.dataset import read_table
from ticklane.sources.history import filter_time_range
from ticklane.sources.scratch import scratch_path


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven panels with hourly buckets, and read them back."""
    output_dir = scratch_path(spark, "dashboard")
    refresh.refresh_dashboard(_read_history(spark, data_dir), output_dir)
    return refresh.read_dashboard(spark, output_dir)


def price_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price over time for the three highest-priced symbols and the "Other" group."""
    chart = panels.build_chart(_read_history(spark, data_dir), panels.PRICE_BY_SYMBOL)
    return chart.select("symbol", "is_other", "bucket_ms", "median_price")


def price_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price over time per side."""
    chart = panels.build_chart(_read_history(spark, data_dir), panels.PRICE_BY_SIDE)
    return chart.select("side", "is_other", "bucket_ms", "median_price")


def side_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's trade count and percentage of the total."""
    return panels.build_chart(_read_history(spark, data_dir), panels.SIDE_SHARE).select(
        "side", "is_other", "trade_count", "pct"
    )


def most_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five symbols by trade count and the "Other" group."""
    chart = panels.build_chart(
        _read_history(spark, data_dir), panels.MOST_ACTIVE_SYMBOLS
    )
    return chart.select(
        "symbol", "is_other", F.col("term_rank").alias("activity_rank"), "trade_count"
    )


def quantity_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median quantity for each predicted direction."""
    return panels.build_chart(
        _read_history(spark, data_dir), panels.QUANTITY_BY_PREDICTION
    )


def price_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price over time for each predicted direction."""
    return panels.build_chart(
        _read_history(spark, data_dir), panels.PRICE_BY_PREDICTION
    )


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades over time for the five most active symbols and the "Other" group."""
    chart = panels.build_chart(_read_history(spark, data_dir), panels.ACTIVITY_HEATMAP)
    return chart.select("symbol", "is_other", "bucket_ms", "trade_count")


def hour_of_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trade distribution by hour of day."""
    return drilldowns.hour_of_day_activity(_read_history(spark, data_dir))


def minute_price_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median buy and sell prices per symbol and minute."""
    return drilldowns.price_by_side_and_symbol(_read_history(spark, data_dir))


def price_histogram_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count and volume in 20 price bins per symbol."""
    return drilldowns.price_histogram(_read_history(spark, data_dir))


def approx_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price per symbol and hour."""
    return estimates.median_price(_read_history(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five most active symbols."""
    return estimates.active_symbols(_read_history(spark, data_dir))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trades, per day and overall."""
    return estimates.distinct_trades(_read_history(spark, data_dir))


def approx_trade_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value percentiles per symbol, by day and overall."""
    return estimates.trade_value_percentiles(_read_history(spark, data_dir))


def trades_per_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with a non-null event time in each index."""
    return aggregate(_read_dated_history(spark, data_dir), ["index_name"], Count())


def trades_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per symbol, without normalizing symbol names."""
    return aggregate(_read_dated_history(spark, data_dir), ["symbol"], Count())


def median_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price per symbol."""
    return aggregate(_read_dated_history(spark, data_dir), ["symbol"], Median("price"))


def highest_priced_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three symbols by median price."""
    return top_terms(
        median_price_per_symbol(spark, data_dir), "symbol", "median_price", 3
    )


def highest_priced_and_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three symbols by median price, plus the median across all other symbols' trades."""
    groups = top_and_other(
        _read_dated_history(spark, data_dir), "symbol", Median("price"), 3
    )
    return groups.select("symbol", "is_other", "median_price")


def trades_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per hour, omitting empty hours."""
    return aggregate(
        with_time_bucket(_read_dated_history(spark, data_dir), HOUR_MS),
        ["bucket_ms"],
        Count(),
    )


def trades_per_auto_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per time bucket, deriving the bucket width from the history's time span."""
    trades = _read_dated_history(spark, data_dir)
    width_ms = TimeAxis.covering(trades).width_ms
    counts = aggregate(with_time_bucket(trades, width_ms), ["bucket_ms"], Count())
    return counts.withColumn("width_ms", F.lit(width_ms).cast("bigint"))


def side_activity_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per side in ten-minute buckets, with null counts for empty buckets."""
    trades = _read_dated_history(spark, data_dir)
    axis = TimeAxis.covering(trades, width_ms=10 * MINUTE_MS)
    counts = aggregate(
        with_time_bucket(trades, axis.width_ms), ["side", "bucket_ms"], Count()
    )
    return fill_time_axis(counts, ["side"], axis)


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades by stored prediction, in bins of width 1."""
    binned = _read_dated_history(spark, data_dir).withColumn(
        "bar_start", numeric_bucket("prediction", 1)
    )
    return aggregate(binned, ["bar_start"], Count())


def prediction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predicted direction's percentage of the scored trades."""
    return with_percent_of_total(
        aggregate(_read_dated_history(spark, data_dir), ["prediction"], Count()),
        "trade_count",
    )


def sides_of_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per side for the five most active symbols and the "Other" group."""
    groups = top_and_other(
        _read_dated_history(spark, data_dir), "symbol", Count(), 5, inner=["side"]
    )
    return groups.select("symbol", "is_other", "side", "trade_count")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_history")


def _read_dated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_time_range(_read_history(spark, data_dir))
