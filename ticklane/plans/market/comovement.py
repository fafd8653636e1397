"""Pairwise return correlations and groups of correlated symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import HOUR_MS, bucket_number
from ticklane.operators.buckets import explode_steps
from ticklane.operators.components import connected_components
from ticklane.operators.correlation import pairwise_correlation
from ticklane.operators.series import Series, previous_value
from ticklane.plans.market.bars import get_close_prices
from ticklane.sources.scratch import materialize

MIN_OVERLAP_HOURS = 24


def return_correlation(
    history: DataFrame, min_hours: int = MIN_OVERLAP_HOURS
) -> DataFrame:
    """Compute the Pearson correlation of hourly log returns for symbol pairs overlapping by at least ``min_hours``."""
    return _correlate(materialize(get_close_prices(history, HOUR_MS)), min_hours)


def correlated_groups(
    history: DataFrame, min_correlation: float = 0.6, min_hours: int = MIN_OVERLAP_HOURS
) -> DataFrame:
    """Group symbols into connected components, with an edge wherever correlation is at least ``min_correlation``.

    Each group is identified by its smallest symbol. A symbol with no edges forms its own group.
    """
    bars = materialize(get_close_prices(history, HOUR_MS))
    edges = materialize(
        _correlate(bars, min_hours).filter(F.col("correlation") >= min_correlation)
    )
    components = connected_components(edges, "symbol_a", "symbol_b").withColumnRenamed(
        "node", "symbol"
    )
    degrees = (
        edges.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .count()
    )
    symbols = (
        bars.select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .join(degrees, "symbol", "left")
    )
    members = symbols.select(
        "symbol",
        F.coalesce("root", "symbol").alias("group_symbol"),
        F.coalesce("count", F.lit(0)).alias("link_count"),
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size", "link_count"
    )


def compute_hourly_returns(bars: DataFrame) -> DataFrame:
    """Compute log returns for every ``hour`` after a symbol's first bar through its last, using 0 for missing bars."""
    previous_bar = previous_value(F.struct("bucket_ms", "close_price"))
    bar_pairs = (
        Series.of_buckets(bars, ["symbol"], HOUR_MS)
        .measure(before=previous_bar)
        .filter(F.col("before").isNotNull())
    )
    bar_hour = bucket_number("bucket_ms", HOUR_MS)
    hours = explode_steps(
        bar_pairs,
        "hour",
        bucket_number("before.bucket_ms", HOUR_MS) + 1,
        bar_hour,
        1,
        spread=True,
    )
    log_return = F.when(
        F.col("hour") == bar_hour,
        F.log(F.col("close_price") / F.col("before.close_price")),
    )
    return hours.select("symbol", "hour", log_return.otherwise(0.0).alias("log_return"))


def _correlate(bars: DataFrame, min_hours: int) -> DataFrame:
    hourly_returns = materialize(compute_hourly_returns(bars)).toDF(
        "name", "step", "value"
    )
    return pairwise_correlation(hourly_returns, min_hours).toDF(
        "symbol_a", "symbol_b", "hour_count", "correlation"
    )
