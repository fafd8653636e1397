"""Anomaly detection for trades and hourly turnover against per-symbol baselines."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticklane.functions.epoch import HOUR_MS, saturating_subtract
from ticklane.functions.trades import trade_value
from ticklane.operators.joins import lookup_join
from ticklane.operators.quantiles import nearest_rank, values_at_ranks
from ticklane.operators.series import Series
from ticklane.operators.usable import (
    filter_valid_price,
    filter_valid_price_and_quantity,
)
from ticklane.plans.market.flow import explode_trailing_windows, compute_hourly_turnover
from ticklane.schemas import HISTORY_ORDER
from ticklane.sources.tables import Table


def price_spikes(
    history: DataFrame,
    trades: int = 20,
    deviations: float = 4.0,
    min_move: float = 0.01,
) -> DataFrame:
    """Return trades whose price is an outlier relative to the rolling mean of the symbol's preceding trades.

    The difference must exceed both ``deviations`` standard deviations and the fraction ``min_move`` of
    the mean, so a one-tick move after a period of constant prices does not trigger an alert.
    """

    def compute_baseline(window: WindowSpec) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(-trades, -1)
        # Plain sums are far cheaper per frame than stddev_pop. They lose precision only when the
        # variance is tiny, in which case the `min_move` threshold dominates.
        return {
            "seen": F.row_number().over(window),
            "baseline_price": F.sum("price").over(preceding_frame) / trades,
            "mean_square": F.sum(F.col("price") * F.col("price")).over(preceding_frame)
            / trades,
        }

    prices = filter_valid_price(history).select("symbol", *HISTORY_ORDER, "price")
    with_baseline = Series.of_events(prices, ["symbol"], HISTORY_ORDER).look_back(
        trades, compute_baseline
    )
    price = F.col("price")
    mean = F.col("baseline_price")
    abs_diff = F.abs(price - mean)
    stddev = F.sqrt(F.greatest(F.col("mean_square") - mean * mean, F.lit(0.0)))
    spikes = with_baseline.filter(
        (F.col("seen") > trades)
        & (abs_diff > deviations * stddev)
        & (abs_diff > min_move * mean)
    )
    change_pct = (100 * (price / mean - 1)).alias("change_pct")
    return spikes.select(
        "record_id", "symbol", "original_time", price, mean, change_pct
    )


def volume_surges(
    history: DataFrame, baseline_hours: int = 24, min_ratio: float = 5.0
) -> DataFrame:
    """Return hours whose turnover exceeds ``min_ratio`` times the symbol's mean over the preceding clock hours.

    A symbol becomes eligible ``baseline_hours`` after its first trading hour. Hours with no trades in
    their baseline window are skipped.
    """
    hourly_turnover = compute_hourly_turnover(history)
    is_current_hour = F.col("age") == 0
    exploded = explode_trailing_windows(hourly_turnover, baseline_hours)
    totals = exploded.groupBy("symbol", "bucket_ms").agg(
        F.sum(F.when(is_current_hour, F.col("turnover"))).alias("turnover"),
        (F.sum(F.when(~is_current_hour, F.col("turnover"))) / baseline_hours).alias(
            "baseline_turnover"
        ),
    )
    ratios = totals.withColumn(
        "surge_ratio", F.try_divide("turnover", "baseline_turnover")
    )
    first_hours = hourly_turnover.groupBy("symbol").agg(
        F.min("bucket_ms").alias("debut_ms")
    )
    has_full_baseline = (
        saturating_subtract("bucket_ms", F.col("debut_ms")) >= baseline_hours * HOUR_MS
    )
    return (
        ratios.filter(F.col("surge_ratio") > min_ratio)
        .join(first_hours, "symbol")
        .filter(has_full_baseline)
        .drop("debut_ms")
    )


def large_trades(history: DataFrame, percentile: int = 99) -> DataFrame:
    """Return trades whose value is strictly above the exact percentile of their symbol's trade values."""
    trades = filter_valid_price_and_quantity(history).select(
        "record_id",
        "symbol",
        "original_time",
        "is_block_trade",
        trade_value().alias("trade_value"),
    )
    thresholds = values_at_ranks(
        trades,
        ["symbol"],
        "trade_value",
        {"threshold_value": nearest_rank(percentile, 100)},
    )
    with_threshold = lookup_join(trades, thresholds, ["symbol"]).select(
        *trades.columns, "threshold_value"
    )
    return with_threshold.filter(F.col("trade_value") > F.col("threshold_value"))


def publish_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Overwrite the alert table at ``path`` and read it back."""
    table = Table(alerts.sparkSession, path)
    table.replace(alerts)
    return table.read()
