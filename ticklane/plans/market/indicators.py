"""Technical indicators on each symbol's one-minute close prices. Minutes without trades are skipped."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticklane.operators.series import series_row_number, previous_value
from ticklane.operators.smoothing import (
    DecayedSumSpec,
    exponential_average,
    with_decayed_sums,
)
from ticklane.plans.market.bars import build_close_series
from ticklane.sources.scratch import materialize

_BAR_COLUMNS = ("symbol", "bucket_ms", "close_price")

# Relative tolerance for comparing averages, so floating-point error doesn't trigger a false crossover.
_TREND_TOLERANCE = 1e-9


def bollinger_bands(
    history: DataFrame, bars: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving average of close prices, with bands ``deviations`` standard deviations above and below."""

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        trailing_frame = window.rowsBetween(1 - bars, 0)
        return {
            "seen": F.row_number().over(window),
            "middle_band": F.avg("close_price").over(trailing_frame),
            "spread": deviations * F.stddev_pop("close_price").over(trailing_frame),
        }

    middle = F.col("middle_band")
    offset = F.col("spread")
    full_windows = (
        build_close_series(history)
        .look_back(bars - 1, compute_rolling_stats)
        .filter(F.col("seen") >= bars)
    )
    return full_windows.select(
        *_BAR_COLUMNS,
        middle,
        (middle + offset).alias("upper_band"),
        (middle - offset).alias("lower_band")
    )


def moving_average_crossovers(
    history: DataFrame, fast: int = 3, slow: int = 10
) -> DataFrame:
    """Return the bars where the fast moving average crosses the slow one, with the new ``trend`` direction."""

    def classify_trend(fast_average: Column, slow_average: Column) -> Column:
        return F.when(
            fast_average > slow_average * (1 + _TREND_TOLERANCE), "up"
        ).otherwise("down")

    def compute_averages(window: WindowSpec) -> dict[str, Column]:
        def compute_sma(period: int, lag: int) -> Column:
            return F.avg("close_price").over(window.rowsBetween(1 - period - lag, -lag))

        return {
            "seen": F.row_number().over(window),
            "fast_average": compute_sma(fast, 0),
            "slow_average": compute_sma(slow, 0),
            "trend_before": classify_trend(compute_sma(fast, 1), compute_sma(slow, 1)),
        }

    bars = build_close_series(history).look_back(slow, compute_averages)
    bars = bars.withColumn(
        "trend", classify_trend(F.col("fast_average"), F.col("slow_average"))
    )
    crossovers = bars.filter(
        (F.col("seen") > slow) & (F.col("trend") != F.col("trend_before"))
    )
    return crossovers.select(
        "symbol", "bucket_ms", "trend", "close_price", "fast_average", "slow_average"
    )


def relative_strength(history: DataFrame, bars: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI), from 0 to 100. It is 50 until the price first changes."""
    numbered_bars = build_close_series(history).measure(
        bar_no=series_row_number(), close_before=previous_value("close_price")
    )
    change = F.col("close_price") - F.col("close_before")
    # Smoothing is seeded with the simple average of the first `bars` changes, so aggregate those into step 1.
    step = F.greatest(F.col("bar_no") - bars, F.lit(1)).alias("step")
    steps = numbered_bars.groupBy("symbol", step).agg(
        F.max("bar_no").alias("bar_no"),
        F.max("bucket_ms").alias("bucket_ms"),
        F.max_by("close_price", "bar_no").alias("close_price"),
        F.sum(F.greatest(change, F.lit(0.0))).alias("gain"),
        F.sum(F.greatest(-change, F.lit(0.0))).alias("loss"),
    )
    decay = (bars - 1) / bars
    smoothed = with_decayed_sums(
        materialize(steps.filter(F.col("bar_no") > bars)),
        ["symbol"],
        "step",
        gains=DecayedSumSpec(F.col("gain") / bars, decay),
        losses=DecayedSumSpec(F.col("loss") / bars, decay),
    )
    avg_gain = F.col("gains")
    avg_abs_change = F.col("gains") + F.col("losses")
    return smoothed.select(
        *_BAR_COLUMNS,
        F.when(avg_abs_change > 0, 100 * (avg_gain / avg_abs_change))
        .otherwise(50.0)
        .alias("rsi")
    )


def macd(
    history: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the MACD line (fast EMA minus slow EMA of close prices) and its signal line (EMA of the MACD)."""
    with_emas = with_decayed_sums(
        materialize(build_close_series(history).measure(bar_no=series_row_number())),
        ["symbol"],
        "bar_no",
        fast_ema=exponential_average("close_price", fast, "bar_no"),
        slow_ema=exponential_average("close_price", slow, "bar_no"),
    )
    with_macd = materialize(
        with_emas.withColumn("macd", F.col("fast_ema") - F.col("slow_ema"))
    )
    with_signal = with_decayed_sums(
        with_macd,
        ["symbol"],
        "bar_no",
        signal_line=exponential_average("macd", signal, "bar_no"),
    )
    return with_signal.select(
        *_BAR_COLUMNS, "fast_ema", "slow_ema", "macd", "signal_line"
    )
