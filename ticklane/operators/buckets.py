"""Time axes and histogram buckets, with gap filling for empty buckets."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, as_column
from ticklane.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    bucket_start,
    saturating_subtract,
)

# Chart-friendly bucket widths, and the target number of buckets per chart.
_AUTO_WIDTHS_MS = (
    *(count * SECOND_MS for count in (1, 5, 10, 30)),
    *(count * MINUTE_MS for count in (1, 5, 10, 30)),
    *(count * HOUR_MS for count in (1, 3, 12)),
    *(count * DAY_MS for count in (1, 7, 30, 365)),
)
_TARGET_BUCKETS = 50

_STEPS_PER_ARRAY = 4_096


def choose_bucket_width(span_ms: int) -> int:
    """Return the smallest preset width that covers the span in at most 50 steps, falling back to a year."""
    candidates = (
        width for width in _AUTO_WIDTHS_MS if width * _TARGET_BUCKETS >= span_ms
    )
    return next(candidates, _AUTO_WIDTHS_MS[-1])


class Extent(NamedTuple):
    """The row count and event-time range of a set of trades. The times are None if it is empty."""

    rows: int
    earliest_ms: int | None
    latest_ms: int | None

    @classmethod
    def of(cls, trades: DataFrame) -> "Extent":
        return cls(
            *trades.agg(
                F.count("*"), F.min("original_time"), F.max("original_time")
            ).first()
        )


@dataclass(frozen=True)
class TimeAxis:
    """Fixed-width, epoch-aligned buckets, defined by the start times of the first and last bucket."""

    first_ms: int
    last_ms: int
    width_ms: int

    @classmethod
    def covering(
        cls,
        trades: DataFrame | Extent,
        start_ms: int | None = None,
        end_ms: int | None = None,
        width_ms: int | None = None,
    ) -> "TimeAxis":
        """Build the axis for a half-open range. Infer missing bounds from the trades, a missing width from the span."""
        if width_ms is not None and width_ms <= 0:
            raise ValueError(f"The bucket width must be positive, got {width_ms}")
        first = start_ms
        last = None if end_ms is None else end_ms - 1
        if first is None or last is None:
            _, earliest, latest = (
                trades if isinstance(trades, Extent) else Extent.of(trades)
            )
            if earliest is None:
                return cls(
                    first_ms=0, last_ms=-1, width_ms=width_ms or choose_bucket_width(0)
                )
            first = earliest if first is None else first
            last = latest if last is None else last
        width = width_ms or choose_bucket_width(last - first)
        return cls(first - first % width, last - last % width, width)

    def buckets(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``bucket_ms``, or no rows if there were no trades to infer a missing bound from."""
        return spark.range(self.first_ms, self.last_ms + 1, self.width_ms).toDF(
            "bucket_ms"
        )


def time_bucket(width_ms: int) -> Column:
    """Return ``bucket_ms``, the start of the trade's event-time bucket, regardless of arrival time."""
    return bucket_start("original_time", width_ms).alias("bucket_ms")


def with_time_bucket(trades: DataFrame, width_ms: int) -> DataFrame:
    """Add the event-time bucket as a ``bucket_ms`` column."""
    return trades.select("*", time_bucket(width_ms))


def numeric_bucket(value: ColumnOrName, width: float) -> Column:
    """Return the lower bound of the fixed-width histogram bucket that contains the value."""
    scaled = as_column(value) / float(width)
    return (scaled - F.pmod(scaled, F.lit(1.0))) * width


def explode_steps(
    df: DataFrame,
    name: str,
    first: Column,
    last: Column,
    step: int,
    spread: bool = False,
) -> DataFrame:
    """Repeat each row for ``name`` = first, first + step, ... last, where first <= last.

    Steps are generated in chunks of a few thousand, so long gaps never need a large array. Set
    ``spread`` to repartition the chunks across all cores first, when a few rows may explode into very many.
    """
    stride = min(step * _STEPS_PER_ARRAY, 2**62)
    bounds_df = df.withColumns(
        {"_first": first.cast("bigint"), "_last": last.cast("bigint")}
    )
    chunks = bounds_df.withColumn(
        "_first", F.explode(F.sequence("_first", "_last", F.lit(stride).cast("bigint")))
    )
    if spread:
        chunks = chunks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
        )
    chunk_last = F.col("_first") + F.least(
        saturating_subtract("_last", F.col("_first")), F.lit(stride - step)
    )
    steps = F.sequence("_first", chunk_last, F.lit(step).cast("bigint"))
    return chunks.withColumn(name, F.explode(steps)).drop("_first", "_last")


def fill_time_axis(
    aggregated_df: DataFrame, series_keys: Sequence[str], axis: TimeAxis
) -> DataFrame:
    """Fill gaps so that every series has a row for every ``bucket_ms`` of the axis; added rows have null metrics.

    The input is already aggregated, so a series has no more rows than the axis has buckets.
    """
    series_window = Window.partitionBy(*series_keys).orderBy("bucket_ms")
    ranges_df = aggregated_df.withColumns(
        {
            "_from": F.when(
                F.row_number().over(series_window) == 1, axis.first_ms
            ).otherwise(F.col("bucket_ms")),
            "_to": F.coalesce(
                F.lead("bucket_ms").over(series_window) - axis.width_ms,
                F.lit(axis.last_ms),
            ),
        }
    )
    dense_df = explode_steps(
        ranges_df, "_step", F.col("_from"), F.col("_to"), axis.width_ms
    )
    is_original = F.col("_step") == F.col("bucket_ms")
    metrics = (
        F.when(is_original, F.col(name)).alias(name)
        for name in aggregated_df.drop(*series_keys, "bucket_ms").columns
    )
    return dense_df.select(*series_keys, F.col("_step").alias("bucket_ms"), *metrics)
