"""Fixed-duration sliding windows over ticks, computed in linear time.

A tick is one row per series and millisecond, regardless of how many trades it covers. This bounds the
row count of a time range, so one task can safely process a time block even for the highest-volume symbol.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions.epoch import bucket_number
from ticklane.operators.series import cumulative_frame

_HORIZONS_PER_BLOCK = 10


def with_rolling_aggregates(
    ticks: DataFrame,
    keys: Sequence[str],
    time_column: str,
    window_ms: int,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the given columns over the trailing ``window_ms`` of each tick, with both bounds inclusive.

    Spark recomputes a sliding frame for every row, which is quadratic for dense windows. With time
    split into blocks of the window's length, a window is a prefix of its own block plus a suffix of
    the previous one. Both are running aggregates: one forward over the block's ticks, one backward
    over copies of the previous block's ticks, shifted one block later. Nothing is subtracted, so a
    very large trade causes no precision loss in later windows.
    """
    is_overlap = F.col("_is_echo")
    with_blocks = ticks.withColumn(
        "_is_echo", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumns(
        {
            "_block": bucket_number(time_column, window_ms) + is_overlap.cast("int"),
            # A shifted copy sorts just after a tick at the same offset, so it is included in that tick's window.
            "_place": F.pmod(time_column, F.lit(window_ms)) * 2
            + is_overlap.cast("int"),
        }
    )
    block_window = Window.partitionBy("_block", *keys)
    forward_frame = cumulative_frame(block_window.orderBy("_place"))
    backward_frame = cumulative_frame(block_window.orderBy(F.desc("_place")))

    def partial_aggregates(
        agg_fn: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        original_value = F.when(~is_overlap, F.col(name))
        overlap_value = F.when(is_overlap, F.col(name))
        return agg_fn(original_value).over(forward_frame), agg_fn(overlap_value).over(
            backward_frame
        )

    aggregates = {}
    for name in sums:
        current_block_sum, previous_block_sum = partial_aggregates(F.sum, name)
        aggregates[name] = current_block_sum + F.coalesce(previous_block_sum, F.lit(0))
    aggregates |= {name: F.least(*partial_aggregates(F.min, name)) for name in minima}
    aggregates |= {
        name: F.greatest(*partial_aggregates(F.max, name)) for name in maxima
    }
    return (
        with_blocks.withColumns(aggregates)
        .filter(~is_overlap)
        .select(*keys, time_column, *aggregates)
    )


def with_value_at_horizon(
    ticks: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    horizon_ms: int,
    output_column: str,
) -> DataFrame:
    """For each tick, return the value of the last tick at most ``horizon_ms`` later, which may be the same tick.

    Ticks near the start of a block are copied into the previous block to cover its last ticks' lookahead.
    """
    block_ms = horizon_ms * _HORIZONS_PER_BLOCK
    block_shifts = F.when(
        F.pmod(time_column, F.lit(block_ms)) < horizon_ms, F.lit([0, 1])
    ).otherwise(F.lit([0]))
    with_overlap = ticks.withColumn("_lent", F.explode(block_shifts))
    with_overlap = with_overlap.withColumn(
        "_block", bucket_number(time_column, block_ms) - F.col("_lent")
    )
    offset_ms = F.pmod(time_column, F.lit(block_ms)) + F.col("_lent") * block_ms
    lookahead_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(offset_ms)
        .rangeBetween(Window.unboundedPreceding, horizon_ms)
    )
    with_horizon_value = with_overlap.withColumn(
        output_column, F.last(value_column).over(lookahead_window)
    )
    return with_horizon_value.filter(F.col("_lent") == 0).select(
        *keys, time_column, output_column
    )
