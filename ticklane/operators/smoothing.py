"""Exponential smoothing over long series, in parallel and without Python UDFs.

The recurrence ``y[i] = decay * y[i - 1] + x[i]`` is a weighted running sum. The series is split into
segments short enough for the weights to fit in a double; each segment sums its own rows with a window,
starting from the total carried in from the preceding segments.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticklane.operators.series import BlockWindowFunction, Series, preceding_frame

# Natural logarithms of the smallest weight within a segment (1e-100), and of the factor that makes
# even the largest double underflow to zero.
_LOG_SMALLEST_WEIGHT = -230.0
_LOG_UNDERFLOW_THRESHOLD = -1_455.0
_MAX_SEGMENT_ROWS = 100_000


class DecayedSumSpec(NamedTuple):
    """The increment added by each row, and the decay factor applied to the previous total."""

    added: Column
    decay: float


def exponential_average(
    value_column: str, span: int, row_number_column: str
) -> DecayedSumSpec:
    """Define an exponential moving average seeded with the first value, with smoothing factor ``2 / (span + 1)``."""
    if span < 2:
        raise ValueError(
            f"An exponential average needs a span of at least 2, got {span}"
        )
    alpha = 2 / (span + 1)
    return DecayedSumSpec(
        F.when(F.col(row_number_column) == 1, F.col(value_column)).otherwise(
            F.col(value_column) * alpha
        ),
        1 - alpha,
    )


def with_decayed_sums(
    df: DataFrame, keys: Sequence[str], row_number_column: str, **specs: DecayedSumSpec
) -> DataFrame:
    """Add one column per decayed sum. ``row_number_column`` must number each series from 1 without gaps."""
    min_decay = min(decay for _, decay in specs.values())
    segment_length = max(
        1, min(int(_LOG_SMALLEST_WEIGHT / math.log(min_decay)), _MAX_SEGMENT_ROWS)
    )
    segment = F.call_function(
        "div", F.col(row_number_column) - 1, F.lit(segment_length)
    )
    row_in_segment = (F.col(row_number_column) - 1) % segment_length + 1
    window_fns = {
        name: _decayed_sum(increment, decay, row_in_segment, segment_length)
        for name, (increment, decay) in specs.items()
    }
    return Series(df, keys, [row_number_column], segment).measure(**window_fns)


def _decayed_sum(
    increment: Column, decay: float, row_in_segment: Column, segment_length: int
) -> BlockWindowFunction:
    weight_at_end = F.pow(F.lit(decay), segment_length - row_in_segment)
    # Segments further back than this have decayed to exactly zero in double precision.
    lookback_segments = (
        math.ceil(_LOG_UNDERFLOW_THRESHOLD / (segment_length * math.log(decay))) + 1
    )

    def carry(segment_total: Column, across_segments: WindowSpec) -> Column:
        preceding_totals = F.collect_list(segment_total).over(
            across_segments.rowsBetween(-lookback_segments, -1)
        )
        return F.aggregate(
            preceding_totals, F.lit(0.0), lambda acc, x: acc * decay**segment_length + x
        )

    def finish(carry_in: Column, within_segment: WindowSpec) -> Column:
        preceding_sum = F.coalesce(
            F.sum(increment * weight_at_end).over(preceding_frame(within_segment)),
            F.lit(0.0),
        )
        return (
            increment
            + preceding_sum / weight_at_end
            + carry_in * F.pow(F.lit(decay), row_in_segment)
        )

    return BlockWindowFunction(
        lambda order: F.sum(increment * weight_at_end), carry, finish
    )
