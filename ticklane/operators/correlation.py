"""Pearson correlation between many time series, as a tiled matrix product.

A self-join on time would emit a row for every pair of series at every step. Instead, series are
hash-partitioned into bands and time is split into chunks. Each task loads one chunk of two bands as dense
matrices and returns each pair's moments once; Spark merges the chunks (Chan, Golub and LeVeque, 1979).
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MOMENTS_SCHEMA = (
    "name_a string, name_b string, steps bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)

# Pickle by value so that executors can run the tile function without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pairwise_correlation(
    points: DataFrame, min_steps: int, band_size: int = 256, chunk_steps: int = 4_096
) -> DataFrame:
    """Correlate time series given as rows of ``name``, integer ``step`` and finite ``value``.

    Returns one row per pair ``name_a < name_b`` that shares at least ``min_steps`` steps, with the number
    of shared ``steps`` and the ``correlation`` over them, which is null if either series is constant there.
    """
    num_bands = max(1, math.ceil(points.select("name").distinct().count() / band_size))
    series_chunks = points.groupBy(
        "name", F.floor(F.col("step") / chunk_steps).alias("chunk")
    ).agg(
        F.collect_list(
            F.struct(F.pmod("step", F.lit(chunk_steps)).alias("offset"), "value")
        ).alias("points")
    )
    tiles = series_chunks.select(
        "name",
        "chunk",
        F.col("points.offset").alias("offsets"),
        F.col("points.value").alias("levels"),
        F.pmod(F.hash("name"), F.lit(num_bands)).alias("band"),
        F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))).alias("partner"),
    ).withColumns(
        {
            "low_band": F.least("band", "partner"),
            "high_band": F.greatest("band", "partner"),
        }
    )
    moments = tiles.groupBy("chunk", "low_band", "high_band").applyInPandas(
        _compute_tile_moments, _MOMENTS_SCHEMA
    )
    return _merge_chunk_moments(moments).where(F.col("steps") >= min_steps)


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute the central moments of each pair of series in a tile, over their shared steps."""
    tile = tile.sort_values("name", ignore_index=True)
    matrix = np.full(
        (len(tile), max(offsets.max() for offsets in tile["offsets"]) + 1), np.nan
    )
    for row, (offsets, values) in enumerate(zip(tile["offsets"], tile["levels"])):
        matrix[row, offsets] = values
    is_present = ~np.isnan(matrix)
    names = tile["name"].to_numpy()
    bands = tile["band"].to_numpy()
    is_diagonal_tile = tile["low_band"][0] == tile["high_band"][0]

    def demean(
        values: np.ndarray, is_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Shift by the minimum so that the deviations of a constant series are exactly zero.
        minimum = np.where(is_shared, values, np.inf).min(axis=1, keepdims=True)
        shifted = np.where(is_shared, values - minimum, 0.0)
        shifted_mean = shifted.sum(axis=1, keepdims=True) / is_shared.sum(
            axis=1, keepdims=True
        )
        return (minimum + shifted_mean).ravel(), np.where(
            is_shared, shifted - shifted_mean, 0.0
        )

    results = []
    for row in range(len(tile)):
        later_rows = np.arange(row + 1, len(tile))
        paired_rows = later_rows[
            (is_diagonal_tile | (bands[later_rows] != bands[row]))
            & (is_present[later_rows] @ is_present[row])
        ]
        is_shared = is_present[paired_rows] & is_present[row]
        mean_a, deviations_a = demean(matrix[row], is_shared)
        mean_b, deviations_b = demean(matrix[paired_rows], is_shared)
        moments = {
            "name_a": names[row],
            "name_b": names[paired_rows],
            "steps": is_shared.sum(axis=1),
            "mean_a": mean_a,
            "mean_b": mean_b,
            "squares_a": (deviations_a * deviations_a).sum(axis=1),
            "squares_b": (deviations_b * deviations_b).sum(axis=1),
            "products": (deviations_a * deviations_b).sum(axis=1),
        }
        results.append(pd.DataFrame(moments))
    return pd.concat(results, ignore_index=True)


def _merge_chunk_moments(moments: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy("name_a", "name_b")
    steps = F.col("steps")
    for side in "ab":
        mean = F.col(f"mean_{side}")
        shift_column = f"shift_{side}"
        moments = moments.withColumn(shift_column, mean - F.min(mean).over(pair_window))
        mean_shift = F.sum(steps * F.col(shift_column)).over(pair_window) / F.sum(
            steps
        ).over(pair_window)
        moments = moments.withColumn(shift_column, F.col(shift_column) - mean_shift)

    def merge_moment(moment_column: str, first_side: str, second_side: str) -> Column:
        return F.sum(
            F.col(moment_column)
            + steps * F.col(f"shift_{first_side}") * F.col(f"shift_{second_side}")
        )

    denominator = F.sqrt(merge_moment("squares_a", "a", "a")) * F.sqrt(
        merge_moment("squares_b", "b", "b")
    )
    ratio = F.try_divide(merge_moment("products", "a", "b"), denominator)
    correlation = F.when(ratio > 1, 1.0).when(ratio < -1, -1.0).otherwise(ratio)
    return moments.groupBy("name_a", "name_b").agg(
        F.sum(steps).alias("steps"), correlation.alias("correlation")
    )
