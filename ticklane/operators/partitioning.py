"""Deterministic partitioning for seeded algorithms."""

import math

from pyspark.sql import DataFrame

_MIN_PARTITION_ROWS = 4_000
_MAX_PARTITION_ROWS = 500_000
_SMALL_INPUT_PARTITIONS = 8


def repartition_deterministically(
    df: DataFrame, id_column: str, row_count: int | None = None
) -> DataFrame:
    """Repartition and sort rows by a unique id, with a partition count that depends only on the row count.

    MLlib seeds its random number generator per partition and samples in row order. A fixed layout gives
    the same model on any cluster, and the same random values on recomputation if an executor is lost.
    """
    row_count = df.count() if row_count is None else row_count
    min_partitions = min(
        _SMALL_INPUT_PARTITIONS, math.ceil(row_count / _MIN_PARTITION_ROWS)
    )
    num_partitions = max(1, min_partitions, math.ceil(row_count / _MAX_PARTITION_ROWS))
    return df.repartition(num_partitions, id_column).sortWithinPartitions(id_column)
