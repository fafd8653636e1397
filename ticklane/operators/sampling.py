"""Reproducible stratified splits with exact sizes per class.

Each row gets a seeded hash of its unique id. Per-class thresholds are computed as exact quantiles of
the hashes, and a row is assigned to a split by comparing its hash with them. The full rows are
never sorted or shuffled, and the split does not depend on their order or partitioning.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.operators.joins import lookup_join
from ticklane.operators.quantiles import RankFunction, nearest_rank, values_at_ranks

SEED = 42
TEST_FRACTION = 0.2


def stratified_split(
    df: DataFrame,
    id_column: str,
    label_column: str = "target",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` ("train" or "test") and ``class_test_size``, the class size times ``test_fraction``, rounded."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_fraction must lie between 0 and 1, got {test_fraction}")

    def test_size(class_size: Column) -> Column:
        return F.round(class_size * test_fraction).cast("bigint")

    with_thresholds = _with_split_thresholds(
        df, id_column, label_column, seed, {"_cut": test_size}
    )
    return with_thresholds.select(
        *df.columns,
        F.when(F.col("_draw") <= F.col("_cut"), "test")
        .otherwise("train")
        .alias("split_name"),
        test_size(F.col("row_count")).alias("class_test_size"),
    )


def stratified_folds(
    df: DataFrame,
    id_column: str,
    num_folds: int,
    label_column: str = "target",
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``fold`` column. Within each class, fold sizes differ by at most one row."""
    if num_folds < 2:
        raise ValueError(f"At least two folds are needed, got {num_folds}")
    threshold_ranks = {
        f"_cut_{fold_index}": nearest_rank(fold_index, num_folds)
        for fold_index in range(1, num_folds)
    }
    fold = sum(
        (F.col("_draw") > F.col(threshold_column)).cast("int")
        for threshold_column in threshold_ranks
    )
    return _with_split_thresholds(
        df, id_column, label_column, seed, threshold_ranks
    ).select(*df.columns, fold.alias("fold"))


def _with_split_thresholds(
    df: DataFrame,
    id_column: str,
    label_column: str,
    seed: int,
    threshold_ranks: Mapping[str, RankFunction],
) -> DataFrame:
    # For a given seed this hash permutes the 64-bit integers, so integer ids never collide.
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), id_column))
    return lookup_join(
        hashed,
        values_at_ranks(hashed, [label_column], "_draw", threshold_ranks),
        [label_column],
    )
