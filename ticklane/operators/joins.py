"""Skew-resistant equi-joins that never send all the rows of a hot key to one task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.settings import BLOCK_ROWS, BROADCAST_BYTES, shuffle_partitions
from ticklane.sources.scratch import materialize

_SALT_COLUMN = "_salt"
_NUM_SALTS = 32
_MAX_INLINE_ROWS = 20_000
_MAX_INLINE_ROW_BYTES = 1_600
_SAMPLES_PER_HOT_KEY = 20
_PAIRS_PER_BLOCK_ROW = 50


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join a batch or streaming ``df`` to a lookup table that is expected, but not guaranteed, to be small.

    The lookup table is computed once and measured. If it fits in ``settings.BROADCAST_BYTES``, it is
    broadcast and ``df`` is not shuffled. Otherwise the join key is salted and the lookup table is replicated
    per salt. The salt is a hash of the row, so a retried task partitions rows the same way.
    """
    lookup_df, size_bytes = _materialize_and_measure(lookup_df)
    if size_bytes <= BROADCAST_BYTES.of(lookup_df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df = df.withColumn(
        _SALT_COLUMN, F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS))
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def join_splitting_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join to a large lookup table that has one row per key.

    Hot keys are detected from a sample of ``df``. Only those keys are salted, so the other lookup rows
    are not replicated. Sampling affects load balancing, never the result.
    """
    spark = df.sparkSession
    hot_key_threshold = BLOCK_ROWS.of(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    salts_per_key = F.least(
        F.ceil(F.col("count") / (fraction * hot_key_threshold)),
        F.lit(shuffle_partitions(spark) * _NUM_SALTS),
    )
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = materialize_lookup(
        sample_counts.select(*keys, salts_per_key.cast("int").alias("_shares")).filter(
            F.col("_shares") > 1
        )
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, list(keys), how)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(side_df, hot_keys, keys, "left")
            .withColumn(_SALT_COLUMN, salt)
            .drop("_shares")
        )

    num_salts = F.coalesce("_shares", F.lit(1))
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        with_salt(df, F.pmod(F.hash(id_column), num_salts))
        .join(replicated_df, [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    A hot key's row pairs are split into a grid of bounded-size tiles. Each side is salted along its own
    axis by a hash of its ``salt_by`` column, which is dropped, and replicated along the other axis.
    """
    block_rows = BLOCK_ROWS.of(left.sparkSession)
    pairs_per_tile = block_rows * _PAIRS_PER_BLOCK_ROW
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))

    def compute_num_salts(row_count: Column, other_count: Column) -> Column:
        rows_per_tile = F.least(
            F.lit(block_rows),
            F.greatest(F.lit(pairs_per_tile**0.5), pairs_per_tile / (other_count + 1)),
        )
        return F.greatest(F.ceil(row_count / rows_per_tile), F.lit(1)).cast("int")

    grid_sizes = tagged_keys.groupBy(*keys).agg(
        compute_num_salts(left_count, right_count).alias("_x"),
        compute_num_salts(right_count, left_count).alias("_y"),
    )
    hot_keys = materialize_lookup(
        grid_sizes.filter((F.col("_x") > 1) | (F.col("_y") > 1))
    )
    if hot_keys.isEmpty():
        return left.drop(salt_by).join(right.drop(salt_by), list(keys))

    def salt_and_replicate(
        side_df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salted_df = (
            lookup_join(side_df, hot_keys, keys, "left")
            .fillna(1, [salt_axis, replica_axis])
            .withColumn(salt_axis, F.pmod(F.hash(salt_by), salt_axis))
        )
        return salted_df.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        ).drop(salt_by)

    joined_df = salt_and_replicate(left, "_x", "_y").join(
        salt_and_replicate(right, "_y", "_x").hint("merge"), [*keys, "_x", "_y"]
    )
    return joined_df.drop("_x", "_y")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Compute a lookup table once. Up to 20,000 narrow rows are inlined in the plan; larger tables are materialized."""
    return _materialize_and_measure(df)[0]


def _materialize_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    # Measure rows as JSON, because compressed file sizes would underestimate their size.
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    # Null out wide rows to bound the data collected to the driver before the table's size is known.
    flagged_df = df.limit(_MAX_INLINE_ROWS + 1).withColumn(
        "_is_narrow", row_bytes <= _MAX_INLINE_ROW_BYTES
    )
    head = flagged_df.withColumns(
        {name: F.when(F.col("_is_narrow"), F.col(name)) for name in flagged_df.columns}
    ).toArrow()
    if head.num_rows <= _MAX_INLINE_ROWS and not head["_is_narrow"].null_count:
        return (
            df.sparkSession.createDataFrame(head.drop_columns("_is_narrow"), df.schema),
            head.nbytes,
        )
    materialized_df = materialize(df)
    return materialized_df, materialized_df.agg(F.sum(row_bytes)).first()[0]
