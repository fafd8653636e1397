"""DataFrame helpers shared by the corpus operators. All of them run inside the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklane.operators.barrier import with_column_no_pushdown
from ticklane.operators.joins import join_splitting_hot_keys
from ticklane.settings import BROADCAST_BYTES
from ticklane.sources.scratch import materialize, scratch_path, scratch_scope


def row_key() -> Column:
    """Hash id and text to distinguish documents with null or duplicate ids. Rows equal in both share a key."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, regardless of downstream filters."""
    temp_col = unique_column_name(df, "fields")
    df = with_column_no_pushdown(df, temp_col, struct_col)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and mark it for broadcast if its estimated size is within ``BROADCAST_BYTES``.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    materialized = materialize(df)
    size_bytes = (
        materialized.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return (
        F.broadcast(materialized)
        if size_bytes <= BROADCAST_BYTES.of(df.sparkSession)
        else materialized.hint("merge")
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: str, how: str = "left"
) -> DataFrame:
    """Join on ``key`` to add the non-key columns of ``lookup_df``, which must have one row per ``lookup_key``."""
    join_key = unique_column_name(df, "attach_key")
    lookup_df = broadcast_if_small(lookup_df.withColumnRenamed(lookup_key, join_key))
    return (
        df.withColumn(join_key, key)
        .drop(*lookup_df.drop(join_key).columns)
        .join(lookup_df, join_key, how)
        .drop(join_key)
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Materialize ``right`` and inner join to it, salting hot keys by the ``salt_by`` column."""
    return join_splitting_hot_keys(left, materialize(right), keys, salt_by)


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``text`` and ``label`` for documents labeled 0 or 1. Conflicting labels resolve to 1."""
    doc_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    return join_lookup(
        docs.select("doc_id", "text"), F.col("doc_id"), doc_labels, "doc_id", "inner"
    ).drop("doc_id")


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. The ``order_by`` columns must uniquely identify each row.

    Rows are range-partitioned, and each partition's running sum is offset by the total of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_range",
        (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias(
            "_base"
        ),
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: there is only one offset per shuffle partition.
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.withColumn(
        output_col, F.col("_base") + F.sum(value).over(cumulative_window) - value
    ).drop("_range", "_base")
