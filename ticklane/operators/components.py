"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.operators.joins import join_splitting_hot_keys
from ticklane.sources.scratch import materialize


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return every connected ``node`` with the smallest node in its component as ``root``.

    Edges are redirected to smaller nodes until each component is a star. The number of iterations
    is logarithmic in the path length, and the number of edges never grows. A component's root may
    have most of the edges, so they are distributed across many tasks.
    """
    edges = df.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("root"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root").distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    node_status = endpoints.groupBy("node").agg(
        (F.max("points") & (F.count("*") > 1)).alias("is_tangled")
    )
    return node_status.filter("is_tangled").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize, because adaptive query execution cannot split a skewed join when one side is an aggregate.
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_splitting_hot_keys(edges, min_neighbours, ["root"], "node", "left")
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_splitting_hot_keys(
        edges, _find_min_neighbours(edges), ["node"], "root"
    )
    return joined_df.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
