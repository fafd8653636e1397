"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering with multiple token orderings.

Two sets that meet the threshold share a prefix token under any global token ordering. Applying
the filter under several orderings leaves few candidate pairs to verify (Rong et al., 2013).

1. Deduplicate documents with identical shingle sets.
2. Prune sets whose prefix holds only unique tokens (every ordering sorts rare tokens first).
3. Compute one prefix per ordering for the remaining sets, and group likely matches.
4. Compare each large group of near duplicates with a pivot, its most typical set. This single
   comparison per set proves many pairs linked or unlinked, so they skip verification.
5. Replicate a set to a group's blocks only if their prefixes overlap under every ordering.
6. In one task per tile (pair of blocks), apply all filters pairwise and verify the remaining pairs.
   Each task returns a count and one spanning edge per set, so pairs are never materialized as rows.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.llm.frames import (
    join_lookup,
    salted_join,
    materialize_and_clean_up,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from ticklane.llm.shingles import shingle_set, shingle_summary
from ticklane.llm.texts import release_memory, use_small_batches
from ticklane.operators.components import connected_components
from ticklane.settings import shuffle_partitions
from ticklane.sources.scratch import materialize

# Fraction of tokens sampled, in addition to the prefix fraction, when searching for tokens unique to one set.
_UNIQUE_TOKEN_MARGIN = 0.15
_TOKENS_PER_BATCH = 4_096
_LARGE_TILE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked when the Jaccard similarity of their ``ngram``-word shingles is at least ``threshold``.

    The other fields only affect performance: the number of token orderings (``orders``), the target
    maximum sets and tokens per block, and the minimum group size for pivot comparison (``crowd_sets``).
    """

    ngram: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_sets: int = 2_048
    block_tokens: int = 1_000_000
    crowd_sets: int = 128

    def __post_init__(self) -> None:
        if self.ngram < 1 or self.orders < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                f"Need ngram >= 1, orders >= 1 and 0 < threshold <= 1: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, including its own, and
    ``n_links`` is the number of other rows directly linked to it. Texts are never truncated; null
    and blank texts have no links. Duplicate rows are treated like any other copies. Rows with a null
    id are included but never supply the component id, so it is null only if every id in the
    component is. Other columns are ignored. Shingles and sets are compared by 64-bit hashes.
    """
    components = _assign_components(docs, similarity, count_links=True)
    return components.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component. Rows without links are all kept."""
    is_first_col = unique_column_name(docs, "is_first")
    key_col = unique_column_name(docs, "row_key")
    linked = _assign_components(docs, similarity, count_links=False).filter(
        F.col("n_links") > 0
    )
    keep_flags = linked.select(
        "row_key", (F.col("row_key") == F.col("first.row_key")).alias(is_first_col)
    ).distinct()
    flagged = join_lookup(docs, row_key(), keep_flags, "row_key")
    representatives = (
        flagged.filter(F.col(is_first_col))
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return (
        flagged.filter(F.col(is_first_col).isNull())
        .union(representatives)
        .drop(is_first_col)
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row with ``n_links`` and its component's representative row, ``first``.

    If ``count_links`` is false, fewer pairs are verified and ``n_links`` only indicates whether a link exists.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", row_key().alias("row_key"))
    with use_small_batches(docs.sparkSession):
        summaries = materialize(
            with_struct_fields(docs, shingle_summary("text", similarity.ngram)).drop(
                "text"
            )
        )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "row_key"
    )
    non_empty = summaries.filter(F.col("size") > 0)
    aggregates = (
        F.count("*").alias("copies"),
        F.min("row_key").alias("least_row"),
        F.min(sort_key).alias("first"),
    )
    sets = materialize(non_empty.groupBy("set_id", "size").agg(*aggregates))

    def find_links() -> DataFrame:
        with use_small_batches(docs.sparkSession):
            shingled = _with_tokens(
                _prune_isolated_sets(sets, docs, similarity), docs, similarity
            )
        prefixed = _with_prefixes(shingled, similarity)
        blocked = _assign_blocks(
            prefixed, _assign_groups(prefixed, similarity, count_links), similarity
        )
        return _verify_links(blocked, similarity).unionByName(
            _count_clique_links(blocked)
        )

    links = materialize_and_clean_up(docs.sparkSession, find_links)
    assigned = salted_join(
        non_empty, _find_components(sets, links), ["set_id"], "row_key"
    )
    empty = summaries.filter(F.col("size") == 0).withColumns(
        {"first": sort_key, "n_links": F.lit(0).cast("long")}
    )
    return assigned.unionByName(empty).withColumnRenamed("size", "n_shingles")


def _min_overlap(similarity: SimilarityConfig) -> Column:
    """Return the minimum number of tokens a set must share with a match: ``ceil(size * threshold)``."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _meets_threshold(
    common: Column, size_sum: Column, similarity: SimilarityConfig
) -> Column:
    """Check two sets against the threshold, given their overlap and the sum of their sizes. Also accepts NumPy arrays."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return common * (numerator + denominator) >= size_sum * numerator


def _prune_isolated_sets(
    sets: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop sets that provably have too many unique tokens to match any other set.

    The check samples the same fraction of the hash space in every document. A set is kept when the
    sample is inconclusive, so the fraction affects performance but never the result.
    """
    sampled = shingle_set(
        "text", similarity.ngram, 1 - similarity.threshold + _UNIQUE_TOKEN_MARGIN
    )
    postings = docs.select("row_key", F.explode(sampled).alias("token"))
    frequencies = postings.groupBy("token").agg(
        F.count("*").alias("rows"), F.min("row_key").alias("row_key")
    )
    # Group by document frequency too: a token is unique to a set if it occurs only in that set's copies.
    token_counts = frequencies.groupBy("row_key", "rows").agg(
        F.count("*").alias("private")
    )
    is_unique = (sets["least_row"] == token_counts["row_key"]) & (
        sets["copies"] == token_counts["rows"]
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    return (
        sets.join(token_counts, is_unique, "left")
        .filter(max_overlap >= _min_overlap(similarity))
        .select(*sets.columns)
    )


def _with_tokens(
    sets: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    set_lookup = sets.select("least_row", "set_id", "size", "copies")
    texts = join_lookup(
        docs, F.col("row_key"), set_lookup, "least_row", "inner"
    ).dropDuplicates(["set_id"])
    return materialize(
        texts.select(
            "set_id",
            "size",
            "copies",
            shingle_set("text", similarity.ngram).alias("tokens"),
        )
    )


def _with_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep only the ``tokens`` shared with other sets, and add the shared part of each ordering's prefix.

    ``is_aloof`` flags sets with too few shared tokens to match a set of the same size. Two such
    sets never match. ``typicality`` increases with the set's cosine similarity to the sum of all sets.
    """
    postings = sets.select("set_id", F.explode("tokens").alias("token"))
    frequencies = (
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    shared_postings = salted_join(postings, frequencies, ["token"], "set_id")
    entries = F.collect_list(F.struct("token", "holders")).alias("shared")
    shared_tokens = shared_postings.groupBy("set_id").agg(
        entries, F.sum("holders").alias("holders")
    )
    prefix_length = (F.size("shared") - _min_overlap(similarity) + 1).cast("int")
    prefixes = [
        F.slice(_sort_tokens(order, similarity), 1, prefix_length)
        for order in range(similarity.orders)
    ]
    candidates = (
        sets.drop("tokens").join(shared_tokens, "set_id").filter(prefix_length > 0)
    )
    columns = {
        "tokens": F.col("shared.token"),
        "prefixes": F.array(*prefixes),
        "is_aloof": ~_meets_threshold(
            F.size("shared").cast("long"), 2 * F.col("size"), similarity
        ),
        "typicality": F.col("holders") / F.sqrt("size"),
    }
    return materialize(candidates.withColumns(columns).drop("shared", "holders"))


def _sort_tokens(order: int, similarity: SimilarityConfig) -> Column:
    """Return the shared tokens as sorted keys under one global ordering.

    Rarer tokens sort first. Each ordering uses wider frequency buckets than the previous one and its
    own hash within a bucket, so a chance overlap in one prefix rarely repeats in all of them.
    """
    buckets_per_doubling = similarity.orders - order

    def sort_key(entry: Column) -> Column:
        frequency_bucket = F.least(
            F.floor(F.log2(entry["holders"]) * buckets_per_doubling), F.lit(127)
        )
        return F.shiftleft(frequency_bucket, 56) + F.shiftrightunsigned(
            F.xxhash64(entry["token"], F.lit(order)), 8
        )

    return F.sort_array(F.transform("shared", sort_key))


def _assign_groups(
    sets: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Assign each set a ``group`` and flag cliques, whose internal links need no verification.

    Sets are grouped by the smallest set id they share a prefix token with. Large groups are split
    into a clique, the ``is_aloof`` sets and the remainder.
    """
    set_columns = ("set_id", "size", "copies", "is_aloof", "typicality")
    postings = sets.select("set_id", F.explode(F.col("prefixes")[0]).alias("key"))
    min_set_ids = postings.groupBy("key").agg(F.min("set_id").alias("home"))
    group_ids = (
        salted_join(postings, min_set_ids, ["key"], "set_id")
        .groupBy("set_id")
        .agg(F.min("home").alias("home"))
    )
    assigned = materialize(sets.select(*set_columns).join(group_ids, "set_id"))

    pivot_id = F.max_by("set_id", F.struct("typicality", "set_id")).alias("pivot")
    group_stats = assigned.groupBy("home").agg(
        F.count("*").alias("sets"), pivot_id, _num_blocks(assigned, similarity)
    )
    large_groups = materialize(
        group_stats.filter(F.col("sets") >= similarity.crowd_sets).drop("sets")
    )
    if large_groups.isEmpty():
        return assigned.select(
            "set_id",
            "size",
            "copies",
            F.col("home").alias("group"),
            F.lit(False).alias("in_clique"),
        )

    members = salted_join(
        assigned.select("set_id", "home"), large_groups, ["home"], "set_id"
    )
    salted_members = members.select(
        "set_id", "pivot", F.pmod("set_id", "blocks").alias("number")
    ).join(sets, "set_id")
    pivots = sets.select(
        F.col("set_id").alias("pivot"), F.struct("size", "tokens").alias("centre")
    )
    replicated_pivots = large_groups.join(pivots, "pivot").select(
        "pivot", "centre", _explode_block_numbers()
    )
    pivot_pairs = salted_members.join(
        replicated_pivots.hint("merge"), ["pivot", "number"]
    )
    flagged = assigned.join(
        pivot_pairs.select("set_id", _is_clique_member(similarity, count_links)),
        "set_id",
        "left",
    )
    subgroup = (
        F.when(F.col("in_clique"), "clique")
        .when(~F.col("in_clique") & F.col("is_aloof"), "aloof")
        .otherwise("rest")
    )
    groups = flagged.select(
        "set_id",
        "size",
        "copies",
        F.xxhash64("home", subgroup).alias("group"),
        "in_clique",
    )
    return materialize(groups.fillna(False, "in_clique"))


def _is_clique_member(similarity: SimilarityConfig, count_links: bool) -> Column:
    """Check whether a set is close enough to its group's pivot (``centre``) to match every other such set.

    Sets containing ``a`` and ``b`` of the pivot's ``c`` tokens share at least ``a + b - c``, so it
    suffices that each meets the threshold with an overlap of ``2a - c``. If links are not counted,
    only connectivity matters, so every set that matches the pivot is included.
    """
    common = F.size(F.array_intersect("tokens", "centre.tokens")).cast("long")
    if count_links:
        return _meets_threshold(
            2 * common - F.size("centre.tokens"), 2 * F.col("size"), similarity
        ).alias("in_clique")
    is_linked = _meets_threshold(
        common, F.col("size") + F.col("centre.size"), similarity
    )
    return (is_linked | (F.col("set_id") == F.col("pivot"))).alias("in_clique")


def _assign_blocks(
    sets: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each set's ``group`` and ``block``, and the group's ``blocks``, ``group_rows`` and ``least_set``."""
    group_stats = groups.groupBy("group").agg(
        _num_blocks(groups, similarity),
        F.sum("copies").alias("group_rows"),
        F.min("set_id").alias("least_set"),
    )
    assignments = salted_join(
        groups.drop("size", "copies"), group_stats, ["group"], "set_id"
    )
    return materialize(
        sets.join(assignments, "set_id").withColumn(
            "block", F.xxhash64("group", F.pmod("set_id", "blocks"))
        )
    )


def _num_blocks(sets: DataFrame, similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of ``blocks`` to partition a group into."""
    for_capacity = F.greatest(
        F.count("*") / similarity.block_sets, F.sum("size") / similarity.block_tokens
    )
    # Create enough block pairs to keep all tasks busy, as long as each pair is large enough to justify a task.
    for_parallelism = F.least(
        F.count("*") / 64, F.lit(2 * math.sqrt(shuffle_partitions(sets.sparkSession)))
    )
    return F.ceil(F.greatest(for_capacity, for_parallelism)).alias("blocks")


def _explode_block_numbers() -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias(
        "number"
    )


def _count_clique_links(sets: DataFrame) -> DataFrame:
    """Count the links within cliques without comparing pairs."""
    linked_rows = (F.col("group_rows") - F.col("copies")).alias("linked_rows")
    return sets.filter(F.col("in_clique") & (linked_rows > 0)).select(
        "set_id", F.col("least_set").alias("leads_to"), linked_rows
    )


def _visits(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with every block (``other``), including its own, that may contain an unverified match."""
    set_columns = ("set_id", "size", "is_aloof", "group", "in_clique", "blocks")
    prefixes = sets.select(
        *set_columns, F.posexplode("prefixes").alias("ordering", "prefix")
    )
    postings = prefixes.withColumn("key", F.explode("prefix")).drop("prefix")
    group_index = postings.groupBy(
        "ordering", "key", F.col("group").alias("host"), "blocks"
    ).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.every("is_aloof").alias("all_aloof"),
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    size_filter = (F.col("largest") >= _min_overlap(similarity)) & (
        F.col("smallest") * numerator <= F.col("size") * denominator
    )
    is_resolved = (F.col("in_clique") & (F.col("group") == F.col("host"))) | (
        F.col("is_aloof") & F.col("all_aloof")
    )
    matches = salted_join(
        postings.drop("blocks"), group_index, ["ordering", "key"], "set_id"
    ).filter(size_filter & ~is_resolved)
    orders_matched = F.bit_count(F.bit_or(F.expr("shiftleft(1L, ordering)"))).alias(
        "orders"
    )
    candidates = (
        matches.groupBy("set_id", "host", "blocks")
        .agg(orders_matched)
        .filter(F.col("orders") == similarity.orders)
    )
    candidate_blocks = candidates.select("set_id", "host", _explode_block_numbers())
    return materialize(
        candidate_blocks.select("set_id", F.xxhash64("host", "number").alias("other"))
    )


def _verify_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify candidate pairs, returning the ``linked_rows`` count and one spanning edge per set and tile."""

    def verify(tile: pa.Table) -> pa.Table:
        links = _verify_tile(tile, similarity)
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return links

    tile_key = (
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    replicated = sets.join(_visits(sets, similarity), "set_id")
    tiles = replicated.select(
        "set_id", "size", "copies", "block", "tokens", "prefixes", *tile_key
    )
    return tiles.groupBy("low", "high").applyInArrow(
        verify, "set_id long, leads_to long, linked_rows long"
    )


def _find_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's component representative (``first``) and the link count for each of its rows."""
    roots = connected_components(links, "set_id", "leads_to").withColumnRenamed(
        "node", "set_id"
    )
    degrees = links.groupBy("set_id").agg(F.sum("linked_rows").alias("linked_rows"))
    linked = materialize(sets.join(roots, "set_id").join(degrees, "set_id"))
    representatives = linked.groupBy("root").agg(F.min("first").alias("first"))
    isolated = sets.join(linked, "set_id", "left_anti").withColumn(
        "linked_rows", F.lit(0)
    )
    assigned = (
        salted_join(linked.drop("first"), representatives, ["root"], "set_id")
        .drop("root")
        .unionByName(isolated)
    )
    return assigned.select(
        "set_id", "first", (F.col("copies") - 1 + F.col("linked_rows")).alias("n_links")
    )


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find the links between the sets of two blocks, or within one block."""
    tile = tile.sort_by("set_id").combine_chunks()
    ids, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    adjacency = left[:, None] != right
    for order in range(similarity.orders):
        if adjacency.any():
            adjacency &= (
                _intersection_sizes(
                    pc.list_element(tile["prefixes"], order), left, right
                )
                > 0
            )
    left_mask = adjacency.any(axis=1)
    right_mask = adjacency.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    adjacency = adjacency[left_mask][:, right_mask]
    adjacency &= _meets_threshold(
        _intersection_sizes(tile["tokens"], left, right),
        sizes[left, None] + sizes[right],
        similarity,
    )

    linked_rows = np.zeros(len(ids), np.int64)
    linked_rows[left], linked_rows[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    edges = {
        "set_id": ids,
        "leads_to": ids[_min_reachable_nodes(adjacency, left, right, len(ids))],
    }
    return pa.table({**edges, "linked_rows": linked_rows}).filter(linked_rows > 0)


def _intersection_sizes(
    lists: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left and right list by multiplying incidence matrices."""
    sides = [lists.take(side).combine_chunks() for side in (left, right)]
    values = [side.flatten().to_numpy() for side in sides]
    row_indices = [pc.list_parent_indices(side).to_numpy() for side in sides]
    common = pa.array(np.intersect1d(*values))
    col_indices = [
        pc.fill_null(pc.index_in(side, value_set=common), -1).to_numpy()
        for side in values
    ]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _TOKENS_PER_BATCH):
        width = min(_TOKENS_PER_BATCH, len(common) - start)
        incidence = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, rows, cols in zip(incidence, row_indices, col_indices):
            in_batch = (cols >= start) & (cols < start + width)
            matrix[rows[in_batch], cols[in_batch] - start] = 1
        counts += (incidence[0] @ incidence[1].T).astype(np.int32)
    return counts


def _min_reachable_nodes(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Find the smallest node reachable from each node of a tile, using label propagation."""
    labels = np.arange(num_nodes, dtype=np.int32)
    previous = None
    while not np.array_equal(labels, previous):
        previous = labels.copy()
        for src, dst, links in ((left, right, adjacency), (right, left, adjacency.T)):
            labels[src] = np.minimum(
                labels[src],
                np.where(links, labels[dst], num_nodes).min(axis=1, initial=num_nodes),
            )
        labels = labels[labels]
    return labels
