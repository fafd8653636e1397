"""Exact top-k search by inner product, with the threshold algorithm (Fagin, Lotem and Naor, 2003).

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each
(shard, block) pair is searched in one task, and the per-shard results are merged for each query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklane.llm.texts import concat_ranges, run_start_mask
from ticklane.sources.scratch import materialize

_INT64_LIMITS = np.iinfo(np.int64)
_MIN_SHARD_ROWS = 256
_SCORES_PER_BATCH = 1 << 21
_MATCH_SCHEMA = "query_id long, vec_id long, score long, rows_scored long"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where that is not finite or overflows a long."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(
        scaled, lambda x: F.when(F.abs(x) < float(_INT64_LIMITS.max), F.floor(x))
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    shard_rows: int = 32_768,
    block_queries: int = 8_192,
) -> DataFrame:
    """Find the ``k`` corpus rows with the highest inner product for each query.

    Both inputs have ``vec_id`` and an integer array ``vector``. Returns ``query_id``, ``rank``
    (1-based), ``vec_id``, ``score`` and ``rows_scored``, the number of rows scored in the match's
    shard before the search of that shard terminated. Ties go to the smaller ``vec_id``.

    Corpus rows with the query's own id are excluded, and a query gets fewer than ``k`` matches if too
    few rows remain. Rows with a null id, vector or component are ignored. Shorter vectors are
    zero-padded. Duplicate corpus rows are ranked separately; queries are deduplicated by id, keeping
    the smallest vector. Scores are clamped to the range of a long.
    """
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    # At most k duplicates of a row can be in the top k, so no shard needs to hold more than that.
    copy_index = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    corpus = materialize(
        _filter_valid_vectors(corpus)
        .groupBy("vec_id", "vector")
        .count()
        .withColumn("count", copy_index)
        .drop("count")
    )
    corpus_size = corpus.count()
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        math.ceil(corpus_size / shard_rows),
        min(4 * parallelism, corpus_size // _MIN_SHARD_ROWS),
    )
    num_blocks = max(1, math.ceil(queries.count() / block_queries))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k)

    grouped_corpus = _partition_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    matches = grouped_corpus.cogroup(grouped_queries).applyInArrow(
        search, _MATCH_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "rows_scored"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition, then replicate it once per partition of the other input."""
    partitioned_df = df.withColumn(
        partition_column, F.pmod(F.hash("vec_id", "vector"), F.lit(num_partitions))
    )
    return partitioned_df.withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Scan each dimension in sorted order until no unseen row can beat a query's k-th best score.

    Dimensions are scanned in descending order for positive weights and ascending order for negative
    ones. The queries share one scan, whose depth doubles each round. The search continues when the
    upper bound equals the k-th score, since an unseen row could win the tie-break.
    """
    query_ids = block["vec_id"].to_numpy()
    row_ids = shard["vec_id"].to_numpy()
    weights, vectors = _to_matrices(block["vector"], shard["vector"])
    sorted_indices = np.argsort(vectors, axis=0)
    dimensions = np.arange(vectors.shape[1])
    top_matches = _TopKAccumulator(len(query_ids), k)
    is_seen = np.zeros(len(vectors), bool)
    rows_scored = np.zeros(len(query_ids), np.int64)
    active, depth = np.arange(len(query_ids)), 0
    while len(active) and not is_seen.all():
        next_depth = min(len(vectors), 2 * depth + 1)
        desc_indices = sorted_indices[::-1][depth:next_depth]
        asc_indices = sorted_indices[depth:next_depth]
        scan_desc = (weights[active] >= 0).any(axis=0)
        scan_asc = (weights[active] < 0).any(axis=0)
        candidates = np.union1d(desc_indices[:, scan_desc], asc_indices[:, scan_asc])
        new_candidates = candidates[~is_seen[candidates]]
        is_seen[new_candidates] = True
        rows_scored[active] += len(new_candidates)
        for batch in np.array_split(
            new_candidates, len(new_candidates) * len(active) // _SCORES_PER_BATCH + 1
        ):
            scores = _clip_to_int64(weights[active] @ vectors[batch].T)
            top_matches.offer(
                active,
                row_ids[batch],
                scores,
                query_ids[active, None] != row_ids[batch],
            )
        max_remaining = vectors[desc_indices[-1], dimensions]
        min_remaining = vectors[asc_indices[-1], dimensions]
        upper_bound = (
            np.maximum(weights[active], 0) @ max_remaining
            + np.minimum(weights[active], 0) @ min_remaining
        )
        active = active[_clip_to_int64(upper_bound) >= top_matches.kth_score[active]]
        depth = next_depth
    columns = [
        query_ids[top_matches.query],
        top_matches.row_id,
        top_matches.score,
        rows_scored[top_matches.query],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "rows_scored"])


class _TopKAccumulator:
    """The running top ``k`` matches for each query, stored as parallel arrays."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = self.row_id = self.score = np.zeros(0, np.int64)
        self.kth_score = np.full(queries, _INT64_LIMITS.min)

    def offer(
        self,
        queries: np.ndarray,
        row_ids: np.ndarray,
        scores: np.ndarray,
        is_allowed: np.ndarray,
    ) -> None:
        """Merge a score matrix of shape ``(len(queries), len(row_ids))`` into the running top k."""
        min_scores = self.kth_score[queries]
        if len(row_ids) > self.k:
            min_scores = np.maximum(
                min_scores,
                np.partition(np.where(is_allowed, scores, _INT64_LIMITS.min), -self.k)[
                    :, -self.k
                ],
            )
        query_indices, candidate_indices = np.nonzero(
            is_allowed & (scores >= min_scores[:, None])
        )
        query = np.concatenate([self.query, queries[query_indices]])
        row_id = np.concatenate([self.row_id, row_ids[candidate_indices]])
        score = np.concatenate([self.score, scores[query_indices, candidate_indices]])
        order = np.lexsort((row_id, ~score, query))
        position = np.arange(len(order))
        rank = position - np.maximum.accumulate(position * run_start_mask(query[order]))
        top_indices = order[rank < self.k]
        kth_indices = order[rank == self.k - 1]
        self.query, self.row_id, self.score = (
            query[top_indices],
            row_id[top_indices],
            score[top_indices],
        )
        self.kth_score[query[kth_indices]] = score[kth_indices]


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert two vector columns to equal-width matrices, in a dtype that keeps their inner products exact."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = int(max(row_lengths.max(initial=1) for row_lengths in lengths))
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths):
        matrix.flat[concat_ranges(np.arange(len(array)) * width, row_lengths)] = (
            array.flatten().to_numpy()
        )
    max_abs_score = width * math.prod(
        np.abs(matrix.astype(float)).max(initial=1) for matrix in matrices
    )
    return [
        matrix.astype(float if max_abs_score < 2**53 else object) for matrix in matrices
    ]


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return (
        values.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        if values.dtype == object
        else values
    ).astype(np.int64)
