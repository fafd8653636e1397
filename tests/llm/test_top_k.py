"""Tests that compare top-k search with a brute-force reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_rows, run_sql
from ticklane.llm import queries, sql
from ticklane.llm.top_k import quantize, top_k

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def brute_force_top_k(query_vectors, corpus, k):
    results = []
    for query_id, query in query_vectors:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        top_matches = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(results, key=repr)


@pytest.mark.parametrize(("dimensions", "largest"), [(2, 2), (12, 50), (3, 2**29)])
def test_matches_brute_force_across_shards_and_blocks(spark, dimensions, largest):
    rng = random.Random(dimensions)
    corpus = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(dimensions)])
        for vec_id in range(400)
    ]
    result = top_k(
        make_vectors(spark, corpus[::9]),
        make_vectors(spark, corpus),
        k=4,
        shard_rows=150,
        block_queries=20,
    )
    assert collect_rows(result, *RESULT_COLUMNS) == brute_force_top_k(
        corpus[::9], corpus, 4
    )


def test_search_stops_early_when_scores_exceed_upper_bound(spark):
    corpus = [(vec_id, [vec_id, -vec_id]) for vec_id in range(250)]
    result = top_k(
        make_vectors(spark, [(-1, [3, -1])]), make_vectors(spark, corpus), k=2
    )
    assert collect_rows(result, "vec_id", "rows_scored") == [(248, 3), (249, 3)]


def test_handles_nulls_short_vectors_duplicates_and_extra_columns(spark):
    valid_rows = [(1, [1, 1]), (2, [5]), (3, []), *[(4, [2, 2])] * 20]
    corpus = make_vectors(
        spark, [*valid_rows, (5, None), (6, [9, None]), (None, [9, 9])]
    ).withColumn("shard", F.lit("mine"))
    assert collect_rows(
        top_k(corpus, corpus, k=3), *RESULT_COLUMNS
    ) == brute_force_top_k(valid_rows[:4], valid_rows, 3)


def test_clamps_overflowing_scores_to_long_range(spark):
    corpus = make_vectors(spark, [(1, [2**40]), (2, [2**40]), (3, [-(2**40)])])
    assert collect_rows(
        top_k(corpus.filter("vec_id = 1"), corpus), "vec_id", "score"
    ) == [(2, 2**63 - 1), (3, -(2**63))]


def test_empty_queries_or_candidates_return_no_matches(spark):
    single_row_df = make_vectors(spark, [(1, [1])])
    empty_df = make_vectors(spark, [])
    assert (
        top_k(single_row_df, empty_df).isEmpty()
        and top_k(empty_df, single_row_df).isEmpty()
        and top_k(single_row_df, single_row_df).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, float("nan"), float("inf"), None, 1e30],)], "v array<float>"
    )
    assert df.select(quantize(F.col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_nearest_vectors_matches_reference_sql(spark, data_dir):
    assert collect_rows(queries.nearest_vectors(spark, data_dir)) == run_sql(
        sql.NEAREST_VECTORS, data_dir
    )
