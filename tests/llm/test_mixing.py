"""Tests for weighted source mixing by block apportionment."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, collect_rows, with_conflicting_columns
from ticklane.llm import queries
from ticklane.llm.mixing import (
    compute_capped_targets,
    list_sources,
    mix_sources,
    resample_documents,
    sainte_lague,
    word_count,
)

WEIGHTS = {"big": 1, "middle": 2, "small": 5}
SOURCES = ["big"] * 7 + ["middle"] * 2 + ["small"]
SIZED_DOCS = [(doc_id, SOURCES[doc_id % 10], 5 + doc_id % 40) for doc_id in range(200)]


def make_sized_docs(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, source string, size long"
    ).coalesce(2)


def allocate_seats_sequentially(votes, seats, limits):
    """Run Sainte-Lague apportionment one seat at a time and return the winning party's index for each seat."""
    allocated, winners = [0] * len(votes), []
    for _ in range(seats):
        if eligible := [
            party
            for party, vote in enumerate(votes)
            if vote and allocated[party] < limits[party]
        ]:
            winners.append(
                max(
                    eligible,
                    key=lambda party: Fraction(votes[party])
                    / (2 * allocated[party] + 1),
                )
            )
            allocated[winners[-1]] += 1
    return winners


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        make_sized_docs(spark, SIZED_DOCS), WEIGHTS, block_tokens=16, shard_blocks=25
    )


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 60)), max_size=6),
    st.integers(0, 100),
)
def test_apportionment_matches_sequential_allocation(parties, seats):
    votes = [Fraction(vote) for vote, _ in parties]
    limits = [limit for _, limit in parties]
    winners = allocate_seats_sequentially(votes, seats, limits)
    assert sainte_lague(votes, seats, limits) == [
        winners.count(party) for party in range(len(votes))
    ]


def test_capped_source_excess_is_redistributed():
    assert compute_capped_targets([5, 2, 1, 1, 0], [10, 35, 900, 900, 900], 100) == [
        10,
        35,
        27.5,
        27.5,
        0,
    ]
    assert compute_capped_targets([1, 1], [3, 4], 100) == [3, 4]


def test_shard_quotas_match_sequential_allocation(mix):
    sizes = [
        sum(size for _, source, size in SIZED_DOCS if source == name)
        for name in WEIGHTS
    ]
    targets = compute_capped_targets(
        list(WEIGHTS.values()), [3 * size for size in sizes], sum(sizes)
    )
    winners = allocate_seats_sequentially(
        targets, round(sum(sizes) / 16), [-(-3 * size // 16) for size in sizes]
    )
    expected = Counter(
        (block_idx // 25, list(WEIGHTS)[source_idx])
        for block_idx, source_idx in enumerate(winners)
    )
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas.collect()
    } == expected


def test_pieces_fill_blocks_and_sum_to_sampled_token_counts(mix):
    pieces = mix.pieces.orderBy("shard", "slot", "slot_offset").collect()
    tokens_by_doc = Counter()
    tokens_by_block = Counter()
    for piece in pieces:
        assert piece.slot_offset == tokens_by_block[piece.shard, piece.slot]
        assert piece.doc_offset + piece.tokens <= SIZED_DOCS[piece.doc_id][2]
        tokens_by_block[piece.shard, piece.slot] += piece.tokens
        tokens_by_doc[piece.doc_id] += piece.tokens
    assert sum(tokens != 16 for tokens in tokens_by_block.values()) <= 1
    assert (
        dict(mix.documents.filter("taken > 0").select("doc_id", "taken").collect())
        == tokens_by_doc
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    def collect_mix(docs, seed):
        return collect_rows(
            mix_sources(docs, WEIGHTS, block_tokens=16, seed=seed).documents
        )

    assert (
        collect_mix(make_sized_docs(spark, SIZED_DOCS[::-1]).repartition(5), 0)
        == collect_rows(mix.documents)
        != collect_mix(make_sized_docs(spark, SIZED_DOCS), 1)
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, 10),
        (1, None, 10),
        (None, "a", 1_000_000),
        (2, "a", None),
        (3, "a", -4),
        (4, "unweighted", 80),
    ]
    result = mix_sources(
        make_sized_docs(spark, rows).withColumn("taken", F.lit("mine")),
        {None: 1, "a": 1},
        block_tokens=10,
    )
    expected = [
        (1, 60.0, 30),
        (1, 60.0, 30),
        (2, 1_000_040.0, 0),
        (3, 1_000_040.0, 0),
        (4, 0.0, 0),
    ]
    assert collect_rows(result.documents, "doc_id", "target", "taken") == [
        *expected,
        (None, 1_000_040.0, 1_000_040),
    ]


def test_resampling_repeats_or_drops_whole_documents(spark):
    rows = [
        (doc_id, "rare" if doc_id < 2 else "common", generate_text(doc_id, 10))
        for doc_id in range(12)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(
            [*rows, (12, "rare", None)], "doc_id long, source string, text string"
        )
    )
    mixed = resample_documents(docs, {"rare": 1, "common": 1})
    assert mixed.columns == docs.columns
    assert sorted(Counter(collect_rows(mixed, "doc_id", "size")).values()) == [
        1
    ] * 6 + [3, 3]


def test_empty_table(spark):
    result = mix_sources(make_sized_docs(spark, []), {})
    assert (
        result.documents.isEmpty()
        and result.quotas.isEmpty()
        and result.pieces.isEmpty()
    )


def test_word_count_and_source_sort_order(spark):
    rows = [
        ("b", " a\tb\x0b\nc "),
        ("😀", "a\xa0b"),
        (None, None),
        ("B", ""),
        ("￮", "a"),
    ]
    docs = spark.createDataFrame(rows, "source string, text string")
    assert [count for (count,) in docs.select(word_count("text")).collect()] == [
        3,
        1,
        0,
        0,
        1,
    ]
    assert list_sources(docs) == ["B", "b", "￮", "😀", None]


def test_query_meets_all_source_targets(spark, data_dir):
    mixed = queries.source_mix(spark, data_dir)
    source_totals = (
        mixed.groupBy("source", "source_size", "target")
        .agg(F.sum("size"), F.sum("taken"))
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        sum(row.source_size for row in source_totals)
    )
    for _, source_size, target, total_size, sampled_size in source_totals:
        assert total_size == source_size and sampled_size == pytest.approx(
            target, rel=0.01
        )
    assert mixed.filter("taken > 3 * size").isEmpty()
