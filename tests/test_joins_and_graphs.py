"""Tests for lookup and skew joins, pairwise correlation and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import get_physical_plan, collect_rows, make_df
from ticklane.operators.components import connected_components
from ticklane.operators.correlation import pairwise_correlation
from ticklane.operators.joins import (
    two_sided_salted_join,
    join_splitting_hot_keys,
    lookup_join,
    materialize_lookup,
)
from ticklane.settings import BLOCK_ROWS, BROADCAST_BYTES, session_settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_broadcasts_only_within_size_threshold(spark, how):
    df = spark.range(200).selectExpr(
        "id", "CASE WHEN id < 150 THEN 0 WHEN id < 199 THEN id % 5 END AS key"
    )
    lookup_df = make_df(
        spark,
        "key bigint, name string",
        [(0, "hot"), (1, "one"), (1, "again"), (None, "null")],
    )
    expected = collect_rows(df.join(lookup_df, "key", how))

    broadcast_join_df = lookup_join(df, lookup_df, ["key"], how)
    assert (
        "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
        and collect_rows(broadcast_join_df) == expected
    )
    with session_settings(spark, {BROADCAST_BYTES.key: "10"}):
        shuffle_join_df = lookup_join(df, lookup_df, ["key"], how)
    assert (
        "Broadcast" not in get_physical_plan(shuffle_join_df)
        and collect_rows(shuffle_join_df) == expected
    )


def test_hot_join_key_is_split_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "greatest(id, 20000) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf | {BLOCK_ROWS.key: "100"}):
        joined_df = join_splitting_hot_keys(skewed_df, lookup_df, ["key"], "id")
        assert collect_rows(joined_df) == collect_rows(skewed_df.join(lookup_df, "key"))
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 30_000 / 4
        )


@pytest.mark.parametrize(("band_size", "chunk_steps"), [(256, 4_096), (3, 7)])
def test_pairwise_correlation_uses_overlapping_steps(spark, band_size, chunk_steps):
    rng = random.Random(5)
    series = {
        f"S{n}": {step: rng.gauss(1e3, 1) for step in range(-10 + 4 * n, 20 + 3 * n)}
        for n in range(9)
    }
    series["flat"] = dict.fromkeys(range(-10, 40), 0.1)
    series["flat at first"] = {
        step: 0.7 if step < 25 else float(step) for step in range(-10, 40)
    }
    points = [
        (name, step, value)
        for name, values in series.items()
        for step, value in values.items()
    ]

    correlations_df = pairwise_correlation(
        make_df(spark, "name string, step bigint, value double", points),
        5,
        band_size,
        chunk_steps,
    )

    expected = []
    for a, b in combinations(sorted(series), 2):
        shared_steps = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[name][step] for step in shared_steps] for name in (a, b))
        if len(shared_steps) >= 5:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(shared_steps),
                    (
                        pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-10)
                        if has_variance
                        else None
                    ),
                )
            )
    assert collect_rows(correlations_df) == expected


def test_connected_components_handles_long_chains(spark):
    chain = list(range(10, 40))
    random.Random(6).shuffle(chain)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (3, 2), (1, 3), (7, 7), (50, 51)]
    components_df = connected_components(
        make_df(spark, "a int, b int", edges), "a", "b"
    )
    assert collect_rows(components_df) == sorted(
        [(1, 1), (2, 1), (3, 1), *((node, 10) for node in chain), (50, 50), (51, 50)]
    )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(300, 1), (1, 300), (60, 60)])
def test_salted_join_splits_hot_key_on_either_side(spark, left_rows, right_rows):
    def make_skewed_df(id_col, num_hot_rows):
        return spark.range(-1, num_hot_rows).selectExpr(
            "id >= 0 AS is_hot", f"id AS {id_col}", "id AS row_no"
        )

    with session_settings(
        spark, {BLOCK_ROWS.key: "10", "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = two_sided_salted_join(
            make_skewed_df("a", left_rows),
            make_skewed_df("b", right_rows),
            ["is_hot"],
            "row_no",
        )
        actual = collect_rows(joined_df.select("a", "b", F.spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (-1, -1),
        *((a, b) for a in range(left_rows) for b in range(right_rows)),
    ]
    assert len({partition_id for _, _, partition_id in actual}) > 4


def test_materialize_lookup_does_not_inline_wide_rows(spark):
    narrow_df, wide_df = (
        spark.range(3).selectExpr(f"repeat('x', {width}) AS text")
        for width in (10, 10_000)
    )
    assert (
        not materialize_lookup(narrow_df).inputFiles()
        and materialize_lookup(wide_df).inputFiles()
    )
    assert collect_rows(materialize_lookup(wide_df)) == collect_rows(wide_df)
