"""Tests for exact quantiles and the splits built on them, using plain Python sorting as the reference."""

import math
import random
import statistics
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_rows, make_df
from ticklane.operators.quantiles import (
    FREQUENCY_COLUMN,
    exact_median,
    nearest_rank,
    values_at_ranks,
)
from ticklane.operators.sampling import stratified_folds, stratified_split
from ticklane.settings import QUANTILE_ROWS, session_settings

VALUE_SCHEMA = "key string, value double"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(4)
    return {
        "one": [3.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "constant": [7.0] * 50,
        "two values": [1.0] * 25 + [2.0] * 25,
        "wide": [
            rng.choice([-1, 0, 1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(201)
        ],
        "adjacent doubles": [1.0 + n * 2**-52 for n in range(100)]
        + [1.0001, 1.0000001],
    }


@pytest.mark.parametrize("counted", [False, True])
@pytest.mark.parametrize("limit", ["1000", "4"])
def test_exact_median_averages_two_middle_values(spark, groups, limit, counted):
    df = make_df(
        spark,
        VALUE_SCHEMA,
        ((key, value) for key, values in groups.items() for value in values),
    )
    if counted:
        df = df.groupBy("key", "value").agg(F.count("*").alias(FREQUENCY_COLUMN))
    with session_settings(spark, {QUANTILE_ROWS.key: limit}):
        actual = collect_rows(exact_median(df, ["key"], "value", "median"))
    assert actual == sorted(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30, max_size=80)
)
def test_nearest_rank_percentiles_are_exact(spark, values):
    percents = (1, 37, 99, 100)
    ranks = {f"p{percent}": nearest_rank(percent, 100) for percent in percents}
    with session_settings(spark, {QUANTILE_ROWS.key: "3"}):
        result_df = values_at_ranks(
            make_df(spark, VALUE_SCHEMA, (("A", x) for x in values)),
            ["key"],
            "value",
            ranks,
        )
        expected = (
            sorted(values)[math.ceil(percent * len(values) / 100) - 1]
            for percent in percents
        )
        assert collect_rows(result_df) == [("A", len(values), *expected)]


def test_empty_input_returns_no_groups(spark):
    assert exact_median(
        make_df(spark, VALUE_SCHEMA, []), ["key"], "value", "median"
    ).isEmpty()


def make_labelled_examples(spark, num_partitions=3):
    """Build a DataFrame with three classes of 2, 1,003 and 2,000 examples."""
    target = F.when(F.col("id") < 2, 2).when(F.col("id") < 1_005, 1).otherwise(0)
    return spark.range(0, 3_005, numPartitions=num_partitions).withColumn(
        "target", target
    )


def test_stratified_split_has_exact_sizes_and_depends_only_on_seed(spark):
    split = collect_rows(stratified_split(make_labelled_examples(spark), "id"))
    assert [row[0] for row in split] == list(range(3_005))
    assert Counter(target for _, target, name, _ in split if name == "test") == {
        0: 400,
        1: 201,
    }
    assert {(target, size) for _, target, _, size in split} == {
        (0, 400),
        (1, 201),
        (2, 0),
    }
    assert all(
        120 <= sum(row[2] == "test" for row in split[start : start + 1_000]) <= 280
        for start in range(2_006)
    )

    with session_settings(spark, {QUANTILE_ROWS.key: "10"}):
        assert (
            collect_rows(
                stratified_split(
                    make_labelled_examples(spark, 7).orderBy(F.desc("id")), "id"
                )
            )
            == split
        )
    assert (
        collect_rows(stratified_split(make_labelled_examples(spark), "id", seed=43))
        != split
    )


def test_fold_sizes_per_class_differ_by_at_most_one(spark):
    sizes = Counter(
        collect_rows(
            stratified_folds(make_labelled_examples(spark), "id", 3), "target", "fold"
        )
    )
    for target, total in {0: 2_000, 1: 1_003, 2: 2}.items():
        counts = [sizes[target, fold] for fold in range(3)]
        assert sum(counts) == total and max(counts) - min(counts) <= 1
