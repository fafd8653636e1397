"""Tests for block-partitioned windows, recurrences and time windows, using plain Python as the reference."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_rows, make_df
from ticklane.operators import series
from ticklane.operators.series import Series
from ticklane.operators.smoothing import (
    DecayedSumSpec,
    exponential_average,
    with_decayed_sums,
)
from ticklane.operators.time_windows import (
    with_rolling_aggregates,
    with_value_at_horizon,
)
from ticklane.settings import BLOCK_ROWS, BLOCKS_PER_SPLIT, session_settings

EVENT_SCHEMA = "key string, time bigint, name string, id bigint, value bigint"
ORDER_COLUMNS = ["time", "name", "id"]


@pytest.fixture(scope="module")
def events():
    """Return skewed events: half share the same key, timestamp and name. Some names are null or non-ASCII."""
    rng = random.Random(1)
    rows = [("hot", 500, "copy", n, rng.randrange(100)) for n in range(200)]
    for n in range(200, 400):
        name = rng.choice([None, "", "9", "10", "é"])
        rows.append(
            (
                rng.choice(["hot", "", "cold"]),
                rng.randrange(-50, 1_000),
                name,
                n,
                rng.randrange(100),
            )
        )
    rows.append(("single", 7, None, 400, 1))
    rng.shuffle(rows)
    return rows


def group_into_series(events, keyed=True):
    def sort_key(row):
        key, time, name, row_id, _ = row
        return (
            key if keyed else "",
            time,
            name is not None,
            (name or "").encode(),
            row_id,
        )

    return [
        list(rows)
        for _, rows in groupby(
            sorted(events, key=sort_key), key=lambda row: sort_key(row)[0]
        )
    ]


def make_series(df, keys, block_strategy):
    return (
        Series.of_events(df, keys, ORDER_COLUMNS)
        if block_strategy == "sampled"
        else Series(df, keys, ORDER_COLUMNS, F.col("time"))
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    ("keys", "blocks"), [(["key"], "sampled"), ([], "sampled"), (["key"], "by time")]
)
def test_measures_match_standard_window_functions(spark, events, keys, blocks):
    result_df = make_series(make_df(spark, EVENT_SCHEMA, events), keys, blocks).measure(
        place=series.series_row_number(),
        after=series.next_value("value"),
        before=series.previous_value("value"),
        total=series.running_sum("value"),
        record=series.preceding_max("value"),
    )
    expected = []
    for rows in group_into_series(events, bool(keys)):
        ids = [row[3] for row in rows]
        values = [row[4] for row in rows]
        row_numbers = range(1, len(rows) + 1)
        preceding_maxima = [None, *accumulate(values, max)]
        expected += zip(
            ids,
            row_numbers,
            [*values[1:], None],
            [None, *values],
            accumulate(values),
            preceding_maxima,
        )
    assert collect_rows(
        result_df, "id", "place", "after", "before", "total", "record"
    ) == sorted(expected)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("blocks", ["sampled", "by time"])
def test_look_back_spans_multiple_small_blocks(spark, events, blocks):
    result_df = make_series(
        make_df(spark, EVENT_SCHEMA, events), ["key"], blocks
    ).look_back(
        30, lambda window: {"total": F.sum("value").over(window.rowsBetween(-30, 0))}
    )
    expected = [
        (row[3], sum(window_row[4] for window_row in rows[max(0, n - 30) : n + 1]))
        for rows in group_into_series(events)
        for n, row in enumerate(rows)
    ]
    assert collect_rows(result_df, "id", "total") == sorted(expected)


@pytest.mark.usefixtures("tight_limits")
def test_hot_key_with_identical_timestamps_is_split_into_blocks(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "'hot' AS key", "0L AS time", "'copy' AS name", "id"
    )
    result_df = Series.of_events(skewed_df, ["key"], ORDER_COLUMNS).look_back(
        1, lambda window: {"size": F.row_number().over(window)}
    )
    assert result_df.agg(F.max("size")).first()[0] < 20_000 / 10


@pytest.mark.usefixtures("tight_limits")
def test_block_boundaries_preserve_microseconds_and_avoid_invalid_utf8(spark):
    # The invalid UTF-8 byte is synthetic test data.
    name_expr = "CAST(IF(id % 2 = 0, X'FF', X'41') AS STRING) AS name"
    df = spark.range(2_000).selectExpr(
        "timestamp_micros(1743301800000000 + id) AS time", name_expr, "id"
    )
    result_df = Series.of_events(df, [], ORDER_COLUMNS).measure(
        after=series.next_value("id")
    )
    assert collect_rows(result_df, "id", "after") == list(
        zip(range(2_000), [*range(1, 2_000), None])
    )


def test_empty_series_returns_no_rows(spark):
    assert (
        Series.of_events(make_df(spark, EVENT_SCHEMA, []), ["key"], ORDER_COLUMNS)
        .measure(place=series.series_row_number())
        .isEmpty()
    )


def test_recurrences_carry_state_across_segments(spark):
    rng = random.Random(2)
    # The outlier followed by a long constant run would expose any approximation.
    values = [*(rng.uniform(90, 110) for _ in range(1_500)), 1e9, *[100.0] * 1_500]
    df = make_df(
        spark,
        "key string, place bigint, value double",
        (("A", n, x) for n, x in enumerate(values, start=1)),
    )
    smoothed_df = with_decayed_sums(
        df,
        ["key"],
        "place",
        mean=exponential_average("value", 3, "place"),
        echo=DecayedSumSpec(F.col("value") - 100, 0.9),
    )
    _, means, decayed_sums = zip(*collect_rows(smoothed_df, "place", "mean", "echo"))
    assert means[0] == values[0]
    assert means == pytest.approx(
        list(accumulate(values, lambda mean, x: mean + (x - mean) / 2)), rel=1e-12
    )
    expected = list(
        accumulate((x - 100 for x in values), lambda total, x: total * 0.9 + x)
    )
    assert decayed_sums == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.fixture(scope="module")
def ticks():
    rng = random.Random(3)
    rows = [
        (key, time, float(rng.randrange(1, 50)))
        for key in "AB"
        for time in rng.sample(range(-150, 400), 200)
    ]
    return [*rows, ("C", 0, 1e18), ("C", 10, 1.0), ("C", 11, 1.0)]


def test_rolling_window_bounds_are_inclusive(spark, ticks):
    df = make_df(spark, "key string, time bigint, total double", ticks).selectExpr(
        "*", "total AS low", "total AS high"
    )
    result_df = with_rolling_aggregates(
        df, ["key"], "time", 10, sums=["total"], minima=["low"], maxima=["high"]
    )
    expected = []
    for key, time, _ in ticks:
        window = [
            value
            for tick_key, tick_time, value in ticks
            if tick_key == key and time - 10 <= tick_time <= time
        ]
        expected.append((key, time, sum(window), min(window), max(window)))
    assert collect_rows(result_df) == sorted(expected)


def test_value_at_horizon_can_come_from_current_row(spark, ticks):
    result_df = with_value_at_horizon(
        make_df(spark, "key string, time bigint, value double", ticks),
        ["key"],
        "time",
        "value",
        5,
        "later",
    )
    expected = [
        (
            key,
            time,
            max(
                (tick_time, value)
                for tick_key, tick_time, value in ticks
                if tick_key == key and tick_time <= time + 5
            )[1],
        )
        for key, time, _ in ticks
    ]
    assert collect_rows(result_df) == sorted(expected)


def test_block_size_stays_bounded_when_multiple_splits_are_needed(spark):
    df = spark.range(30_000).selectExpr("id", "0 AS flood")
    with session_settings(spark, {BLOCK_ROWS.key: "1", BLOCKS_PER_SPLIT.key: "9"}):
        block_sizes_df = (
            series._assign_balanced_blocks(df, F.struct("flood", "id"))
            .groupBy("_block")
            .count()
        )
        result_df = Series.of_events(df, [], ["flood", "id"]).measure(
            after=series.next_value("id")
        )
    block_ids, sizes = zip(*collect_rows(block_sizes_df))
    assert block_ids == tuple(range(len(block_ids))) and max(sizes) < 150
    assert result_df.filter("after = id + 1").count() == 29_999
