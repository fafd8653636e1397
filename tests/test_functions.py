"""Tests for column expression helpers."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, collect_rows, make_df
from ticklane.functions import epoch, numbers, trades


def evaluate(spark, sql_type, values, *expressions):
    df = make_df(spark, f"n int, x {sql_type}", enumerate(values))
    results = [row[1:] for row in collect_rows(df.select("n", *expressions))]
    return results if len(expressions) > 1 else [value for (value,) in results]


def test_parse_number_accepts_only_decimal_strings(spark):
    valid = {
        "1.5": 1.5,
        "-2": -2.0,
        "1e-3": 0.001,
        "+.5": 0.5,
        " 7 ": 7.0,
        "Infinity": INF,
        "-Infinity": -INF,
    }
    invalid = ["", "n/a", "12,5", "1d", "0x1p3", "True", "1e", None]
    actual = evaluate(spark, "string", [*valid, *invalid], numbers.parse_number("x"))
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_is_finite_and_is_positive_never_return_null(spark):
    values = [2.0, 0.0, -1.0, NAN, INF, -INF, None]
    actual = evaluate(
        spark, "double", values, numbers.is_finite("x"), numbers.is_positive("x")
    )
    assert actual == [(True, True), (True, False), (True, False), *[(False, False)] * 4]


@pytest.mark.parametrize(
    ("time", "text", "day", "hour"),
    [
        ("2025-01-02T03:04:05.999", "2025-01-02T03:04:05.000Z", date(2025, 1, 2), 3),
        # This time falls in a DST gap in the session time zone.
        ("2025-03-30T02:30:00", "2025-03-30T02:30:00.000Z", date(2025, 3, 30), 2),
        ("1969-12-31T23:59:59.999", "1969-12-31T23:59:59.000Z", date(1969, 12, 31), 23),
    ],
)
def test_timestamps_are_interpreted_as_utc(spark, time, text, day, hour):
    expressions = (
        epoch.iso_timestamp("x"),
        epoch.utc_date("x"),
        epoch.hour_of_day("x"),
    )
    assert evaluate(spark, "bigint", [epoch.parse_instant(time)], *expressions) == [
        (text, day, hour)
    ]


def test_epoch_conversions_handle_extreme_values(spark):
    epoch_micros = 1_743_465_600_000_000
    expected = {
        epoch_micros: ("+57218-03-24T00:00:00.000Z", "+57218-03-24", epoch_micros),
        -62_198_755_200_000: (
            "-0001-01-01T00:00:00.000Z",
            "-0001-01-01",
            -62_198_755_200_000,
        ),
        2**63 - 1: ("+292278994-08-17T07:12:55.000Z", None, None),
        -(2**63): ("-292275055-05-16T16:47:04.000Z", None, None),
        None: (None, None, None),
    }
    expressions = (
        epoch.iso_timestamp("x"),
        epoch.utc_date("x").cast("string"),
        F.unix_millis(epoch.event_time("x")),
    )
    assert evaluate(spark, "bigint", list(expected), *expressions) == list(
        expected.values()
    )


def test_buckets_are_half_open_and_epoch_aligned(spark):
    assert evaluate(spark, "bigint", [-1, 0, 59, 60], epoch.bucket_start("x", 60)) == [
        -60,
        0,
        0,
        60,
    ]


def test_parse_instant_accepts_utc_offset():
    assert (
        epoch.parse_instant("1970-01-01T01:00:01+01:00")
        == epoch.parse_instant("1970-01-01T00:00:01")
        == 1_000
    )


def test_buy_flag_requires_exact_match(spark):
    assert evaluate(
        spark, "string", ["Buy", "buy", "Buy ", "Sell", None], trades.buy_flag("x")
    ) == [1, 0, 0, 0, 0]


def test_price_direction_is_zero_for_unchanged_price(spark):
    assert evaluate(
        spark,
        "double",
        [11.0, 10.0, 9.0, None],
        trades.price_direction(F.lit(10.0), "x"),
    ) == [1, 0, 0, None]


def test_topics_match_exactly_or_by_suffix(spark):
    topics = [
        "publicTrade.AAA",
        "publicTrade.XAAA",
        "quote.AAA",
        "publictrade.aaa",
        "AA",
        None,
    ]
    symbols = F.lit(["AAA", None, "BBBB"])
    predicates = (
        trades.topic_names_any("x", symbols),
        trades.topic_ends_with_any("x", symbols),
        trades.topic_ends_with_one_of("x", ["AAA", "BBBB"]),
    )
    expected = [
        (True, True, True),
        *[(False, True, True)] * 2,
        *[(False, False, False)] * 3,
    ]
    assert evaluate(spark, "string", topics, *predicates) == expected
