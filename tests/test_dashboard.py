"""Tests for dashboard panels, refreshes, drill-downs and approximate aggregations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import NAN, collect_rows
from tests.comparison import run_sql
from ticklane.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from ticklane.operators.barrier import with_column_no_pushdown
from ticklane.operators.buckets import (
    choose_bucket_width,
    explode_steps,
    numeric_bucket,
)
from ticklane.plans.dashboard import drilldowns, estimates, panels, queries
from ticklane.plans.dashboard.panels import ViewOptions, build_chart
from ticklane.plans.dashboard.refresh import read_dashboard, refresh_dashboard
from ticklane.plans.shared_sql import HAS_SYMBOL_AND_TIME, TRADE_DATE
from ticklane.sources.history import history_table, with_trade_date
from ticklane.sources.scratch import materialize


@pytest.fixture(scope="module")
def prices(spark):
    prices_by_minute = {
        0: {"A": [100, 102], "B": [50], "D": [1, 2, 3], "E": [10, NAN], None: [999]},
        2: {"A": [104], "Other": [20]},
    }
    trades = (
        {
            "symbol": symbol,
            "price": float(price),
            "original_time": minute * MINUTE_MS,
            "prediction": 1,
        }
        for minute, prices_by_symbol in prices_by_minute.items()
        for symbol, symbol_prices in prices_by_symbol.items()
        for price in symbol_prices
    )
    return builders.make_history(spark, trades)


def collect_series(df, *columns):
    series = {}
    for symbol, is_other, _, value in collect_rows(
        df, "symbol", "is_other", "bucket_ms", *columns
    ):
        series.setdefault((symbol, is_other), []).append(value)
    return series


def test_other_group_uses_median_of_its_rows_and_gaps_stay_null(prices):
    assert collect_series(
        build_chart(prices, panels.PRICE_BY_SYMBOL, ViewOptions(width_ms=MINUTE_MS)),
        "median_price",
    ) == {
        ("A", False): [101.0, None, 104.0],
        ("B", False): [50.0, None, None],
        ("Other", False): [None, None, 20.0],
        ("Other", True): [2.5, None, None],
    }


def test_approx_median_is_an_observed_price(prices):
    series = collect_series(
        build_chart(
            prices, panels.PRICE_BY_SYMBOL, ViewOptions(width_ms=HOUR_MS, exact=False)
        ),
        "median_price",
    )
    assert series["Other", True] == [2.0]


def test_time_range_sets_axis_and_omits_empty_other_group(prices):
    view = ViewOptions(start_ms=MINUTE_MS + 1, end_ms=4 * MINUTE_MS, width_ms=MINUTE_MS)
    expected = {("A", False): [None, 1, None], ("Other", False): [None, 1, None]}
    assert (
        collect_series(
            build_chart(prices, panels.ACTIVITY_HEATMAP, view), "trade_count"
        )
        == expected
    )


def test_ties_break_by_ascending_key_and_shares_sum_to_100(spark):
    sides = ["Sell", "Sell", "buy", "Buy ", "Buy", "", "Ｂuy", "SELL", None]
    shares = build_chart(
        builders.make_history(spark, ({"side": side} for side in sides)),
        panels.SIDE_SHARE,
    )
    assert collect_rows(shares, "term_rank", "side", "pct") == [
        (1, "Sell", 25.0),
        (2, "", 12.5),
        (3, "Buy", 12.5),
        (4, "Buy ", 12.5),
        (5, "SELL", 12.5),
        (6, "Other", 25.0),
    ]


def test_chart_includes_prediction_class_without_rows(prices):
    assert collect_rows(build_chart(prices, panels.QUANTITY_BY_PREDICTION)) == [
        (0, None),
        (1, 1.0),
    ]


@pytest.mark.parametrize("panel", panels.PANELS, ids=lambda panel: panel.name)
def test_null_timestamps_produce_empty_charts(spark, panel):
    history = builders.make_history(spark, [{"original_time": None, "prediction": 1}])
    assert collect_rows(build_chart(history, panel)) == (
        [(0, None), (1, None)] if panel is panels.QUANTITY_BY_PREDICTION else []
    )


@pytest.mark.parametrize(
    ("span_ms", "width_ms"),
    [
        (0, SECOND_MS),
        (50_000, SECOND_MS),
        (50_001, 5 * SECOND_MS),
        (6 * DAY_MS, 3 * HOUR_MS),
        (10**14, 365 * DAY_MS),
    ],
)
def test_automatic_width_targets_at_most_fifty_buckets(span_ms, width_ms):
    assert choose_bucket_width(span_ms) == width_ms


def test_explode_steps_fills_long_range_without_gaps(spark):
    bounds = spark.range(1)
    steps = explode_steps(bounds, "step", bounds.id - 30, bounds.id + 30_000, 3)
    assert [step for _, step in collect_rows(steps)] == list(range(-30, 30_001, 3))


def test_numeric_bucket_rounds_down(spark):
    values = builders.make_df(spark, "x double", [(-0.5,), (0.0,), (2.4,), (2.5,)])
    assert collect_rows(values.select(numeric_bucket("x", 2.5))) == [
        (-2.5,),
        (0.0,),
        (0.0,),
        (2.5,),
    ]


def test_refresh_reads_one_snapshot_and_overwrites_previous_output(
    spark, tmp_path, prices
):
    table = history_table(spark, f"{tmp_path}/history")
    output = f"{tmp_path}/dashboard"
    table.append(with_trade_date(prices))
    snapshot = table.read()
    table.append(with_trade_date(prices))

    def get_panel_totals():
        return dict(
            read_dashboard(spark, output).groupBy("panel").sum("metric").collect()
        )

    refresh_dashboard(snapshot, output)
    assert (
        get_panel_totals().keys() == set(range(1, 8))
        and get_panel_totals()[4] == get_panel_totals()[7] == 10
    )
    refresh_dashboard(table.read(), output, ViewOptions(start_ms=MINUTE_MS))
    assert get_panel_totals()[4] == get_panel_totals()[7] == 4


def test_histogram_has_one_bin_for_symbol_with_single_price(prices):
    histogram = drilldowns.price_histogram(
        prices.filter("symbol IN ('B', 'D')"), bins=4
    )
    assert collect_rows(histogram, "symbol", "bin_start", "trade_count") == [
        ("B", 50.0, 1),
        ("D", 1.0, 1),
        ("D", 1.5, 0),
        ("D", 2.0, 1),
        ("D", 2.5, 1),
    ]


def is_within_rank_error(estimate, values, quantile, error):
    sorted_values = sorted(values)
    min_rank = math.ceil((quantile - error) * len(values))
    max_rank = math.floor((quantile + error) * len(values)) + 1
    return (
        sorted_values[min_rank - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(values)) - 1]
    )


@pytest.fixture(scope="module")
def price_lists():
    """Return prices by symbol in worst-case (sorted) order, with sizes from one trade to beyond sketch capacity."""
    rng = random.Random(7)
    return {
        f"S{size}": sorted(rng.lognormvariate(0, 5) for _ in range(size))
        for size in (1, 2, 10, 100, 101, 60_000)
    }


def test_approx_medians_are_within_error_bound(spark, price_lists):
    trades = (
        {"symbol": symbol, "price": price}
        for symbol, symbol_prices in price_lists.items()
        for price in symbol_prices
    )
    medians = estimates.median_price(builders.make_history(spark, trades)).collect()
    assert {row.symbol: row.trade_count for row in medians} == {
        symbol: len(symbol_prices) for symbol, symbol_prices in price_lists.items()
    }
    assert all(
        is_within_rank_error(row.median_price, price_lists[row.symbol], 0.5, 0.01)
        for row in medians
    )


def test_daily_and_overall_approx_percentiles_are_within_error_bound(
    spark, price_lists
):
    trades = (
        {"symbol": symbol, "price": price, "original_time": i % 2 * DAY_MS}
        for symbol, symbol_prices in price_lists.items()
        for i, price in enumerate(symbol_prices)
    )
    periods = {
        "1970-01-01": slice(0, None, 2),
        "1970-01-02": slice(1, None, 2),
        "all": slice(None),
    }
    rows = estimates.trade_value_percentiles(
        builders.make_history(spark, trades)
    ).collect()
    assert len(rows) == 3 * len(price_lists) - 1
    for row in rows:
        values = price_lists[row.symbol][periods[row.trade_day]]
        assert (row.trade_count, row.max_value) == (len(values), max(values))
        assert all(
            is_within_rank_error(
                row[f"p{percentile}_value"], values, percentile / 100, 0.005
            )
            for percentile in (50, 90, 99)
        )


def test_approx_distinct_trades_is_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT coalesce(day::VARCHAR, 'all') AS trade_day, count(*) AS n, count(DISTINCT (symbol, trade_id)) AS trades
        FROM (SELECT *, {TRADE_DATE} AS day FROM trade_history WHERE {HAS_SYMBOL_AND_TIME} AND trade_id IS NOT NULL)
        GROUP BY ROLLUP (day) ORDER BY 1"""
    exact_counts = run_sql(sql, data_dir).to_pylist()
    expected = [
        (row["trade_day"], row["n"], pytest.approx(row["trades"], rel=0.05))
        for row in exact_counts
    ]
    assert collect_rows(queries.approx_distinct_trades(spark, data_dir)) == expected


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_history_is_scanned_twice_per_median_panel_and_three_times_per_refresh(
    spark, request, prices, tmp_path, limits
):
    if limits:
        request.getfixturevalue(limits)
    scan_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint", useArrow=False)
    def count_scans(record_id, time):
        scan_count.add(int(record_id == 1))
        return time

    materialized_df = materialize(prices)
    history = with_column_no_pushdown(
        materialized_df, "original_time", count_scans("record_id", "original_time")
    )
    build_chart(history, panels.PRICE_BY_SYMBOL).collect()
    assert scan_count.value == 2
    refresh_dashboard(history, str(tmp_path), ViewOptions())
    assert scan_count.value == 2 + 3
