"""Edge cases of the market analyses that the sample tables do not cover."""

import numpy as np
import pytest

from tests import builders
from tests.builders import collect_rows, collect_column
from ticklane.functions.epoch import DAY_MS, HOUR_MS
from ticklane.plans.dashboard.drilldowns import trades_by_hour
from ticklane.plans.market import alerts, bars, indicators, patterns
from ticklane.sources.dataset import read_table


def make_sparse_history(spark, prices):
    """Build a history with one trade every three days, so each minute bar falls in a separate block."""
    return builders.make_history(
        spark,
        (
            {"price": price, "original_time": 3 * n * DAY_MS}
            for n, price in enumerate(prices)
        ),
    )


def test_timestamp_ties_are_ordered_by_string_trade_id_then_record_id(spark):
    trades = [("9", 4.0), ("10", 2.0), (None, 3.0), ("9", 1.0)]
    history = builders.make_history(
        spark, ({"trade_id": trade_id, "price": price} for trade_id, price in trades)
    )
    assert set(
        collect_rows(bars.ohlcv_bars(history), "open_price", "close_price", "vwap")
    ) == {(3.0, 1.0, 2.5)}


def test_constant_price_gives_neutral_indicators(spark):
    flat_df = make_sparse_history(spark, [0.1] * 21)
    bands = collect_rows(
        indicators.bollinger_bands(flat_df), "lower_band", "middle_band", "upper_band"
    )
    assert len(bands) == 2 and all(
        lower == middle == upper for lower, middle, upper in bands
    )
    assert (
        collect_column(indicators.relative_strength(flat_df), "rsi", by="bucket_ms")
        == [50.0] * 7
    )
    assert indicators.moving_average_crossovers(flat_df).isEmpty()


def test_rsi_retains_single_gain_over_long_flat_period(spark):
    rsi_values = collect_column(
        indicators.relative_strength(make_sparse_history(spark, [1.0, *[2.0] * 4_000])),
        "rsi",
        by="bucket_ms",
    )
    assert set(rsi_values) == {100.0}


def test_macd_starts_at_exactly_zero(spark):
    first, second = collect_rows(
        indicators.macd(make_sparse_history(spark, [0.3, 0.6])),
        "bucket_ms",
        "macd",
        "signal_line",
    )
    expected_macd = 0.3 * (2 / 13 - 2 / 27)
    assert first[1:] == (0.0, 0.0) and second[1:] == pytest.approx(
        (expected_macd, expected_macd / 5)
    )


def test_price_spike_requires_full_baseline_and_significant_change(spark):
    prices = [100.0, 200.0, *[100.0] * 20, 100.5, 90.0]
    assert collect_rows(
        alerts.price_spikes(make_sparse_history(spark, prices)), "price"
    ) == [(90.0,)]


@pytest.mark.parametrize(
    ("prices", "flagged"),
    [
        ([1.0] * 98 + [9.0], []),
        ([1.0] * 99 + [9.0], [9.0]),
        ([1.0] * 98 + [9.0] * 2, []),
    ],
)
def test_large_trades_are_strictly_above_percentile(spark, prices, flagged):
    assert (
        collect_column(
            alerts.large_trades(make_sparse_history(spark, prices)),
            "trade_value",
            by="record_id",
        )
        == flagged
    )


def test_clusters_are_converged_deterministic_and_near_optimal(spark, data_dir):
    history = read_table(spark, data_dir, "trade_history")
    counts = collect_rows(
        trades_by_hour(history).filter("trade_count >= 20"), "symbol", "by_hour"
    )
    profiles = np.array([np.array(by_hour) / sum(by_hour) for _, by_hour in counts])

    def compute_squared_distances(assignments):
        centroids = np.array(
            [
                profiles[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
        return ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        assignments = np.random.default_rng(seed).integers(3, size=len(profiles))
        for _ in range(100):
            assignments = compute_squared_distances(assignments).argmin(axis=1)
        return compute_squared_distances(assignments).min(axis=1).sum()

    actual = collect_rows(
        patterns.cluster_by_hours(history), "symbol", "cluster_id", "squared_distance"
    )
    symbols, clusters, squared_distances = zip(*actual)
    assert list(symbols) == [symbol for symbol, _ in counts] and list(
        dict.fromkeys(clusters)
    ) == [0, 1, 2]
    assert squared_distances == pytest.approx(
        compute_squared_distances(np.array(clusters)).min(axis=1)
    )
    assert sum(squared_distances) <= 1.3 * min(map(compute_kmeans_cost, range(10)))
    assert (
        tuple(
            collect_column(
                patterns.cluster_by_hours(history.repartition(5)),
                "cluster_id",
                by="symbol",
            )
        )
        == clusters
    )


@pytest.mark.parametrize(
    ("hours", "clusters"), [([], []), ([3, 3], [0, 0]), ([5, 3, 5], [0, 1, 0])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    history = builders.make_history(
        spark,
        (
            {"symbol": f"S{n}", "original_time": hour * HOUR_MS}
            for n, hour in enumerate(hours)
        ),
    )
    result_df = patterns.cluster_by_hours(history, min_trades=1, restarts=1)
    assert collect_column(result_df, "cluster_id", by="symbol") == clusters
