"""Tests that trades with microsecond or sentinel timestamps are processed like any other trade."""

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import make_message, collect_rows
from ticklane.functions.epoch import DAY_MS, EARLIEST_MS, LATEST_MS
from ticklane.plans.dashboard import estimates, panels
from ticklane.plans.history.compaction import compact_history, describe_days
from ticklane.plans.history.quality import trading_gaps
from ticklane.plans.learning import backtest, labels
from ticklane.plans.market import alerts, bars, daily, flow
from ticklane.plans.messages.lag import build_lag_report
from ticklane.sources.history import history_table, filter_time_range, with_trade_date
from ticklane.sources.scratch import materialize

EPOCH_MICROS = 1_743_465_600_000_000
EXTREME_TIMES = [EARLIEST_MS, 0, EPOCH_MICROS, EPOCH_MICROS + DAY_MS, 2**62, LATEST_MS]


@pytest.fixture(scope="module")
def history(spark):
    return builders.make_history(
        spark, ({"original_time": time, "prediction": 1} for time in EXTREME_TIMES)
    )


@pytest.mark.parametrize(
    ("analysis", "count", "expected"),
    [
        (
            lambda history: panels.compute_panel_cells(history, panels.SIDE_SHARE),
            "sum(trade_count)",
            6,
        ),
        (labels.label_trades, "count(*)", 5),
        (estimates.active_symbols, "count_if(day_count = 1)", 6),
        (estimates.distinct_trades, "count(DISTINCT trade_day)", 7),
        (daily.volatility, "count_if(bar_count = 1)", 6),
        (backtest.prediction_accuracy, "count(accuracy)", 5),
        (backtest.forward_returns, "sum(trade_count * mean_price_ratio)", 6),
        (trading_gaps, "count_if(is_market)", 5),
        (bars.ohlcv_bars, "sum(trade_count)", 18),
        (flow.rolling_trade_stats, "count(*)", 6),
        (flow.order_flow_balance, "count(*)", 6),
        (alerts.volume_surges, "sum(surge_ratio)", 24),
    ],
)
def test_analyses_include_trades_with_extreme_timestamps(
    history, analysis, count, expected
):
    assert materialize(analysis(history)).selectExpr(count).first()[0] == expected


def test_extreme_timestamps_are_partitioned_compacted_and_filtered_by_date(
    spark, history, tmp_path
):
    table = history_table(spark, str(tmp_path))
    for _ in range(2):
        table.append(with_trade_date(history))
    assert "+57218-03-24" in compact_history(spark, table.path)
    compacted_df = table.read()
    assert compacted_df.filter(F.col("trade_date").isNotNull()).count() == 6
    assert collect_rows(describe_days(compacted_df), "row_count") == [(2,)] * 6
    assert [
        filter_time_range(compacted_df, start).count()
        for start in (None, EPOCH_MICROS + 1)
    ] == [12, 6]


def test_lag_report_includes_extreme_lags(spark):
    report = build_lag_report(
        builders.log(spark, [make_message(T=time) for time in EXTREME_TIMES])
    )
    assert collect_rows(report, "message_count", "max_lag_ms") == [(6, LATEST_MS)]
