"""Tests for the physical plan properties that jobs need in order to scale to 1000x the input."""

import re

import pytest

from tests.builders import get_physical_plan
from ticklane.plans.dashboard import queries as dashboard
from ticklane.plans.feed import queries as feed
from ticklane.plans.history.records import to_records
from ticklane.plans.learning import queries as learning
from ticklane.plans.learning.forest import Forest, with_prediction
from ticklane.plans.market import queries as market
from ticklane.sources.dataset import read_table


def test_enrichment_avoids_shuffles_and_python_udfs(spark, tiny_dir):
    model = Forest(trees=1, depth=1).fit(learning.training_examples(spark, tiny_dir))
    plan = get_physical_plan(
        with_prediction(to_records(read_table(spark, tiny_dir, "trade_log")), model)
    )
    assert not re.search("Exchange|Python|Pandas", plan)


def test_topic_filter_does_not_shuffle_frames(spark, tiny_dir):
    plan = get_physical_plan(feed.subscribed_frames(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(dashboard.approx_trade_value_percentiles(spark, tiny_dir))
    assert "GreaterThan(price,0.0)" in plan
    assert (
        "ReadSchema: struct<original_time:bigint,price:double,quantity:double,symbol:string>"
        in plan
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "query",
    [
        learning.next_prices,
        learning.label_direction_by_symbol,
        learning.forward_return_by_prediction,
        market.rolling_trade_stats,
        market.bollinger_bands,
    ],
    ids=lambda query: query.__name__,
)
def test_windows_are_partitioned_by_block(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("Cartesian|NestedLoop", plan)
