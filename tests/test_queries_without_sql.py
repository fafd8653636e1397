"""End-to-end tests for queries with no SQL equivalent, on a small dataset with a known signal and edge cases.

In every table the price rises only after a buy, and after every buy, so a working model gives known
predictions. All rows are synthetic, including the malformed ones.
"""

import json
import random
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest

from tests import builders
from tests.builders import (
    NAN,
    utc_datetime,
    make_message,
    collect_rows,
    make_df,
    collect_column,
)
from ticklane import schemas
from ticklane.functions.epoch import DAY_MS, HOUR_MS
from ticklane.plans.dashboard import queries as dashboard
from ticklane.plans.learning import queries as learning
from ticklane.plans.learning.examples import HEADER
from ticklane.sources.dataset import table_path
from ticklane.streaming import queries as streaming

BUY_FLAGS = random.Random(9).choices([0, 1], k=120)
PRICES = list(
    accumulate(BUY_FLAGS, lambda price, is_buy: price + is_buy, initial=100.0)
)
SIDES = ["Buy" if is_buy else "Sell" for is_buy in BUY_FLAGS]
TEST_SIZES = {
    target: round(0.2 * count) for target, count in Counter(BUY_FLAGS).items()
}
PAYLOADS = [
    make_message(p="130", T=1_999),
    make_message(p=130, S="buy", extra=[1]),
    make_message(p="NaN"),
    '{"i":"cut',
    None,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    trades = [
        {"original_time": n * DAY_MS // 60, "price": price, "side": side}
        for n, (price, side) in enumerate(zip(PRICES, [*SIDES, None]))
    ]
    lines = [f"{price},1,{is_buy},{is_buy}" for price, is_buy in zip(PRICES, BUY_FLAGS)]
    frame = f'{{"topic":"publicTrade.A","data":[{",".join(PAYLOADS[:3])},null]}}'
    listing = {
        "retCode": 0,
        "result": {"list": [{"symbol": "A", "quoteCoin": "USDT", "status": "Trading"}]},
    }
    bodies = [
        '{"price":130,"quantity":1,"is_buy":1}',
        '{"price":"130","quantity":1,"is_buy":0}',
        "{}",
    ]
    tables = {
        "trade_history": builders.make_history(
            spark, [*trades, {"price": NAN}, {"symbol": None, "quantity": None}]
        ),
        "training_lines": builders.make_csv_lines(
            spark, [*lines, HEADER, "1,1,1,2", None]
        ),
        "trade_log": builders.log(spark, PAYLOADS),
        "feed_frames": builders.frames(
            spark, [frame, frame.replace(".A", ".B"), frame[:-1], None]
        ),
        "feed_connections": builders.make_connections(spark, ["A"]),
        "catalog_responses": make_df(
            spark,
            schemas.CATALOG_RESPONSES,
            [(1, utc_datetime(0), json.dumps(listing))],
        ),
        "score_requests": make_df(
            spark,
            schemas.SCORE_REQUESTS,
            ((n, utc_datetime(0), body) for n, body in enumerate(bodies)),
        ),
    }
    path = str(tmp_path_factory.mktemp("planted"))
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(path, name))
    return path


def test_written_split_contains_all_examples(spark, folder):
    split_df = learning.stratified_split(spark, folder)
    assert collect_column(split_df, "target", by="line_id") == BUY_FLAGS
    assert (
        Counter(
            collect_column(
                split_df.filter("split_name = 'test'"), "target", by="line_id"
            )
        )
        == TEST_SIZES
    )


@pytest.mark.parametrize(
    "query", [learning.train_direction_model, learning.train_from_history]
)
def test_saved_model_predicts_train_and_test_examples(spark, folder, query):
    _, targets, splits, predictions = zip(*collect_rows(query(spark, folder)))
    assert list(targets) == list(predictions) == BUY_FLAGS
    assert (
        Counter(target for target, split in zip(targets, splits) if split == "test")
        == TEST_SIZES
    )


def test_reloaded_model_predictions_match_fitted_model(spark, folder):
    assert [
        row[1:] for row in collect_rows(learning.reloaded_predictions(spark, folder))
    ] == list(zip(BUY_FLAGS, BUY_FLAGS))


def test_saved_forest_has_100_binary_trees(spark, folder):
    trees = collect_rows(learning.saved_trees(spark, folder))
    assert len(trees) == 100 and all(
        nodes == 2 * leaves - 1 > 1 for _, nodes, leaves in trees
    )


def test_forest_fits_training_data(spark, folder):
    assert collect_rows(
        learning.training_fit(spark, folder), "target", "correct_count"
    ) == sorted(Counter(BUY_FLAGS).items())


def test_predictive_feature_has_highest_importance(spark, folder):
    top = (
        learning.forest_feature_importance(spark, folder)
        .filter("importance_rank = 1")
        .first()
    )
    assert (top.feature, top.holdout_accuracy) == (
        "is_buy",
        1.0,
    ) and top.accuracy_drop > 0.2


def test_cross_validation_predicts_every_example_at_every_depth(spark, folder):
    expected = [(depth, 120, 120, 1.0, depth == 4) for depth in (4, 6, 8)]
    assert collect_rows(learning.tune_direction_forest(spark, folder)) == expected


def test_walk_forward_predicts_second_day_from_first(spark, folder):
    expected = [
        (n + 1, date(1970, 1, 2), 59, BUY_FLAGS[n], BUY_FLAGS[n])
        for n in range(60, 120)
    ]
    assert collect_rows(learning.walk_forward_retraining(spark, folder)) == expected


def test_valid_requests_are_scored(spark, folder):
    assert collect_column(
        learning.score_request_batch(spark, folder), "prediction", by="request_id"
    ) == [1, 0, None]


@pytest.mark.parametrize(
    "query", [learning.rescore_trade_history, learning.predicted_directions]
)
def test_every_stored_trade_is_scored(spark, folder, query):
    scored = [
        row[1:]
        for row in collect_rows(
            query(spark, folder), "record_id", "prediction", "prediction_ok"
        )
    ]
    assert scored == [
        *((is_buy, True) for is_buy in BUY_FLAGS),
        (0, True),
        (0, False),
        (0, False),
    ]


def test_every_logged_message_is_scored(spark, folder):
    enriched_df = streaming.enrich_trade_stream(spark, folder)
    assert collect_rows(
        enriched_df, "message_id", "timestamp", "prediction", "prediction_ok"
    ) == [
        (1, "1970-01-01T00:00:01.000Z", 1, True),
        (2, "1970-01-01T00:00:00.000Z", 0, True),
        (3, "1970-01-01T00:00:00.000Z", 0, False),
        (4, None, 0, False),
        (5, None, 0, False),
    ]


def test_enrichment_totals_reconcile_with_log(spark, folder):
    day = date(1970, 1, 1)
    expected = [
        (None, False, 0, 2),
        (day, False, 0, 1),
        (day, True, 0, 1),
        (day, True, 1, 1),
    ]
    assert collect_rows(streaming.enrichment_totals(spark, folder)) == expected


def test_feed_is_ingested_into_log_and_history(spark, folder):
    published = collect_column(
        streaming.ingest_feed_stream(spark, folder), "message", by="pos"
    )
    assert list(map(json.loads, published)) == [*map(json.loads, PAYLOADS[:3]), None]
    assert collect_column(
        streaming.feed_to_history_stream(spark, folder), "prediction", by="pos"
    ) == [1, 0, 0, 0]


def test_tap_outputs_every_message(spark, folder):
    keys = collect_column(
        streaming.tap_trade_stream(spark, folder), "key_list", by="message_id"
    )
    assert keys == ["S,T,i,p,s,v", "S,T,extra,i,p,s,v", "S,T,i,p,s,v", None, None]


def test_untrained_online_model_predicts_equal_probabilities(spark, folder):
    scores = collect_rows(
        streaming.stream_online_learning(spark, folder),
        "message_id",
        "probability",
        "target",
    )
    # Labels are assigned in event-time order, and the second message has the earlier trade time.
    assert scores == [(1, 0.5, None), (2, 0.5, 0)]


def test_approximate_quantiles_are_exact_for_small_groups(spark, folder):
    assert collect_rows(streaming.stream_median_price(spark, folder)) == [
        ("Buy", 0, 1, 130.0),
        ("buy", 0, 1, 130.0),
    ]
    first_hour_df = dashboard.approx_median_price(spark, folder).filter(
        f"bucket_ms < {HOUR_MS}"
    )
    assert collect_rows(first_hour_df) == [("A", 0, 3, PRICES[1])]
    overall_df = dashboard.approx_trade_value_percentiles(spark, folder).filter(
        "trade_day = 'all'"
    )
    assert collect_rows(overall_df) == [
        ("A", "all", 121, PRICES[60], PRICES[108], PRICES[119], PRICES[120])
    ]
