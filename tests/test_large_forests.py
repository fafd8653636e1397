"""Tests for histogram-based random forests, used above the size limit for row-level MLlib training.

All data is synthetic. In the large tables the price rises if and only if the trade is a buy,
so a correct model's predictions are known.
"""

import json

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from tests import builders
from tests.builders import (
    utc_datetime,
    make_message,
    collect_rows,
    make_df,
    collect_column,
)
from ticklane import schemas
from ticklane.functions.epoch import DAY_MS
from ticklane.operators.concurrency import map_concurrently
from ticklane.plans.learning import queries as learning
from ticklane.plans.learning.forest import (
    Forest,
    ModelStore,
    build_feature_assembler,
    with_prediction,
)
from ticklane.plans.learning.trees import grow_tree
from ticklane.sources.dataset import table_path
from ticklane.streaming import queries as streaming

NUM_EXAMPLES = 390_000
FIRST_DAY_TRADES = 300_000


@pytest.fixture(scope="module")
def large_tables(spark, tmp_path_factory):
    ids_df = spark.range(NUM_EXAMPLES + 1, numPartitions=2)
    trade_exprs = {
        "record_id": "id",
        "original_time": f"id + if(id < {FIRST_DAY_TRADES}, 0, {DAY_MS})",
        "price": "double(100 + id % 2)",
        "side": "if(id % 2 = 0, 'Buy', 'Sell')",
    }
    history_df = ids_df.crossJoin(F.broadcast(builders.make_history(spark, [{}])))
    csv_line_expr = "if(id % 2 = 0, '100,1,1,1', '100,1,0,0') AS csv_line"
    payloads = [make_message(S="Buy"), make_message(S="Sell")]
    catalog_response = {
        "retCode": 0,
        "result": {"list": [{"symbol": "A", "quoteCoin": "USDT", "status": "Trading"}]},
    }
    requests = [
        (n, utc_datetime(0), json.dumps({"price": 100, "quantity": 1, "is_buy": n}))
        for n in (0, 1)
    ]
    tables = {
        "trade_history": history_df.withColumns(
            {name: F.expr(expr) for name, expr in trade_exprs.items()}
        ),
        "training_lines": ids_df.filter("id > 0").selectExpr(
            "id AS line_id", "'made_up.csv' AS file_name", csv_line_expr
        ),
        "trade_log": builders.log(spark, payloads),
        "feed_frames": builders.frames(
            spark, [f'{{"topic":"publicTrade.A","data":[{",".join(payloads)}]}}']
        ),
        "feed_connections": builders.make_connections(spark, ["A"]),
        "catalog_responses": make_df(
            spark,
            schemas.CATALOG_RESPONSES,
            [(1, utc_datetime(0), json.dumps(catalog_response))],
        ),
        "score_requests": make_df(spark, schemas.SCORE_REQUESTS, requests),
    }
    path = str(tmp_path_factory.mktemp("large"))
    for name, df in tables.items():
        df.coalesce(2).write.parquet(table_path(path, name))
    return path


@pytest.fixture
def folder(large_tables, monkeypatch):
    """Return the large tables' directory, failing the test on a row-level MLlib fit (which bags every row per tree)."""
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("Fitted row by row")
    )
    return large_tables


def test_histogram_tree_matches_mllib_decision_tree(spark, tmp_path):
    counts = np.random.default_rng(3).integers(1, 40, (6, 5, 2, 2))
    histogram_rows = [
        (*map(float, bin_index), int(count))
        for bin_index, count in np.ndenumerate(counts)
    ]
    histogram_df = make_df(
        spark,
        "price double, quantity double, is_buy double, target double, n int",
        histogram_rows,
    )
    examples_df = build_feature_assembler().transform(
        histogram_df.selectExpr("*", "explode(sequence(1, n))")
    )
    DecisionTreeClassifier(labelCol="target", maxDepth=4).fit(examples_df).save(
        f"{tmp_path}/m"
    )
    expected = collect_column(
        spark.read.parquet(f"{tmp_path}/m/data").selectExpr("id", "struct(*) AS node"),
        "node",
        "id",
    )

    thresholds = [
        [i + 0.5 for i in range(num_bins - 1)] for num_bins in counts.shape[:-1]
    ]
    nodes = grow_tree(counts.astype(float), thresholds, 4, lambda: [0, 1, 2])
    approx_nodes = [
        node | {name: pytest.approx(node[name]) for name in ("gain", "impurity")}
        for node in nodes
    ]
    assert (
        len(nodes) > 15
        and [node.asDict(recursive=True) for node in expected] == approx_nodes
    )


def test_histogram_forest_bootstraps_individual_examples(spark, folder, tmp_path):
    Forest(trees=60, depth=1).fit(
        learning.training_examples(spark, folder)
    ).forest.save(f"{tmp_path}/m")
    roots_df = spark.read.parquet(f"{tmp_path}/m/data").filter("nodeData.id = 0")
    sample_sizes = collect_column(roots_df, "nodeData.rawCount", by="treeID")
    assert np.mean(sample_sizes) == pytest.approx(NUM_EXAMPLES, rel=0.001)
    assert np.std(sample_sizes) == pytest.approx(NUM_EXAMPLES**0.5, rel=0.3)


def test_histogram_forest_is_deterministic_and_agrees_with_row_level_fit(
    spark, data_dir, tmp_path
):
    examples_df = learning.training_examples(spark, data_dir)
    store = ModelStore(spark, str(tmp_path))
    store.publish(Forest(trees=30, count_above=0).fit(examples_df.repartition(5)))
    histogram_model = Forest(trees=30, count_above=0).fit(examples_df)
    actual = collect_column(
        with_prediction(examples_df, histogram_model), "prediction", by="line_id"
    )
    assert (
        collect_column(
            store.load().pipeline.transform(examples_df), "prediction", by="line_id"
        )
        == actual
    )
    expected = collect_column(
        with_prediction(examples_df, Forest(trees=30).fit(examples_df)),
        "prediction",
        by="line_id",
    )
    assert np.mean(np.equal(actual, expected)) > 0.95


@pytest.mark.parametrize(
    "broken",
    [(2, None, 1.0, 1.0, 1), (2, builders.NAN, 1.0, 1.0, 1), (2, 1.0, 1.0, 1.0, -1)],
)
def test_histogram_forest_rejects_invalid_examples(spark, broken):
    examples_df = make_df(
        spark, f"line_id long, {schemas.TRAINING_CSV}", [(1, 1.0, 1.0, 1.0, 1), broken]
    )
    with pytest.raises(Exception, match="finite features and a target of 0 or 1"):
        Forest(trees=2, count_above=0).fit(examples_df)


def test_walk_forward_retraining_uses_histogram_forest(spark, folder):
    predictions_df = learning.walk_forward_retraining(spark, folder)
    outcomes_df = predictions_df.groupBy(
        "train_count", F.col("prediction") == F.col("target")
    ).count()
    assert collect_rows(outcomes_df) == [
        (FIRST_DAY_TRADES - 1, True, NUM_EXAMPLES - FIRST_DAY_TRADES)
    ]


def test_cross_validation_uses_histogram_forest(spark, folder):
    expected = [
        (depth, NUM_EXAMPLES, NUM_EXAMPLES, 1.0, depth == 4) for depth in (4, 6, 8)
    ]
    assert collect_rows(learning.tune_direction_forest(spark, folder)) == expected


def test_train_from_history_uses_histogram_forest(spark, folder):
    outcomes = learning.train_from_history(spark, folder).groupBy(
        "split_name", F.col("prediction") == F.col("target")
    )
    assert collect_rows(outcomes.count()) == [
        ("test", True, NUM_EXAMPLES // 5),
        ("train", True, NUM_EXAMPLES * 4 // 5),
    ]


def test_fit_does_not_downsample_by_default(spark, folder, tmp_path):
    column_exprs = (
        "id AS line_id",
        "1D AS price",
        "1D AS quantity",
        "1D AS is_buy",
        "int(id % 2) AS target",
    )
    Forest(trees=1, depth=0).fit(
        spark.range(52_000_000).selectExpr(*column_exprs)
    ).forest.save(f"{tmp_path}/m")
    sample_sizes = collect_column(
        spark.read.parquet(f"{tmp_path}/m/data"), "nodeData.rawCount", by="treeID"
    )
    assert sample_sizes == [pytest.approx(52_000_000, rel=0.001)]


def test_feature_importance_uses_histogram_forest(spark, folder):
    importance_df = learning.forest_feature_importance(spark, folder)
    assert collect_rows(importance_df, "feature", "importance") == [
        ("is_buy", 1.0),
        ("price", 0.0),
        ("quantity", 0.0),
    ]
    assert collect_column(
        importance_df, "accuracy_drop", by="feature"
    ) == pytest.approx([0.5, 0, 0], abs=0.02)


def test_holdout_evaluation_uses_histogram_forest(spark, folder):
    report = collect_rows(
        learning.holdout_evaluation(spark, folder), "target", "actual_count", "accuracy"
    )
    assert report == [(0, NUM_EXAMPLES // 10, 1.0), (1, NUM_EXAMPLES // 10, 1.0)]


def test_csv_training_uses_histogram_forest(spark, folder):
    assert (
        learning.train_direction_model(spark, folder)
        .filter("prediction = target")
        .count()
        == NUM_EXAMPLES
    )


def test_histogram_forest_scores_all_stored_trades(spark, folder):
    scored_df = learning.predicted_directions(spark, folder)
    assert (
        scored_df.filter("prediction_ok AND prediction = 1 - record_id % 2").count()
        == NUM_EXAMPLES + 1
    )


def test_histogram_forest_scores_trade_log_stream(spark, folder):
    assert collect_column(
        streaming.enrich_trade_stream(spark, folder), "prediction", by="message_id"
    ) == [1, 0]


def test_histogram_forest_scores_feed_stream(spark, folder):
    assert collect_column(
        streaming.feed_to_history_stream(spark, folder), "prediction", by="pos"
    ) == [1, 0]


def test_histogram_forest_predictions_match_after_reload(spark, folder):
    counts_df = (
        learning.reloaded_predictions(spark, folder)
        .groupBy("fitted_prediction", "prediction")
        .count()
    )
    assert collect_rows(counts_df) == [
        (0, 0, NUM_EXAMPLES // 2),
        (1, 1, NUM_EXAMPLES // 2),
    ]


def test_histogram_forest_rescores_history(spark, folder):
    rescored_df = learning.rescore_trade_history(spark, folder)
    assert (
        rescored_df.filter("changed AND prediction = 1 - record_id % 2").count()
        == NUM_EXAMPLES + 1
    )


def test_histogram_forest_is_saved_as_100_binary_trees(spark, folder):
    trees = collect_rows(learning.saved_trees(spark, folder))
    assert len(trees) == 100 and all(
        num_nodes == 2 * num_leaves - 1 for _, num_nodes, num_leaves in trees
    )


def test_histogram_forest_scores_request_batch(spark, folder):
    assert collect_column(
        learning.score_request_batch(spark, folder), "prediction", by="request_id"
    ) == [0, 1]


def test_enrichment_totals_match_histogram_forest_predictions(spark, folder):
    assert [
        row[1:] for row in collect_rows(streaming.enrichment_totals(spark, folder))
    ] == [(True, 0, 1), (True, 1, 1)]


def test_concurrently_fitted_histogram_forests_publish_as_separate_versions(
    spark, folder, tmp_path
):
    examples_df = learning.training_examples(spark, folder)
    store = ModelStore(spark, str(tmp_path))
    flipped_labels_df = examples_df.withColumn("target", 1 - F.col("target"))
    actual = [
        (
            store.publish(model),
            with_prediction(examples_df, store.load())
            .filter("prediction = target")
            .count(),
        )
        for model in map_concurrently(
            spark, Forest().fit, [flipped_labels_df, examples_df]
        )
    ]
    assert actual == [(1, 0), (2, NUM_EXAMPLES)]


def test_histogram_forest_classifies_all_training_examples_correctly(spark, folder):
    report = collect_rows(
        learning.training_fit(spark, folder), "target", "correct_count"
    )
    assert report == [(0, NUM_EXAMPLES // 2), (1, NUM_EXAMPLES // 2)]
