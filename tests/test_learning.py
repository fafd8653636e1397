"""Tests for labeling, the random forest and related jobs. Malformed lines and requests are synthetic."""

import math
import random
import time
from contextlib import suppress
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests import builders
from tests.builders import INF, NAN, collect_rows, make_df, collect_column
from ticklane import schemas
from ticklane.functions.epoch import DAY_MS
from ticklane.plans.history.records import to_records
from ticklane.plans.learning import evaluation, labels, queries, scoring, training
from ticklane.plans.learning.drift import compute_feature_drift
from ticklane.plans.learning.examples import (
    HEADER,
    import_lines,
    get_imported_tables,
    read_examples,
)
from ticklane.plans.learning.external import BatchScorer, score_with_fallback
from ticklane.plans.learning.forest import (
    Forest,
    ModelStore,
    build_feature_assembler,
    with_prediction,
)
from ticklane.plans.learning.walk_forward import walk_forward
from ticklane.sources import exports
from ticklane.sources.dataset import read_table
from ticklane.sources.landed import read_csv_lines

SMALL_FOREST = Forest(trees=5, depth=4)


@pytest.fixture(scope="module")
def planted_lines(spark):
    """Return CSV lines labeled 1 if and only if they are buys priced above 50, plus a header and two invalid lines."""
    rng = random.Random(8)
    features = [
        (rng.choice([10, 30, 70, 90]), rng.uniform(1, 2), rng.randrange(2))
        for _ in range(600)
    ]
    lines = [
        f"{price},{quantity},{is_buy},{int(is_buy and price > 50)}"
        for price, quantity, is_buy in features
    ]
    return builders.make_csv_lines(spark, [HEADER, *lines, None, "1,2"])


@pytest.fixture(scope="module")
def trained(planted_lines, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    return path, training.train_from_csv(planted_lines, path, SMALL_FOREST)


@pytest.fixture(scope="module")
def two_symbols(spark):
    trades = [
        (1, "A", 10),
        (2, "B", 500),
        (3, "A", 10),
        (3, "A", 11),
        (4, "B", 501),
        (9**9, "A", 9),
        (5, "A", NAN),
    ]
    return builders.make_history(
        spark,
        (
            {"original_time": time, "symbol": symbol, "price": float(price)}
            for time, symbol, price in trades
        ),
    )


def test_labeling_drops_last_trade_of_each_sequence(two_symbols):
    cross_symbol_df = labels.label_trades(two_symbols, labels.ACROSS_SYMBOLS)
    assert collect_rows(cross_symbol_df, "record_id", "target") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 0),
    ]
    assert collect_rows(labels.label_trades(two_symbols), "record_id", "target") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def test_training_csv_is_overwritten_on_rerun_and_round_trips(
    spark, two_symbols, tmp_path
):
    labels.build_training_set(two_symbols, str(tmp_path))
    examples_df = labels.build_training_set(
        two_symbols, str(tmp_path), labels.BY_SYMBOL
    )

    lines_df = read_csv_lines(
        spark, exports.resolve_export_path(spark, f"{tmp_path}/csv")
    )
    assert {line for (line,) in collect_rows(lines_df, "csv_line")} >= {
        HEADER,
        "500.0,1.0,1,1",
    }
    assert collect_rows(read_examples(lines_df).drop("line_id")) == collect_rows(
        examples_df.drop("record_id")
    )


def test_invalid_lines_are_quarantined_unchanged_with_reason(spark, tmp_path):
    reasons_by_line = {
        None: "blank",
        "": "blank",
        HEADER: "header",
        "1;2;1;0": "bad_shape",
        "1,2,1,0,": "bad_shape",
        "1,NaN,1,0": "bad_feature",
        "1,2,True,0": "bad_feature",
        "1,2,1,": "bad_target",
        "1,2,1,0.5": "bad_target",
    }
    import_lines(
        builders.make_csv_lines(spark, [*reasons_by_line, "-1e2,0,7,1.0"]),
        str(tmp_path),
    )
    tables = get_imported_tables(spark, str(tmp_path))
    assert collect_rows(tables.accepted(), *schemas.TRAINING_COLUMNS) == [
        (-100.0, 0.0, 7.0, 1)
    ]
    assert (
        dict(collect_rows(tables.quarantined(), "csv_line", "outcome"))
        == reasons_by_line
    )


def test_forest_learns_synthetic_rule_and_skips_invalid_lines(trained):
    _, run = trained
    assert (run.version, run.skipped_lines) == (
        1,
        {"header": 1, "blank": 1, "bad_shape": 1},
    )
    report_df = evaluation.class_report(run.predictions.where("split_name = 'test'"))
    assert sum(collect_column(report_df, "actual_count", by="target")) == 120
    assert collect_column(report_df, "accuracy", by="target") == [1.0, 1.0]


def test_full_forest_beats_majority_class_baseline_on_holdout(spark, data_dir):
    report = queries.holdout_evaluation(spark, data_dir).collect()
    class_counts = [row.actual_count for row in report]
    assert sum(row.predicted_count for row in report) == sum(class_counts)
    assert report[0].accuracy == sum(row.correct_count for row in report) / sum(
        class_counts
    )
    assert report[0].accuracy > max(class_counts) / sum(class_counts) + 0.05


def test_model_is_unaffected_by_row_order_and_reload(spark, tiny_dir, tmp_path):
    examples_df = queries.training_examples(spark, tiny_dir)
    store = ModelStore(spark, str(tmp_path))
    store.publish(SMALL_FOREST.fit(examples_df.repartition(5)))
    loaded = store.load()
    fitted = SMALL_FOREST.fit(examples_df)
    assert collect_rows(with_prediction(examples_df, loaded)) == collect_rows(
        with_prediction(examples_df, fitted)
    )
    assert loaded.features == schemas.FEATURES


def test_lookup_predictions_match_pipeline_transform(spark, tiny_dir):
    examples_df = queries.training_examples(spark, tiny_dir)
    model = Forest(trees=10).fit(examples_df)
    input_df = examples_df.union(
        examples_df.selectExpr(
            "line_id", "price * 1e9", "-quantity", "is_buy / 2", "target"
        )
    )
    expected_df = model.pipeline.transform(input_df)
    assert collect_rows(
        with_prediction(input_df, model), *input_df.columns, "prediction"
    ) == collect_rows(expected_df, *input_df.columns, "prediction")


def test_forest_agrees_with_reference_model_on_live_trades(spark, data_dir):
    examples_df = build_feature_assembler().transform(
        queries.training_examples(spark, data_dir)
    )
    reference_rf = RandomForestClassifier(
        labelCol="target", predictionCol="plain", numTrees=20, maxDepth=12, seed=1
    )
    scored_df = with_prediction(
        to_records(read_table(spark, data_dir, "trade_log")),
        Forest(trees=20).fit(examples_df),
    )
    comparison_df = reference_rf.fit(examples_df).transform(
        build_feature_assembler().transform(scored_df.where("prediction_ok"))
    )
    assert comparison_df.selectExpr("avg(int(prediction = plain))").first()[0] > 0.9


@pytest.mark.parametrize(("max_examples", "expected"), [(None, 600), (150, 150)])
def test_each_tree_bootstraps_individual_examples(
    spark, planted_lines, tmp_path, max_examples, expected
):
    Forest(trees=20, depth=1, max_examples=max_examples).fit(
        read_examples(planted_lines)
    ).forest.save(f"{tmp_path}/m")
    roots_df = spark.read.parquet(f"{tmp_path}/m/data").where("nodeData.id = 0")
    sample_sizes = collect_column(roots_df, "nodeData.rawCount", by="treeID")
    assert (
        np.mean(sample_sizes) == pytest.approx(expected, rel=0.2)
        and len(set(sample_sizes)) > 5
    )


def test_csv_reader_resolves_columns_by_name_and_rejects_missing_columns(
    spark, tmp_path
):
    (tmp_path / "reordered.csv").write_text(
        'id,"target",is_buy,quantity,price\n7,1,0,2.5,10\n1,0,2.5,1\n'
    )
    (tmp_path / "bare.csv").write_text("20,3,1,0\n")
    examples_df = read_examples(read_csv_lines(spark, str(tmp_path)))
    assert collect_rows(examples_df, *schemas.TRAINING_COLUMNS) == [
        (10.0, 2.5, 0.0, 1),
        (20.0, 3.0, 1.0, 0),
    ]
    (tmp_path / "other.csv").write_text("price,amount,is_buy,target\n1,1,1,1\n")
    with pytest.raises(ValueError, match="other.csv"):
        read_csv_lines(spark, str(tmp_path))


def test_missing_or_uncommitted_model_is_not_loaded(spark, trained, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.commit() as commit_dir:
        Path(commit_dir, "model").mkdir(parents=True)
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        scoring.score_requests(
            make_df(spark, schemas.SCORE_REQUESTS, []),
            store.path,
            f"{tmp_path}/answers",
        )
    assert store.publish(ModelStore(spark, trained[0]).load()) == 1


def test_fit_handles_single_class_dataset(planted_lines):
    negatives_df = read_examples(planted_lines).where("target = 0")
    report_df = evaluation.class_report(
        with_prediction(negatives_df, SMALL_FOREST.fit(negatives_df))
    )
    assert collect_rows(report_df, "target", "class_precision", "class_recall") == [
        (0, 1.0, 1.0),
        (1, None, None),
    ]


def test_only_valid_requests_get_a_reply(spark, trained, tmp_path):
    bodies = [
        '{"price":90,"quantity":1.5,"is_buy":1}',
        '{"price":"10","quantity":1.5,"is_buy":0,"note":[]}',
        '{"Price":90,"quantity":1.5,"is_buy":1}',
        '{"price":90,"quantity":"NaN","is_buy":1}',
        '{"price":90,"quantity":1.5,"is_buy":true}',
        "[90,1.5,1]",
        None,
    ]
    requests_df = make_df(
        spark,
        schemas.SCORE_REQUESTS,
        ((n, builders.utc_datetime(0), body) for n, body in enumerate(bodies)),
    )
    assert collect_rows(
        scoring.score_requests(requests_df, trained[0], str(tmp_path))
    ) == [
        (0, True, 90.0, 1.5, 1.0, 1),
        (1, True, 10.0, 1.5, 0.0, 0),
        *((n, False, None, None, None, None) for n in range(2, 7)),
    ]
    replies_df = exports.read_json(
        spark, f"{tmp_path}/replies", "request_id int, prediction int"
    )
    assert collect_rows(replies_df) == [(0, 1), (1, 0)]


def test_rescoring_preserves_rows_and_non_prediction_columns(spark, trained, tmp_path):
    trades = [
        {"price": 90.0},
        {"price": 90.0, "side": None, "prediction": 1},
        {"price": INF},
        {"quantity": None},
    ]
    history_df = builders.make_history(spark, trades)
    rescored_df = scoring.rescore_history(history_df, trained[0], str(tmp_path))
    assert collect_rows(
        rescored_df, "record_id", "old_prediction", "prediction", "prediction_ok"
    ) == [
        (1, None, 1, True),
        (2, 1, 0, True),
        (3, None, 0, False),
        (4, None, 0, False),
    ]
    expected_df = history_df.drop("prediction")
    rescored_in_place_df = scoring.rescore_history(
        rescored_df, trained[0], str(tmp_path)
    )
    assert collect_rows(rescored_in_place_df, *expected_df.columns) == collect_rows(
        expected_df
    )


def test_tuning_breaks_ties_by_saving_shallowest_forest(spark, planted_lines, tmp_path):
    scores_df = training.tune_depth(
        read_examples(planted_lines),
        str(tmp_path),
        (0, 5, 6),
        folds=2,
        forest=SMALL_FOREST,
    )
    expected = [(0, 600, False), (5, 600, True), (6, 600, False)]
    assert collect_rows(scores_df, "max_depth", "example_count", "is_best") == expected
    assert ModelStore(spark, str(tmp_path)).load().forest.getMaxDepth() == 5


def test_walk_forward_avoids_lookahead_and_resumes_partial_day(spark, tmp_path):
    days = [0] * 4 + [1] * 4 + [2] * 4 + [9] * 4
    trades = (
        {"original_time": day * DAY_MS + n, "price": float(n)}
        for n, day in enumerate(days)
    )
    history_df = builders.make_history(spark, trades)

    walk_forward(history_df.where("record_id <= 7"), str(tmp_path), forest=SMALL_FOREST)
    initial_commits = ModelStore(spark, f"{tmp_path}/models/1970-01-02").commits()
    predictions_df = walk_forward(history_df, str(tmp_path), forest=SMALL_FOREST)

    expected = [(date(1970, 1, 2), 3, 1)] * 4 + [(date(1970, 1, 3), 7, 1)] * 4
    assert (
        collect_rows(predictions_df, "trade_date", "train_count", "prediction")
        == expected
    )
    assert (
        ModelStore(spark, f"{tmp_path}/models/1970-01-02").commits() == initial_commits
    )


def test_noise_feature_has_lowest_importance(planted_lines):
    importance_df = evaluation.compute_feature_importance(
        read_examples(planted_lines), SMALL_FOREST
    )
    by_feature = {row.feature: row for row in importance_df.collect()}
    assert sum(row.importance for row in by_feature.values()) == pytest.approx(1)
    assert by_feature["quantity"].importance_rank == 3 and by_feature[
        "quantity"
    ].accuracy_drop == pytest.approx(0, abs=0.02)
    assert (
        min(by_feature["price"].accuracy_drop, by_feature["is_buy"].accuracy_drop) > 0.1
    )


def test_logistic_baseline_matches_maximum_likelihood_estimate(spark, data_dir):
    examples_pdf = (
        queries.training_examples(spark, data_dir)
        .where("price > 0 AND quantity > 0")
        .toPandas()
    )
    log_value = np.log(examples_pdf.price * examples_pdf.quantity)
    features = np.column_stack(
        [
            np.ones(len(examples_pdf)),
            examples_pdf.is_buy,
            log_value,
            examples_pdf.is_buy * log_value,
        ]
    )
    weights = np.zeros(4)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features,
            features.T @ (examples_pdf.target - probs),
        )

    names = ("intercept", "is_buy", "log_value", "buy_log_value")
    expected = sorted(
        (name, pytest.approx(weight, abs=1e-6), len(examples_pdf))
        for name, weight in zip(names, weights)
    )
    assert (
        collect_rows(queries.logistic_direction_baseline(spark, data_dir)) == expected
    )


def test_drift_is_zero_when_day_matches_training_distribution(spark):
    examples_df = read_examples(
        builders.make_csv_lines(spark, (f"{price},1,1,0" for price in range(10)))
    )
    trades = [
        *({"price": float(price)} for price in range(10)),
        {"price": 99.0, "original_time": DAY_MS},
    ]
    history_df = builders.make_history(spark, trades)
    shifted_psi = 0.9 * math.log(10) + 9 * (0.0001 - 0.1) * math.log(0.001)
    drift_df = compute_feature_drift(examples_df, history_df).where("feature = 'price'")
    assert collect_column(drift_df, "psi", by="trade_date") == pytest.approx(
        [0.0, shifted_psi]
    )
    assert compute_feature_drift(examples_df.where(F.lit(False)), history_df).isEmpty()


def test_scorer_failures_are_isolated_per_row_and_not_retried(spark, tmp_path):
    def scorer(price, quantity, is_buy):
        with open(tmp_path / f"asked-{price}", "a") as call_log:
            call_log.write("x")
        if price == 2:
            raise ConnectionError
        if price == 3:
            time.sleep(60)
        return {4: None, 5: {"other": 1}, 6: {"prediction": "many"}}.get(
            price, {"prediction": 1}
        )

    df = make_df(
        spark,
        "n int, price double, quantity double, is_buy double",
        ((n, n, 1, 1) for n in range(1, 8)),
    )
    df = df.union(make_df(spark, df.schema.toDDL(), [(8, NAN, 1, 1), (9, 9, None, 1)]))
    start_time = time.monotonic()
    scored_rows = collect_rows(
        score_with_fallback(df, scorer, timeout=0.5).where("prediction >= 0"),
        "n",
        "outcome",
        "prediction",
    )

    expected_outcomes = [
        "scored",
        "failed",
        "failed",
        "no_answer",
        "no_answer",
        "failed",
        "scored",
        "invalid",
        "invalid",
    ]
    assert [row[1:] for row in scored_rows] == [
        (outcome, int(outcome == "scored")) for outcome in expected_outcomes
    ]
    assert [file.read_text() for file in tmp_path.iterdir()] == ["x"] * 7
    assert time.monotonic() - start_time < 45


def make_sequential_price_features(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id", "double(id) AS price", "1D AS quantity", "1D AS is_buy"
    )


def test_scorer_calls_run_concurrently_and_hung_call_times_out(spark):
    def scorer(price, quantity, is_buy):
        for _ in range(600 if price == 0 else 3):
            with suppress(BaseException):
                time.sleep(0.1)
        return {"prediction": 1}

    start_time = time.monotonic()
    outcomes = collect_column(
        score_with_fallback(
            make_sequential_price_features(spark, 160), scorer, timeout=2
        ),
        "outcome",
        by="id",
    )
    assert outcomes == ["failed", *["scored"] * 159]
    assert time.monotonic() - start_time < 30


def test_batch_scorer_receives_rows_in_batches(spark):
    def score_batch(batch):
        if [5.0, 1.0, 1.0] in batch:
            raise ConnectionError
        return [{"prediction": len(batch)}] * len(batch)

    scored_df = score_with_fallback(
        make_sequential_price_features(spark, 10), BatchScorer(score_batch, rows=4)
    )
    assert (
        collect_column(scored_df, "prediction", by="id") == [4] * 4 + [0] * 4 + [2] * 2
    )
