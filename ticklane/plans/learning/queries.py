"""Queries that run the machine learning jobs, and their individual steps, on a data directory.

The directory contains no model, so each query that needs one first trains it on the directory's examples.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.trades import buy_flag
from ticklane.operators.series import series_row_number
from ticklane.plans.learning import (
    backtest,
    drift,
    evaluation,
    examples,
    external,
    labels,
    scoring,
    training,
)
from ticklane.plans.learning.forest import (
    Forest,
    ModelStore,
    build_feature_assembler,
    with_prediction,
)
from ticklane.plans.learning.walk_forward import walk_forward
from ticklane.schemas import FEATURES, TRAINING_COLUMNS
from ticklane.sources import exports
from ticklane.sources.dataset import read_table
from ticklane.sources.scratch import scratch_path
from ticklane.sources.tables import union_existing


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history, label it as one series across all symbols, and write the training CSV."""
    return labels.build_training_set(
        _read_history(spark, data_dir), scratch_path(spark, "training")
    )


def label_direction_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trade using the next price of the same symbol."""
    labelled = labels.label_trades(
        _read_history(spark, data_dir), seq_no=series_row_number()
    )
    return labelled.select(
        "record_id", "symbol", "seq_no", *FEATURES, "next_price", "target"
    )


def import_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV lines and return each line's outcome from the accepted and quarantine tables."""
    output_path = scratch_path(spark, "imported")
    examples.import_lines(_read_training_lines(spark, data_dir), output_path)
    tables = examples.get_imported_tables(spark, output_path)
    all_lines = union_existing(
        tables.accepted().withColumn("outcome", F.lit(examples.OK)),
        tables.quarantined(),
    )
    return all_lines.select("line_id", "file_name", "outcome", *TRAINING_COLUMNS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 split of the examples with exact class proportions, and read it back."""
    split = training.write_split(
        _read_examples(spark, data_dir), scratch_path(spark, "split")
    )
    return split.select("line_id", "target", "split_name", "class_test_size")


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on the CSV examples, save it, and score each example with the reloaded model."""
    result = training.train_from_csv(
        _read_training_lines(spark, data_dir), scratch_path(spark, "model")
    )
    return result.predictions.select("line_id", "target", "split_name", "prediction")


def train_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on the stored trades, save it, and score each labelled trade with the reloaded model."""
    result = training.train_from_history(
        _read_history(spark, data_dir), scratch_path(spark, "model")
    )
    return result.predictions.select("record_id", "target", "split_name", "prediction")


def tune_direction_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three depths and save the best forest."""
    return training.tune_depth(
        _read_examples(spark, data_dir), scratch_path(spark, "model")
    )


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day of the history with a forest trained on the previous three days."""
    return walk_forward(_read_history(spark, data_dir), scratch_path(spark, "daily"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's precision and recall on the holdout set."""
    return evaluation.evaluate_holdout(_read_examples(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's feature importances for price, quantity and the buy flag."""
    return evaluation.compute_feature_importance(_read_examples(spark, data_dir))


def logistic_direction_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression as a baseline for the forest and return its coefficients."""
    return evaluation.fit_logistic_baseline(training_examples(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift relative to the training examples."""
    return drift.compute_feature_drift(
        _read_examples(spark, data_dir), _read_history(spark, data_dir)
    )


def stored_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored predictions against the next price, per symbol and day."""
    return backtest.prediction_accuracy(_read_history(spark, data_dir))


def forward_return_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize one-minute forward returns by symbol and predicted direction."""
    return backtest.forward_returns(_read_history(spark, data_dir))


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction requests with a saved model."""
    requests = read_table(spark, data_dir, "score_requests")
    return scoring.score_requests(
        requests, publish_model(spark, data_dir), scratch_path(spark, "answers")
    )


def rescore_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with a new model's predictions, and flag the predictions that changed."""
    model_path = publish_model(spark, data_dir)
    rescored = scoring.rescore_history(
        _read_history(spark, data_dir), model_path, scratch_path(spark, "history")
    )
    changed = ~F.col("prediction").eqNullSafe(F.col("old_prediction"))
    return rescored.select(
        "record_id",
        "old_prediction",
        "prediction_ok",
        "prediction",
        changed.alias("changed"),
    )


def score_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history with an example scorer that simulates an unreliable service."""
    scored = external.score_with_fallback(
        _read_history_with_buy_flag(spark, data_dir), example_scorer()
    )
    return scored.select("record_id", "is_buy", "outcome", "prediction")


def scorer_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction requests with the example scorer instead of the forest."""
    scored = external.score_with_fallback(
        validated_requests(spark, data_dir), example_scorer()
    )
    return scored.select("request_id", "outcome", "prediction")


def scorer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades by the example scorer's outcome and prediction, separating predicted zeros from fallbacks."""
    return (
        score_with_fallback(spark, data_dir)
        .groupBy("outcome", "prediction")
        .agg(F.count("*").alias("trade_count"))
    )


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each prediction request and extract its features if all three are valid."""
    return scoring.validate_requests(read_table(spark, data_dir, "score_requests"))


def next_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the price of the next trade of any symbol, or null for the last trade."""
    trades = labels.with_next_price(
        _read_history(spark, data_dir), labels.ACROSS_SYMBOLS
    )
    return trades.select("record_id", "price", "next_price")


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trade by whether the next trade of any symbol has a higher price."""
    return labels.with_target(next_prices(spark, data_dir))


def labelled_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled trades and positive labels per symbol. Each symbol's last trade has no label."""
    by_symbol = labels.label_trades(_read_history(spark, data_dir)).groupBy("symbol")
    return by_symbol.agg(
        F.count("*").alias("labelled_count"), F.sum("target").alias("up_count")
    )


def written_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, labelled within each symbol, as a training CSV, and read the files back."""
    path = scratch_path(spark, "csv")
    exports.write_training_csv(
        labels.label_trades(_read_history(spark, data_dir)), path
    )
    return exports.read_training_csv(spark, path)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid CSV lines as typed examples."""
    return examples.filter_valid_examples(
        examples.parse_lines(_read_training_lines(spark, data_dir))
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's assembled feature vector, one column per element, and its target."""
    feature_array = vector_to_array(F.col("features"))
    assembled = build_feature_assembler().transform(training_examples(spark, data_dir))
    return assembled.select(
        "line_id",
        *(feature_array[i].alias(f"slot_{i}") for i in range(len(FEATURES))),
        "target",
    )


def training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest to all examples and return its classification report on the training set."""
    train_df = _read_examples(spark, data_dir)
    return evaluation.class_report(with_prediction(train_df, Forest().fit(train_df)))


def saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a forest, and count each tree's nodes and leaves in the saved files."""
    version = ModelStore(spark, publish_model(spark, data_dir)).latest()
    nodes = spark.read.parquet(f"{version.folder}/model/stages/*RandomForest*/data")
    return nodes.groupBy(F.col("treeID").alias("tree_no")).agg(
        F.count("*").alias("node_count"),
        F.count_if(F.col("nodeData.leftChild") < 0).alias("leaf_count"),
    )


def reloaded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's prediction before and after a save/load round trip of the forest."""
    train_df = _read_examples(spark, data_dir)
    model = Forest().fit(train_df)
    store = ModelStore(spark, scratch_path(spark, "model"))
    store.publish(model)
    scored = with_prediction(train_df, model).withColumn(
        "fitted_prediction", F.col("prediction")
    )
    return with_prediction(scored, store.load()).select(
        "line_id", "fitted_prediction", "prediction"
    )


def predicted_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored trade with a newly trained forest."""
    scored = with_prediction(
        _read_history_with_buy_flag(spark, data_dir),
        Forest().fit(_read_examples(spark, data_dir)),
    )
    return scored.select("record_id", "prediction", "prediction_ok")


def publish_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the forest to all examples in the data directory, save it, and return the model store path."""
    path = scratch_path(spark, "model")
    ModelStore(spark, path).publish(Forest().fit(_read_examples(spark, data_dir)))
    return path


def example_scorer() -> external.Scorer:
    """Return a scorer that simulates an unreliable service by raising or returning no prediction for some inputs."""

    def predict_direction(
        price: float, quantity: float, is_buy: float
    ) -> dict[str, int]:
        if quantity > 100_000:
            raise ValueError("The quantity is out of range")
        if price < 0.001:
            return {}
        return {"prediction": int(is_buy == 1 and price * quantity > 500)}

    return predict_direction


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_history")


def _read_history_with_buy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_history(spark, data_dir).withColumn("is_buy", buy_flag())


def _read_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_lines")


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.read_examples(_read_training_lines(spark, data_dir))
