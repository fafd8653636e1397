"""Commands to train, evaluate and apply the price direction model.

Specify CSV files as ``text:<folder>`` and imported examples as ``table:<folder>``.
"""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ticklane.cli import inputs
from ticklane.plans.learning import evaluation, labels, scoring, training
from ticklane.plans.learning.drift import compute_feature_drift
from ticklane.plans.learning.examples import import_lines, load_csv_folder
from ticklane.plans.learning.forest import Forest
from ticklane.plans.learning.walk_forward import walk_forward
from ticklane.sources.tables import Table

logger = logging.getLogger(__name__)


def label(
    spark: SparkSession, history: str, output: str, by_symbol: bool = False
) -> None:
    """Export the history, label each trade with the next price's direction, and write the training CSV."""
    partition_keys = labels.BY_SYMBOL if by_symbol else labels.ACROSS_SYMBOLS
    labels.build_training_set(
        inputs.load_history(spark, history), output, partition_keys
    )


def import_examples(spark: SparkSession, examples: str, output: str) -> None:
    """Load labelled CSV files into a typed table, and quarantine invalid lines."""
    import_lines(inputs.training_lines(spark, examples), output)


def load_csv(spark: SparkSession, folder: str, output: str) -> None:
    """Load CSV files with any column order into a typed table, and report files with missing columns."""
    load_csv_folder(spark, folder, output)


def train(
    spark: SparkSession,
    examples: str,
    model: str,
    trees: int = Forest.trees,
    depth: int = Forest.depth,
) -> None:
    """Train a random forest on 80 percent of the labelled examples, and publish the model."""
    if examples.startswith(inputs.TABLE_SCHEME):
        _show_class_report(
            training.train(
                inputs.load_examples(spark, examples),
                "line_id",
                model,
                Forest(trees, depth),
            )
        )
    else:
        _show_class_report(
            training.train_from_csv(
                inputs.training_lines(spark, examples), model, Forest(trees, depth)
            )
        )


def train_on_history(
    spark: SparkSession,
    history: str,
    model: str,
    start: str | None = None,
    end: str | None = None,
    trees: int = Forest.trees,
    depth: int = Forest.depth,
) -> None:
    """Label stored trades per symbol, train a random forest on them, and publish the model."""
    _show_class_report(
        training.train_from_history(
            inputs.load_history(spark, history, start, end), model, Forest(trees, depth)
        )
    )


def tune(
    spark: SparkSession, examples: str, model: str, trees: int = Forest.trees
) -> None:
    """Tune the random forest's depth with cross-validation, and publish the best model."""
    training.tune_depth(
        inputs.load_examples(spark, examples), model, forest=Forest(trees)
    ).show()


def retrain_daily(
    spark: SparkSession,
    history: str,
    output: str,
    end: str | None = None,
    days: int = 3,
) -> None:
    """Train one random forest per day on the preceding days (walk-forward), resuming from the last run."""
    walk_forward(inputs.load_history(spark, history, end=end), output, days)


def evaluate(
    spark: SparkSession, examples: str, output: str, trees: int = Forest.trees
) -> None:
    """Write the random forest's holdout metrics and feature importances, and a logistic regression baseline."""
    examples_df = inputs.load_examples(spark, examples)
    Table(spark, f"{output}/holdout").replace(
        evaluation.evaluate_holdout(examples_df, Forest(trees))
    )
    Table(spark, f"{output}/importance").replace(
        evaluation.compute_feature_importance(examples_df, Forest(trees))
    )
    Table(spark, f"{output}/baseline").replace(
        evaluation.fit_logistic_baseline(examples_df)
    )


def drift(spark: SparkSession, examples: str, history: str, output: str) -> None:
    """Compute daily feature drift between live trades and the training data."""
    examples_df = inputs.load_examples(spark, examples)
    Table(spark, output).replace(
        compute_feature_drift(examples_df, inputs.load_history(spark, history))
    )


def score(spark: SparkSession, requests: str, model: str, output: str) -> None:
    """Run batch inference on prediction requests."""
    scoring.score_requests(inputs.load_requests(spark, requests), model, output)


def rescore(spark: SparkSession, history: str, model: str, output: str) -> None:
    """Rescore the history with the current model. The output may be the same location as the input."""
    scoring.rescore_history(inputs.load_history(spark, history), model, output)


def _show_class_report(result: training.TrainingResult) -> None:
    logger.info("Published model version %d. On the held-out examples:", result.version)
    evaluation.class_report(
        result.predictions.filter(F.col("split_name") == "test")
    ).show()


COMMANDS = (
    label,
    import_examples,
    load_csv,
    train,
    train_on_history,
    tune,
    retrain_daily,
    evaluate,
    drift,
    score,
    rescore,
)
