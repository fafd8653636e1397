"""Training and tuning jobs for the direction model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.operators.concurrency import map_concurrently
from ticklane.operators.sampling import (
    SEED,
    TEST_FRACTION,
    stratified_folds,
    stratified_split,
)
from ticklane.plans.learning.examples import (
    parse_lines,
    skipped_lines,
    filter_valid_examples,
)
from ticklane.plans.learning.forest import Forest, ModelStore, with_prediction
from ticklane.plans.learning.labels import label_trades
from ticklane.schemas import TRAINING_COLUMNS
from ticklane.sources.scratch import materialize
from ticklane.sources.tables import Table, union_existing

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run. ``predictions`` holds every example, its split and the saved model's prediction."""

    version: int
    predictions: DataFrame
    skipped_lines: dict[str, int] = field(default_factory=dict)


def write_split(
    examples: DataFrame,
    output_path: str,
    id_column: str = "line_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write a stratified train/test split partitioned by ``split_name``, and read it back."""
    table = Table(examples.sparkSession, output_path, partition="split_name")
    table.replace(
        stratified_split(examples, id_column, test_fraction=test_fraction, seed=seed)
    )
    return table.read()


def train(
    examples: DataFrame, id_column: str, model_path: str, forest: Forest = Forest()
) -> TrainingResult:
    """Hold out 20% of each class, fit the forest to the rest and publish it.

    Predictions come from the reloaded model, which verifies that the saved version works.
    """
    split = materialize(stratified_split(examples, id_column, seed=forest.seed))
    store = ModelStore(examples.sparkSession, model_path)
    version = store.publish(
        forest.fit(split.filter(F.col("split_name") == "train"), id_column)
    )
    return TrainingResult(version, with_prediction(split, store.load()))


def train_from_csv(
    lines: DataFrame, model_path: str, forest: Forest = Forest()
) -> TrainingResult:
    """Train on the lines of CSV files. Headers and invalid lines are skipped and counted."""
    parsed = materialize(
        parse_lines(lines).select("line_id", "outcome", *TRAINING_COLUMNS)
    )
    skipped_counts = skipped_lines(parsed)
    logger.info("Skipping %d lines: %s", sum(skipped_counts.values()), skipped_counts)
    return replace(
        train(filter_valid_examples(parsed), "line_id", model_path, forest),
        skipped_lines=skipped_counts,
    )


def train_from_history(
    history: DataFrame, model_path: str, forest: Forest = Forest()
) -> TrainingResult:
    """Train directly on stored trades, labelling each using the next price of the same symbol."""
    examples = materialize(label_trades(history).select("record_id", *TRAINING_COLUMNS))
    return train(examples, "record_id", model_path, forest)


def tune_depth(
    examples: DataFrame,
    model_path: str,
    depths: Sequence[int] = (4, 6, 8),
    folds: int = 3,
    forest: Forest = Forest(),
) -> DataFrame:
    """Cross-validate each depth on the same folds, then refit the best on all examples and publish it.

    Returns one row per depth. Ties are broken by the smallest depth.
    """
    spark = examples.sparkSession
    folds_df = materialize(
        stratified_folds(examples, "line_id", folds, seed=forest.seed)
    )

    def score_fold(fold: int) -> DataFrame:
        train_df = folds_df.filter(F.col("fold") != fold)
        validation_df = folds_df.filter(F.col("fold") == fold)
        scored = (
            with_prediction(
                validation_df, replace(forest, depth=depth).fit(train_df)
            ).withColumn("max_depth", F.lit(depth))
            for depth in depths
        )
        return union_existing(*scored)

    by_depth = union_existing(
        *map_concurrently(spark, score_fold, range(folds))
    ).groupBy("max_depth")
    correct_count = F.count_if(F.col("prediction") == F.col("target"))
    metrics = materialize(
        by_depth.agg(
            F.count("*").alias("example_count"), correct_count.alias("correct_count")
        )
    )
    best_depth = metrics.orderBy(F.desc("correct_count"), "max_depth").first()[
        "max_depth"
    ]
    ModelStore(spark, model_path).publish(
        replace(forest, depth=best_depth).fit(folds_df)
    )
    return metrics.withColumns(
        {
            "accuracy": F.col("correct_count") / F.col("example_count"),
            "is_best": F.col("max_depth") == best_depth,
        }
    )
