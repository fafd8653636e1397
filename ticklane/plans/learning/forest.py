"""Training, versioning and JVM-side scoring of the price direction random forest.

MLlib's trees split each feature at a few dozen thresholds at most, which divide the three-feature
space into a grid of a few thousand cells. Scoring evaluates the forest once per cell and then looks up
each row's cell, which gives identical predictions at a fraction of the cost of tree traversal. Training
uses the same grid: large datasets are aggregated to per-cell counts, and the trees are grown from those.
"""

import json
import math
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.numbers import is_finite
from ticklane.functions.trades import predicted_class
from ticklane.operators.partitioning import repartition_deterministically
from ticklane.operators.sampling import SEED
from ticklane.plans.learning.trees import (
    SplitThresholds,
    compute_quantile_thresholds,
    grow_forest,
)
from ticklane.schemas import FEATURES, TRAINING_COLUMNS
from ticklane.sources.commits import Commit, TransactionalOutput

# Number of bins per feature for MLlib's split search. Its cube bounds the number of cells.
_BINS = 32
# MLlib computes the bin thresholds from a sample of about this many examples.
_THRESHOLD_SAMPLE_SIZE = 10_000
# Declaring both classes saves MLlib a pass, and lets it fit data that contains only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class DirectionModel:
    """A fitted MLlib pipeline that predicts a class from price, quantity and the buy flag."""

    def __init__(self, spark: SparkSession, pipeline: PipelineModel):
        self.spark = spark
        self.pipeline = pipeline
        self.features = tuple(pipeline.stages[0].getInputCols())
        self.forest: RandomForestClassificationModel = pipeline.stages[-1]
        if self.features != FEATURES:
            raise ValueError(f"The model takes {self.features}, not {FEATURES}")

    @cached_property
    def predicted(self) -> Column:
        """A lookup expression that matches the pipeline's prediction for rows with finite features."""
        splits = set(re.findall(r"feature (\d) <= (\S+)\)", self.forest.toDebugString))
        thresholds = [
            sorted(float(value) for feature, value in splits if int(feature) == i)
            for i in range(len(FEATURES))
        ]
        grid_shape = [len(feature_thresholds) + 1 for feature_thresholds in thresholds]
        strides = [math.prod(grid_shape[i + 1 :]) for i in range(len(grid_shape))]

        # A cell's upper bounds are inclusive, so they can serve as its representative point.
        upper_bounds = {
            name: _array_literal([*feature_thresholds, math.inf], "double")[
                (F.floor(F.col("id") / stride) % num_bins).cast("int")
            ]
            for name, feature_thresholds, stride, num_bins in zip(
                FEATURES, thresholds, strides, grid_shape
            )
        }
        cells = self.pipeline.transform(
            self.spark.range(math.prod(grid_shape), numPartitions=1).withColumns(
                upper_bounds
            )
        )
        predictions = [
            int(prediction)
            for _, prediction in sorted(cells.select("id", "prediction").collect())
        ]
        return _array_literal(predictions, "int")[_cell_index(thresholds)]


@dataclass(frozen=True)
class Forest:
    """A random forest estimator (Breiman, 2001) with no feature scaling or class weights.

    ``max_examples`` limits the training set size. Larger inputs are downsampled to about that many
    rows with a seeded random sample; None means no limit.

    MLlib stores two numbers per example and tree, and rescans them at every tree level. Training sets
    larger than ``count_above`` are therefore pre-aggregated to per-cell counts. This drops no examples
    and produces the same kind of forest, with different random draws.
    """

    trees: int = 100
    depth: int = 8
    seed: int = SEED
    max_examples: int | None = None
    count_above: int = 250_000

    def fit(self, examples: DataFrame, id_column: str = "line_id") -> DirectionModel:
        """Fit each tree to a bootstrap sample. The result is independent of row order and partitioning."""
        df = examples.select(id_column, *TRAINING_COLUMNS)
        total_count = examples.count()
        if not total_count:
            raise ValueError("There are no examples to train on")
        sample_size = min(total_count, self.max_examples or total_count)
        sampled = df.filter(
            F.pmod(
                F.xxhash64(F.lit(f"forest {self.seed}"), id_column), F.lit(total_count)
            )
            < sample_size
        )
        assembler = build_feature_assembler()
        forest_params = {
            "numTrees": self.trees,
            "maxDepth": self.depth,
            "maxBins": _BINS,
        }
        classifier = RandomForestClassifier(
            labelCol="target", seed=self.seed, cacheNodeIds=True, **forest_params
        )
        if sample_size > self.count_above:
            thresholds = _find_split_thresholds(sampled, sample_size, self.seed)
            forest = grow_forest(
                _count_cells(sampled, thresholds), thresholds, classifier
            )
        else:
            vectors = assembler.transform(
                repartition_deterministically(sampled, id_column, sample_size)
            )
            forest = classifier.fit(
                vectors.withMetadata("target", _BINARY_LABEL_METADATA)
            )
        return DirectionModel(examples.sparkSession, PipelineModel([assembler, forest]))


class ModelStore(TransactionalOutput):
    """Versioned model storage. The latest version is the current model; partial writes are never visible."""

    def publish(self, model: DirectionModel) -> int:
        """Save a model, including its feature order, as the next version and return the version number."""
        with self.commit() as commit_dir:
            model.pipeline.save(f"{commit_dir}/model")
        return self.latest().number

    def load(self, version: Commit | None = None) -> DirectionModel:
        """Load the given version, or the latest by default. Raises if no version exists."""
        return DirectionModel(
            self.spark, PipelineModel.load(f"{(version or self.latest()).folder}/model")
        )


def build_feature_assembler() -> VectorAssembler:
    """Build an assembler that combines the features, in order, into the vector column ``features``."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def with_prediction(df: DataFrame, model: DirectionModel) -> DataFrame:
    """Score a batch or streaming DataFrame, keeping every row and replacing any existing ``prediction``.

    A row with a null or non-finite feature gets 0; ``prediction_ok`` distinguishes this from a predicted 0.
    """
    is_valid = is_finite(*FEATURES)
    score_columns = {
        "prediction": predicted_class(F.when(is_valid, model.predicted)),
        "prediction_ok": is_valid,
    }
    return df.drop(*score_columns).withColumns(score_columns)


def _find_split_thresholds(
    examples: DataFrame, row_count: int, seed: int
) -> SplitThresholds:
    """Compute candidate split thresholds from a hash-based sample, so that row order has no effect."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(f"cuts {seed}"), *examples.columns), F.lit(row_count)
    )
    sampled = examples.filter(
        (hash_bucket < _THRESHOLD_SAMPLE_SIZE) & is_finite(*FEATURES)
    )
    value_counts = (
        sampled.groupBy(*(F.col(name).cast("double").alias(name) for name in FEATURES))
        .count()
        .toArrow()
    )
    return [
        compute_quantile_thresholds(
            value_counts[name].to_numpy(), value_counts["count"].to_numpy(), _BINS
        )
        for name in FEATURES
    ]


def _count_cells(examples: DataFrame, thresholds: SplitThresholds) -> DataFrame:
    """Return the ``count`` of examples per ``cell`` and ``target``."""
    is_valid = is_finite(*FEATURES) & F.col("target").isin(0, 1)
    validation_error = F.raise_error(
        "Examples need finite features and a target of 0 or 1"
    )
    target = F.when(is_valid, F.col("target").cast("int")).otherwise(validation_error)
    return examples.groupBy(
        _cell_index(thresholds).alias("cell"), target.alias("target")
    ).count()


def _cell_index(thresholds: SplitThresholds) -> Column:
    """Return a row's flat cell index in row-major order (the last feature varies fastest)."""
    index = F.lit(0)
    for name, feature_thresholds in zip(FEATURES, thresholds):
        index = index * (len(feature_thresholds) + 1) + F.expr(
            _bin_index_sql(name, feature_thresholds)
        )
    return index


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _bin_index_sql(feature: str, thresholds: list[float], offset: int = 0) -> str:
    """Build a binary search in SQL that counts the sorted thresholds below a feature's value."""
    if not thresholds:
        return str(offset)
    mid = len(thresholds) // 2
    lower = _bin_index_sql(feature, thresholds[:mid], offset)
    upper = _bin_index_sql(feature, thresholds[mid + 1 :], offset + mid + 1)
    return f"if({feature} <= {thresholds[mid]!r}D, {lower}, {upper})"
