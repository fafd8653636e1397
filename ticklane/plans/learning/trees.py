"""Train a random forest from per-cell class counts and return it as a standard MLlib model.

A cell is one combination of feature bins. Trees split only at bin thresholds, so samples with the
same cell and class are indistinguishable. Bootstrapping gives each sample a Poisson(1) weight, so
n such samples have a total weight of Poisson(n). The trees therefore have exactly the same
distribution as trees trained on individual rows, but the rows are aggregated once instead of being
scanned for every level of every tree.
"""

import json
import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.sources import files
from ticklane.sources.scratch import scratch_path, scratch_scope

# Candidate split thresholds for each feature, in ascending order.
SplitThresholds = list[list[float]]

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> list[float]:
    """Return the midpoints between adjacent distinct values as split thresholds.

    If that would exceed ``max_bins`` bins, keep only those closest to evenly spaced weighted quantiles.
    """
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    thresholds = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(thresholds) >= max_bins:
        cdf = np.cumsum(np.bincount(inverse_indices, weights))[:-1] / weights.sum()
        thresholds = thresholds[
            [np.abs(cdf - i / max_bins).argmin() for i in range(1, max_bins)]
        ]
    return np.unique(thresholds).tolist()


def grow_forest(
    cell_counts: DataFrame,
    thresholds: SplitThresholds,
    classifier: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Train a random forest from a ``count`` per ``cell`` and ``target``.

    ``classifier`` supplies the number of trees, maximum depth and seed. Cells are indexed in row-major
    order (the last feature varies fastest). Trees are trained in parallel across the cluster.
    """
    num_trees = classifier.getNumTrees()
    max_depth = classifier.getMaxDepth()
    seed = classifier.getSeed()
    bins_per_feature = [
        len(feature_thresholds) + 1 for feature_thresholds in thresholds
    ]
    features_per_node = (
        math.ceil(math.sqrt(len(thresholds))) if num_trees > 1 else len(thresholds)
    )

    def train_tree(cells: pa.Table) -> pa.Table:
        tree_id = cells["tree"][0].as_py()
        rng = np.random.default_rng([seed % 2**64, tree_id])
        sample_counts = np.zeros((math.prod(bins_per_feature), 2))
        sample_counts[cells["cell"].to_numpy(), cells["target"].to_numpy()] = cells[
            "count"
        ].to_numpy()
        histogram = (
            rng.poisson(sample_counts).astype(float).reshape(*bins_per_feature, 2)
        )
        nodes = grow_tree(
            histogram,
            thresholds,
            max_depth,
            lambda: rng.permutation(len(thresholds))[:features_per_node].tolist(),
        )
        return pa.table(
            {
                "node": [
                    json.dumps({"treeID": tree_id, "nodeData": node}) for node in nodes
                ]
            }
        )

    counts_per_tree = cell_counts.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1)))
    )
    partitioned = counts_per_tree.repartition(
        min(num_trees, cell_counts.sparkSession.sparkContext.defaultParallelism), "tree"
    )
    json_nodes = partitioned.groupBy("tree").applyInArrow(train_tree, "node string")
    return _to_mllib_model(
        json_nodes.select(F.inline(F.array(F.from_json("node", _NODE_SCHEMA)))),
        len(thresholds),
        classifier,
    )


def grow_tree(
    histogram: np.ndarray,
    thresholds: SplitThresholds,
    max_depth: int,
    sample_features: Callable[[], list[int]],
    node_id: int = 0,
) -> list[dict]:
    """Build a decision tree using Gini impurity and return its nodes in preorder.

    ``histogram`` holds sample counts, with one axis per feature and a final axis for the two classes.
    Each node splits on the best of the candidate features returned by ``sample_features()``.
    """
    class_counts = histogram.sum(axis=tuple(range(len(thresholds))))
    leaf = {
        "id": node_id,
        "prediction": float(class_counts.argmax()),
        "impurity": float(
            _weighted_gini_impurity(class_counts) / max(class_counts.sum(), 1)
        ),
        "impurityStats": class_counts.tolist(),
        "rawCount": int(class_counts.sum()),
        "gain": -1.0,
        "leftChild": -1,
        "rightChild": -1,
        "split": {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        },
    }
    if max_depth == 0 or not class_counts.all():
        return [leaf]
    gain, feature, num_left_bins = max(
        _find_best_split(histogram, feature) for feature in sample_features()
    )
    if gain <= 0:
        return [leaf]

    left_histogram, right_histogram = np.split(histogram, [num_left_bins], axis=feature)
    right_thresholds = [
        values[num_left_bins:] if i == feature else values
        for i, values in enumerate(thresholds)
    ]
    left = grow_tree(
        left_histogram, thresholds, max_depth - 1, sample_features, node_id + 1
    )
    right = grow_tree(
        right_histogram,
        right_thresholds,
        max_depth - 1,
        sample_features,
        node_id + 1 + len(left),
    )
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [leaf]
    split = leaf["split"] | {
        "featureIndex": feature,
        "leftCategoriesOrThreshold": [thresholds[feature][num_left_bins - 1]],
    }
    return [
        leaf
        | {
            "gain": gain,
            "leftChild": node_id + 1,
            "rightChild": right[0]["id"],
            "split": split,
        },
        *left,
        *right,
    ]


def _find_best_split(histogram: np.ndarray, feature: int) -> tuple[float, int, int]:
    """Return the impurity decrease, feature index and number of left bins for a feature's best split."""
    left_counts = histogram.sum(
        axis=tuple(axis for axis in range(histogram.ndim - 1) if axis != feature)
    ).cumsum(axis=0)
    impurities = _weighted_gini_impurity(left_counts) + _weighted_gini_impurity(
        left_counts[-1] - left_counts
    )
    best_bin = int(impurities.argmin())
    return (
        float((impurities[-1] - impurities[best_bin]) / left_counts[-1].sum()),
        feature,
        best_bin + 1,
    )


def _weighted_gini_impurity(class_counts: np.ndarray) -> np.ndarray:
    """Return the binary Gini impurity multiplied by the total sample count."""
    negatives = class_counts[..., 0]
    positives = class_counts[..., 1]
    return 2 * negatives * positives / np.maximum(negatives + positives, 1)


def _to_mllib_model(
    nodes: DataFrame, num_features: int, classifier: RandomForestClassifier
) -> RandomForestClassificationModel:
    """Write the trees in MLlib's model format and load them, as MLlib accepts prebuilt trees only from a saved model."""
    spark = nodes.sparkSession
    num_trees = classifier.getNumTrees()

    def build_metadata(model_class: str, params: dict, **dimensions: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{model_class}",
            "sparkVersion": spark.version,
        }
        instance_metadata = {
            "uid": classifier.uid,
            "timestamp": 0,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | instance_metadata | dimensions)

    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    dimensions = {"numFeatures": num_features, "numClasses": 2, "numTrees": num_trees}
    forest_metadata = build_metadata(
        "RandomForestClassificationModel", params, **dimensions
    )
    trees_metadata = spark.range(num_trees, numPartitions=1).select(
        F.col("id").cast("int").alias("treeID"),
        F.lit(build_metadata("DecisionTreeClassificationModel", {})).alias("metadata"),
        F.lit(1.0).alias("weights"),
    )
    with scratch_scope(spark):
        path = scratch_path(spark, "forest")
        nodes.write.parquet(f"{path}/data")
        trees_metadata.write.parquet(f"{path}/treesMetadata")
        files.create_text(spark, f"{path}/metadata/part-00000", forest_metadata)
        return RandomForestClassificationModel.load(path)
