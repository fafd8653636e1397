"""Evaluate models on labelled examples.

A random split of a time series leaks neighbouring trades across the train and test sets, so these
metrics measure model fit. For forecasting performance, see ``walk_forward`` and ``backtest``.
"""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions.numbers import is_positive
from ticklane.operators.sampling import stratified_split
from ticklane.plans.learning.forest import DirectionModel, Forest, with_prediction
from ticklane.schemas import FEATURES
from ticklane.sources.scratch import materialize

_CLASSES = [0, 1]
_SHUFFLE_GROUP_ROWS = 10_000


def evaluate_holdout(examples: DataFrame, estimator: Forest = Forest()) -> DataFrame:
    """Fit the forest on a stratified 80% split and report metrics on the 20% holdout."""
    model, holdout = _fit_with_holdout(examples, estimator)
    return class_report(with_prediction(holdout, model))


def class_report(scored: DataFrame) -> DataFrame:
    """Compute per-class counts, precision and recall, plus overall accuracy. Undefined metrics are null."""
    target = F.col("target")
    prediction = F.col("prediction")
    class_counts = (
        F.struct(
            F.lit(label).alias("target"),
            F.count_if(target == label).alias("actual_count"),
            F.count_if(prediction == label).alias("predicted_count"),
            F.count_if((target == label) & (prediction == label)).alias(
                "correct_count"
            ),
        )
        for label in _CLASSES
    )
    totals = scored.agg(
        F.array(*class_counts).alias("classes"),
        F.avg((target == prediction).cast("int")).alias("hits"),
    )
    return totals.select(F.inline("classes"), "hits").select(
        "target",
        "actual_count",
        "predicted_count",
        "correct_count",
        F.try_divide("correct_count", "predicted_count").alias("class_precision"),
        F.try_divide("correct_count", "actual_count").alias("class_recall"),
        F.col("hits").alias("accuracy"),
    )


def compute_feature_importance(
    examples: DataFrame, estimator: Forest = Forest()
) -> DataFrame:
    """Compute impurity-based and permutation importance for each feature.

    ``importance`` is the feature's share of the total impurity decrease. It is biased towards
    high-cardinality features, so ``accuracy_drop`` is also reported: the decrease in holdout accuracy
    when the feature's values are permuted.
    """
    model, holdout = _fit_with_holdout(examples, estimator)
    is_correct = (F.col("prediction") == F.col("target")).cast("int")
    baseline = with_prediction(holdout, model).withColumn("was_right", is_correct)
    permuted = with_prediction(
        _permute_each_feature(baseline, holdout.count(), estimator.seed), model
    )
    permutation_importance = permuted.groupBy("feature").agg(
        F.avg("was_right").alias("holdout_accuracy"),
        F.avg(F.col("was_right") - is_correct).alias("accuracy_drop"),
    )
    importances = dict(
        zip(FEATURES, model.forest.featureImportances.toArray().tolist())
    )
    ranked_features = sorted(FEATURES, key=lambda name: -importances[name])
    impurity_importance = examples.sparkSession.createDataFrame(
        [
            (name, importances[name], rank)
            for rank, name in enumerate(ranked_features, start=1)
        ],
        "feature string, importance double, importance_rank int",
    )
    return impurity_importance.join(permutation_importance, "feature", "left")


def fit_logistic_baseline(examples: DataFrame) -> DataFrame:
    """Fit an unregularised logistic regression of the target on side, log trade value and their interaction."""
    log_value = F.log("price") + F.log("quantity")
    terms = {
        "is_buy": F.col("is_buy"),
        "log_value": log_value,
        "buy_log_value": F.col("is_buy") * log_value,
    }
    train_df = materialize(
        examples.filter(is_positive("price", "quantity"))
        .withColumns(terms)
        .select("target", *terms)
    )
    weights = [None] * (len(terms) + 1)
    if not train_df.isEmpty():
        # Iteratively reweighted least squares converges in a few passes, whereas gradient methods need dozens.
        regression = GeneralizedLinearRegression(
            labelCol="target", family="binomial", tol=1e-8, maxIter=50
        )
        model = regression.fit(
            VectorAssembler(inputCols=list(terms), outputCol="features").transform(
                train_df
            )
        )
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    coefficients = F.map_from_arrays(
        F.lit(["intercept", *terms]), F.lit(weights).cast("array<double>")
    )
    count_df = train_df.agg(F.count("*").alias("example_count"))
    return count_df.select(
        F.explode(coefficients).alias("term", "coefficient"), "example_count"
    )


def _fit_with_holdout(
    examples: DataFrame, estimator: Forest
) -> tuple[DirectionModel, DataFrame]:
    split = materialize(stratified_split(examples, "line_id", seed=estimator.seed))
    is_test = F.col("split_name") == "test"
    return estimator.fit(split.filter(~is_test)), split.filter(is_test)


def _permute_each_feature(df: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Return one copy of the rows per ``feature``, with that feature's values randomly permuted.

    Rows are hashed into groups of bounded size, and values are rotated by one position within each group.
    """
    row_hash = F.xxhash64(F.lit("shuffle"), F.lit(seed), "line_id")
    window = Window.partitionBy(
        F.pmod(row_hash, F.lit(math.ceil((row_count + 1) / _SHUFFLE_GROUP_ROWS)))
    ).orderBy(row_hash)
    features = F.struct(*FEATURES)
    paired = df.withColumn(
        "other",
        F.coalesce(F.lead(features).over(window), F.first(features).over(window)),
    )
    exploded = paired.withColumn("feature", F.explode(F.lit(list(FEATURES))))
    return exploded.withColumns(
        {
            name: F.when(F.col("feature") == name, F.col(f"other.{name}")).otherwise(
                F.col(name)
            )
            for name in FEATURES
        }
    )
