"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs
only fixed-size Gram matrices summed across partitions. Keeping one matrix per fold gives each
example an out-of-fold score, and those scores are used to fit the isotonic calibration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.llm.frames import with_struct_fields
from ticklane.llm.text_statistics import STATISTICS, text_statistics
from ticklane.llm.texts import to_list_array, make_text_udf
from ticklane.sources.scratch import materialize, scratch_scope

_NUM_FOLDS = 4
_EXAMPLES_PER_TASK = 20_000
# The regression targets are 0 and 1. For calibration, scores are clipped to these limits and binned by this step.
_SCORE_LIMITS, _SCORE_STEP = (-1.0, 2.0), 0.002


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(
            (statistics - self.mean) @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on the features, and the monotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        # Round off floating-point noise in the matrix product, which depends on a row's position in its batch.
        ridge_scores = (self.features(text_statistics(texts)) @ self.weights).round(9)
        return pa.array(
            np.interp(ridge_scores, self.curve_scores, self.curve_probabilities)
        )


def fit_quality(
    examples: DataFrame,
    dimensions: int = 384,
    bandwidth: float = 1.25,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the ``text`` and ``label`` columns of all ``examples`` labeled 0 or 1.

    ``bandwidth`` is the kernel width in standard deviations per statistic. Out-of-distribution text
    has a ridge score near 0 and is treated as low quality. With no examples, every score is 0.5.
    """
    statistics = make_text_udf(_compute_statistics_lists, "array<double>")(
        "text"
    ).alias("statistics")
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold")
    labeled_df = examples.filter(F.col("label").isin(0, 1))
    with scratch_scope(examples.sparkSession):
        train_df = materialize(
            labeled_df.select(statistics, F.col("label").cast("int"), fold)
        )
        features = _sample_fourier_features(train_df, dimensions, bandwidth, seed)
        # Each task emits fixed-size Gram matrices regardless of its row count, so coalesce small partitions.
        train_df = train_df.coalesce(train_df.count() // _EXAMPLES_PER_TASK + 1)
        fold_grams = _compute_gram_matrices(train_df, features)
        total_gram = fold_grams.sum(axis=0)
        oof_weights = np.stack(
            [_solve_ridge(total_gram - fold_gram, ridge) for fold_gram in fold_grams]
        )
        return QualityModel(
            features,
            _solve_ridge(total_gram, ridge),
            *_fit_isotonic(_compute_score_histogram(train_df, features, oof_weights)),
        )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Statistics are computed from the full text alone, so duplicate rows get the same score. Null and
    blank texts are scored on all-zero statistics.
    """
    scored_df = with_struct_fields(
        docs, F.struct(make_text_udf(model.scores, "double")("text").alias("score"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_statistics_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        text_statistics(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )


def _sample_fourier_features(
    train_df: DataFrame, dimensions: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = train_df.agg(
        F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
    ).first()
    mean, stddev = np.nan_to_num(np.array(tuple(moments), float)).round(9)
    rng = np.random.default_rng(seed)
    length_scales = (
        np.where(stddev > 0, stddev, 1) * bandwidth * math.sqrt(len(STATISTICS))
    )
    frequencies = (
        rng.standard_normal((len(STATISTICS), dimensions)) / length_scales[:, None]
    )
    return FourierFeatures(mean, frequencies, rng.uniform(0, 2 * math.pi, dimensions))


def _unpack_batch(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["label"].to_numpy(), batch["fold"].to_numpy()


def _compute_gram_matrices(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label appended as the last column."""
    gram_size = len(features.phases) + 1
    rows, columns = np.triu_indices(gram_size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_grams = np.zeros((_NUM_FOLDS, gram_size, gram_size))
        for batch in batches:
            feature_matrix, labels, folds = _unpack_batch(batch, features)
            augmented = np.column_stack([feature_matrix, labels])
            for fold in range(_NUM_FOLDS):
                partial_grams[fold] += (
                    augmented[folds == fold].T @ augmented[folds == fold]
                )
        upper_triangles = partial_grams[:, *np.triu_indices(gram_size)].ravel()
        yield pa.record_batch(
            {"cell": np.arange(len(upper_triangles)), "value": upper_triangles}
        )

    partial_sums_df = train_df.mapInArrow(sum_partition, "cell long, value double")
    cells = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper_triangles = np.bincount(
        cells["cell"].to_numpy(), cells["value"].to_numpy(), _NUM_FOLDS * len(rows)
    )
    grams = np.zeros((_NUM_FOLDS, gram_size, gram_size))
    grams[:, rows, columns] = grams[:, columns, rows] = upper_triangles.reshape(
        _NUM_FOLDS, -1
    )
    return grams


def _solve_ridge(gram: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + ridge * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _compute_score_histogram(
    train_df: DataFrame, features: FourierFeatures, oof_weights: np.ndarray
) -> np.ndarray:
    """Return the example count, score sum and label sum of each out-of-fold score bin, in ascending score order."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_matrix, labels, folds = _unpack_batch(batch, features)
            scores = (
                (feature_matrix * oof_weights[folds]).sum(axis=1).clip(*_SCORE_LIMITS)
            )
            yield pa.record_batch(
                {"score": np.round(scores / _SCORE_STEP) * _SCORE_STEP, "label": labels}
            )

    score_bins = train_df.mapInArrow(
        score_partition, "score double, label int"
    ).groupBy("score")
    bin_counts = sorted(score_bins.agg(F.count("*"), F.sum("label")).collect())
    return np.array(
        [(count, count * score, positives) for score, count, positives in bin_counts],
        float,
    )


def _fit_isotonic(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in histogram:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, positives = np.array(pools or [(2, 0, 1)], float).T
    return score_sums / counts, positives / counts
