"""Tests for the quality classifier and its components."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from ticklane.llm import quality, queries
from ticklane.llm.quality import FourierFeatures, fit_quality, score_quality
from ticklane.llm.text_statistics import STATISTICS, text_statistics


def make_low_quality_text(seed):
    words = generate_text(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 60][seed % 3]


def make_examples(spark, rows):
    return spark.createDataFrame(rows, "text string, label int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(i, 30 + i), 1) for i in range(120)] + [
        (make_low_quality_text(i), 0) for i in range(60)
    ]
    return fit_quality(make_examples(spark, [*rows, (None, 0), ("unlabelled", None)]))


def test_text_statistics_match_known_values():
    stats, blank_stats = text_statistics(
        pa.array(["Go go go 42!\nGo go go 42!\n", " "])
    )
    stats_by_name = dict(zip(STATISTICS, stats))
    expected = {
        "distinct_words": 3 / 8,
        "distinct_lines": 0.5,
        "commonest_word": 0.5,
        "stuttered": 0.25,
        "short": 0.75,
    }
    assert {name: stats_by_name[name] for name in expected} == expected
    assert not blank_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    features = FourierFeatures(
        np.zeros(3), rng.standard_normal((3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )
    points = rng.standard_normal((5, 3))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features(points) @ features(points).T == pytest.approx(kernel, abs=0.03)


def test_summed_normal_equations_match_full_ridge_fit(spark, model):
    rng = np.random.default_rng(1)
    points = rng.random((50, len(STATISTICS)))
    labels = rng.integers(0, 2, 50)
    rows = [
        (point.tolist(), int(label), i % 4)
        for i, (point, label) in enumerate(zip(points, labels))
    ]
    df = spark.createDataFrame(
        rows, "statistics array<double>, label int, fold long"
    ).repartition(3)
    features = model.features(points)
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]), features.T @ labels
    )
    assert quality._solve_ridge(
        quality._compute_gram_matrices(df, model.features).sum(axis=0), 0.1
    ) == pytest.approx(expected)


def test_isotonic_calibration_pools_adjacent_violators():
    bins = np.array([(2, 0.0, 0), (1, 0.2, 1), (3, 1.8, 1), (2, 2.0, 2)])
    scores, probabilities = quality._fit_isotonic(bins)
    assert scores.tolist() == probabilities.tolist() == [0, 0.5, 1]


def test_classifies_unseen_high_and_low_quality_text(spark, model):
    texts = [
        generate_text("new"),
        generate_text("other", 100),
        make_low_quality_text(300),
        make_low_quality_text(301),
        make_low_quality_text(302),
        generate_text("start") + " | x" * 100_000,
    ]
    assert collect_column_by_id(
        score_quality(documents(spark, texts), model), "predicted"
    ) == [1, 1, 0, 0, 0, 0]


def test_blank_and_duplicate_rows_get_same_score(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (1, None), (None, ""), (2, " \n")]),
        "score",
        "predicted",
    )
    (row,) = (
        score_quality(docs, model)
        .groupBy("score", "predicted", "fields")
        .count()
        .collect()
    )
    assert 0 <= row["score"] < 0.7 and row[1:] == (0, "mine", 4)


def test_handles_empty_inputs(spark, model):
    assert score_quality(documents(spark, []), model).isEmpty()
    assert collect_column_by_id(
        score_quality(
            documents(spark, ["text"]), fit_quality(make_examples(spark, []))
        ),
        "score",
    ) == [0.5]


def test_quality_query_held_out_accuracy(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    held_out = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        held_out.agg(
            F.avg((F.col("quality") == F.col("predicted")).cast("int"))
        ).first()[0]
        > 0.95
    )
