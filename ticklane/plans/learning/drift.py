"""Measure feature drift between live data and the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import DAY_MS, utc_date
from ticklane.operators.buckets import with_time_bucket
from ticklane.operators.quantiles import equal_frequency_quantiles
from ticklane.plans.learning.labels import ACROSS_SYMBOLS, filter_labellable_trades
from ticklane.schemas import FEATURES

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
_MIN_BIN_PROPORTION = 0.0001


def compute_feature_drift(
    examples: DataFrame, history: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and day. Retrain if it exceeds about 0.25.

    Bin edges are the exact quantiles of the training examples.
    """
    feature_values = examples.unpivot([], list(FEATURES), "feature", "value")
    quantiles = dict(
        equal_frequency_quantiles(
            feature_values, ["feature"], "value", num_bins
        ).collect()
    )
    bin_indices = {
        name: _bin_index(name, quantiles.get(name, [])[:-1]) for name in FEATURES
    }

    def compute_bin_proportions(df: DataFrame, *keys: str) -> DataFrame:
        joint_counts = df.withColumns(bin_indices).groupBy(*keys, *FEATURES).count()
        counts = joint_counts.unpivot(
            [*keys, "count"], list(FEATURES), "feature", "bin_no"
        )
        bin_counts = (
            F.sum(F.when(F.col("bin_no") == index, F.col("count")))
            for index in range(num_bins)
        )
        proportions = (
            F.greatest(bin_count / F.sum("count"), F.lit(_MIN_BIN_PROPORTION))
            for bin_count in bin_counts
        )
        return counts.groupBy(*keys, "feature").agg(
            F.sum("count").alias("row_count"), F.array(*proportions).alias("shares")
        )

    expected = compute_bin_proportions(examples).select(
        "feature", F.col("shares").alias("expected")
    )
    daily = compute_bin_proportions(
        with_time_bucket(filter_labellable_trades(history, ACROSS_SYMBOLS), DAY_MS),
        "bucket_ms",
    ).join(expected, "feature")
    psi = _population_stability_index("shares", "expected").alias("psi")
    return daily.select(
        utc_date("bucket_ms").alias("trade_date"), "feature", "row_count", psi
    )


def _bin_index(feature: str, bin_edges: list[float]) -> Column:
    return sum(((F.col(feature) > edge).cast("int") for edge in bin_edges), F.lit(0))


def _population_stability_index(actual_col: str, expected_col: str) -> Column:
    terms = F.zip_with(
        actual_col,
        expected_col,
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
