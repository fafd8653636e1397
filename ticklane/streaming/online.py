"""An online price direction model that scores each trade from the live log before training on it.

For each side, a least-squares linear regression predicts the probability of a price rise from the logarithm
of the trade's value. The fit depends only on five sufficient statistics, so training is an aggregation and
is exact at any scale. A trade's label comes from its symbol's next price by trade time. It is known once both
trades have arrived and takes effect in the following period of log time, so a trade's own and later labels
never leak into its score. If a late trade falls between the two, the old label is retracted and replaced.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.functions.epoch import MINUTE_MS, bucket_start
from ticklane.functions.numbers import is_positive
from ticklane.functions.trades import buy_flag
from ticklane.operators.joins import lookup_join
from ticklane.operators.series import Series, running_sum
from ticklane.sources.scratch import materialize
from ticklane.sources.tables import Table, union_existing
from ticklane.streaming.labels import LiveLabels, extract_labellable_trades
from ticklane.streaming.run import StreamRun

_SUM_COLUMNS = ("n", "x", "y", "xx", "xy")
# Pseudo-observations with no trend, which regularize the fit while there are few training examples.
_PRIOR_WEIGHT = 2.0


@dataclass(frozen=True)
class OnlineLearner:
    """Maintains the ``scores`` and ``outcomes/labels`` tables and their state under one output path."""

    spark: SparkSession
    output: str
    period_ms: int = 10 * MINUTE_MS

    def start(self, log: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that scores the labellable trades in a log stream and trains on them."""
        return run.each_batch(extract_labellable_trades(log), self._update)

    def read(self) -> DataFrame:
        """Return each trade's score, the number of training examples used and, once known, its ``target``."""
        targets = self._labels.read().select("message_id", "target")
        return self._table("scores").read().join(targets, "message_id", "left")

    @property
    def _labels(self) -> LiveLabels:
        return LiveLabels(self.spark, f"{self.output}/outcomes")

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.output}/{name}")

    def _period(self, time_column: str) -> Column:
        return bucket_start(F.unix_millis(time_column), self.period_ms)

    def _update(self, batch: DataFrame, tag: str) -> None:
        new_trades = materialize(batch)
        changed_labels = self._labels.update(new_trades, tag)
        retracted_labels = self._labels.replaced_by(changed_labels, tag)
        term_deltas = union_existing(
            self._terms(changed_labels, 1.0),
            None if retracted_labels is None else self._terms(retracted_labels, -1.0),
        )
        features = _with_log_value(new_trades).withColumns(
            {"is_buy": buy_flag(), "bucket_ms": self._period("logged_at")}
        )
        features_with_sums = lookup_join(
            features,
            self._learn(features.select("is_buy", "bucket_ms"), term_deltas, tag),
            ["is_buy", "bucket_ms"],
        )
        probability = _rise_probability()
        scores = features_with_sums.select(
            "message_id",
            "symbol",
            "bucket_ms",
            F.col("n").cast("bigint").alias("learned_count"),
            probability.alias("probability"),
            (probability > 0.5).cast("int").alias("prediction"),
        )
        self._table("scores").append(scores, tag)

    def _terms(self, labels: DataFrame, weight: float) -> DataFrame:
        """Return each label's signed contribution to the sums, effective from the period after it became known."""
        x, y = F.col("log_value"), F.col("target")
        terms = (
            (term * weight).alias(name)
            for name, term in zip(_SUM_COLUMNS, (F.lit(1), x, y, x * x, x * y))
        )
        effective_period = (self._period("known_at") + self.period_ms).alias(
            "bucket_ms"
        )
        return _with_log_value(labels).select("is_buy", effective_period, *terms)

    def _learn(
        self, scoring_periods: DataFrame, term_deltas: DataFrame, tag: str
    ) -> DataFrame:
        """Update the state and return, per side and scoring period, the sums over all labels known before it."""
        state_table = self._table("sums")
        period_sums = materialize(
            _sum_regression_terms(
                union_existing(
                    term_deltas, scoring_periods, state_table.read_before(tag)
                )
            )
        )

        # Future trades cannot belong to a period before the latest, so earlier periods are merged into it.
        latest_period = scoring_periods.agg(F.max("bucket_ms")).scalar()
        state_table.replace(
            _sum_regression_terms(
                period_sums.withColumn(
                    "bucket_ms", F.greatest("bucket_ms", latest_period)
                )
            ),
            tag,
        )

        running_sum_exprs = {
            f"total_{name}": running_sum(name) for name in _SUM_COLUMNS
        }
        cumulative_sums = Series.of_buckets(
            period_sums, ["is_buy"], self.period_ms
        ).measure(**running_sum_exprs)
        return cumulative_sums.select(
            "is_buy",
            "bucket_ms",
            *(F.col(f"total_{name}").alias(name) for name in _SUM_COLUMNS),
        )


def _with_log_value(trades: DataFrame) -> DataFrame:
    return trades.filter(is_positive("price", "quantity")).withColumn(
        "log_value", F.log("price") + F.log("quantity")
    )


def _sum_regression_terms(terms: DataFrame) -> DataFrame:
    sums = (F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in _SUM_COLUMNS)
    return terms.groupBy("is_buy", "bucket_ms").agg(*sums)


def _rise_probability() -> Column:
    n, sum_x, sum_y, sum_xx, sum_xy = map(F.col, _SUM_COLUMNS)
    mean_x = sum_x / F.greatest(n, F.lit(1.0))
    slope = (sum_xy - mean_x * sum_y) / (sum_xx - mean_x * sum_x + _PRIOR_WEIGHT)
    probability = (sum_y + _PRIOR_WEIGHT / 2) / (n + _PRIOR_WEIGHT) + slope * (
        F.col("log_value") - mean_x
    )
    return F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0))
