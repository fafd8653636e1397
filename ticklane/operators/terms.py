"""Terms aggregations: group by a string column, keep the top N values and combine the rest as "Other".

If present, ``FREQUENCY_COLUMN`` is the number of identical rows that each row represents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName
from ticklane.functions.numbers import is_finite
from ticklane.functions.trades import all_not_null
from ticklane.operators.joins import materialize_lookup
from ticklane.operators.quantiles import FREQUENCY_COLUMN, exact_median
from ticklane.settings import QUANTILE_ROWS
from ticklane.sources.scratch import materialize

OTHER = "Other"

# The approximate median has a relative rank error of 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000


class PartialAggregate(NamedTuple):
    """Rows reduced to what a metric needs, and a function that rolls them up to any coarser grain."""

    rows: DataFrame
    combine: Callable[[DataFrame, Sequence[str]], DataFrame]
    combines_in_one_pass: bool = True


@dataclass(frozen=True)
class Count:
    """The number of rows."""

    name: str = "trade_count"

    def reduce(self, df: DataFrame, keys: Sequence[str]) -> PartialAggregate:
        """Count rows once at the finest grain needed; counts are additive, so they can be rolled up."""
        counts = (
            df.filter(all_not_null(*keys))
            .groupBy(*keys)
            .agg(_row_count(df).alias(self.name))
        )
        return PartialAggregate(
            counts,
            lambda partials, group_keys: partials.groupBy(*group_keys).agg(
                F.sum(self.name).alias(self.name)
            ),
        )


@dataclass(frozen=True)
class Median:
    """The median of a field's finite values, either exact or approximated with a one-pass sketch.

    ``most_rows`` is an optional upper bound on the row count. Providing it avoids counting the rows.
    """

    field: str
    exact: bool = True
    most_rows: int | None = None

    @property
    def name(self) -> str:
        return f"median_{self.field}"

    def reduce(self, df: DataFrame, keys: Sequence[str]) -> PartialAggregate:
        """Retain every value, since partial medians cannot be merged.

        Prices and quantities are multiples of a tick size, so they repeat often. For the exact median,
        they are aggregated into a count per value in one pass, and the selection reads only those counts.
        """
        values = df.filter(all_not_null(*keys) & is_finite(self.field))
        if not self.exact:
            approx_median = F.percentile_approx(self.field, 0.5, MEDIAN_ACCURACY).alias(
                self.name
            )
            return PartialAggregate(
                values.select(*keys, self.field),
                lambda partials, group_keys: partials.groupBy(*group_keys).agg(
                    approx_median
                ),
            )
        total_rows = (
            values.agg(_row_count(values)).first()[0]
            if self.most_rows is None
            else self.most_rows
        )
        value_counts = deduplicate_with_counts(values, *keys, self.field)
        is_small = total_rows <= QUANTILE_ROWS.of(df.sparkSession)
        return PartialAggregate(
            value_counts if is_small else materialize(value_counts),
            lambda partials, group_keys: exact_median(
                partials, group_keys, self.field, self.name, total_rows
            ).drop("row_count"),
            combines_in_one_pass=is_small,
        )


Metric = Count | Median


def deduplicate_with_counts(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row counts in ``FREQUENCY_COLUMN``."""
    return df.groupBy(*columns).agg(_row_count(df).alias(FREQUENCY_COLUMN))


def aggregate(df: DataFrame, keys: Sequence[str], metric: Metric) -> DataFrame:
    """Compute the metric for each combination of keys, excluding rows with a null key."""
    partial_aggregate = metric.reduce(df, keys)
    return partial_aggregate.combine(partial_aggregate.rows, keys)


def top_terms(scores: DataFrame, key: str, score_column: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-scoring rows with their ``term_rank``, breaking ties by ascending key."""
    order = (F.desc(score_column), F.asc(key))
    return (
        scores.orderBy(*order)
        .limit(top_n)
        .withColumn("term_rank", F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    top_n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``top_n`` rows per group, ranked from 1. Each task applies the limit before the shuffle."""
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_column) <= top_n)


def top_and_other(
    df: DataFrame, key: str, metric: Metric, top_n: int, inner: Sequence[str] = ()
) -> DataFrame:
    """Compute the metric for the ``top_n`` values of a key, and for an "Other" bucket of all remaining rows.

    The top values are selected over all rows and then broken down by the ``inner`` keys. The "Other"
    bucket's metric is computed from its rows, its rank is ``top_n + 1``, and ``is_other`` distinguishes
    it from an actual key value of "Other".
    """
    partials, combine, combines_in_one_pass = metric.reduce(df, [key, *inner])
    top_keys = top_terms(combine(partials, [key]), key, metric.name, top_n).select(
        key, "term_rank"
    )
    if not combines_in_one_pass:
        top_keys = materialize_lookup(top_keys)
    is_other = F.col("term_rank").isNull()
    # The broadcast side has at most `top_n` rows.
    bucketed = partials.join(F.broadcast(top_keys), key, "left").withColumns(
        {
            key: F.when(is_other, OTHER).otherwise(F.col(key)),
            "is_other": is_other,
            "term_rank": F.coalesce("term_rank", F.lit(top_n + 1)),
        }
    )
    return combine(bucketed, [*inner, "term_rank", key, "is_other"])


def with_percent_of_total(
    groups: DataFrame, count_column: str, output_column: str = "pct"
) -> DataFrame:
    """Add each group's percentage of the total. Intended for the small number of groups shown in a chart."""
    return groups.withColumn(
        output_column,
        100.0 * F.col(count_column) / F.sum(count_column).over(Window.partitionBy()),
    )


def _row_count(df: DataFrame) -> Column:
    return (
        F.coalesce(F.sum(FREQUENCY_COLUMN), F.lit(0))
        if FREQUENCY_COLUMN in df.columns
        else F.count("*")
    )
