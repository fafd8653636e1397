"""Exact medians and percentiles for groups of any size.

Spark's ``median`` collects a whole group in one task's memory. Here only groups within
``settings.QUANTILE_ROWS`` are sorted directly. For a larger group, histograms built by ordinary
partial aggregation narrow down the target ranks, and only the few values around them are sorted.
Each histogram splits the remaining value range into thousands of bins; one or two passes are usually enough.

Keys must not be null and values must be finite. The input is read more than once, so materialize it
first if it is expensive. If present, ``FREQUENCY_COLUMN`` is the number of identical rows that each row represents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklane.operators.joins import lookup_join, materialize_lookup
from ticklane.settings import QUANTILE_ROWS

FREQUENCY_COLUMN = "_copies"

# Maps a group's size to a 1-based rank within the group.
RankFunction = Callable[[Column], Column]
# Maps a group's size to an array of ranks.
_RankArrayFunction = Callable[[Column], Column]

# The first histogram's bins are 0.05% wide, and start below the logarithm of the smallest double.
_BINS_PER_LOG_UNIT = 2_048
_LOWEST_LOG = -746
_BINS_PER_SPAN = 4_096


def nearest_rank(numerator: int | Column, denominator: int) -> RankFunction:
    """Return a function that computes the rank ``ceil(n * numerator / denominator)`` in exact integer arithmetic."""
    return lambda size: F.call_function(
        "div", size * numerator + (denominator - 1), F.lit(denominator)
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str,
    total_rows: int | None = None,
) -> DataFrame:
    """Return ``row_count`` and the median per group, averaging the two middle values of an even-sized group."""
    lower_rank = nearest_rank(1, 2)
    rank_fns = {"lower": lower_rank, "upper": lambda size: lower_rank(size + 1)}
    lower, upper = F.col("lower"), F.col("upper")
    median = F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
    return values_at_ranks(df, keys, value_column, rank_fns, total_rows).select(
        *keys, "row_count", median.alias(output_column)
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rank_fns: Mapping[str, RankFunction],
    total_rows: int | None = None,
) -> DataFrame:
    """Return ``row_count`` and the value at each named rank per group, ranking in ascending order.

    An out-of-range rank gives null. Passing ``total_rows``, if known, may save a pass over the data.
    """
    ranked_values = _select_ranked_values(
        df,
        keys,
        value_column,
        lambda size: F.array(*(rank_fn(size) for rank_fn in rank_fns.values())),
        total_rows,
    )
    rank_columns = (
        F.max(F.col("_found")[index]).alias(name) for index, name in enumerate(rank_fns)
    )
    return ranked_values.groupBy(*keys).agg(
        F.max("_total").alias("row_count"), *rank_columns
    )


def equal_frequency_quantiles(
    df: DataFrame, keys: Sequence[str], value_column: str, num_bins: int
) -> DataFrame:
    """Return ``quantiles`` per group: the largest value in each of ``num_bins`` equal-frequency bins, ascending."""

    def boundary_ranks(size: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(num_bins)),
            lambda bin_number: nearest_rank(bin_number, num_bins)(size),
        )

    sorted_quantiles = F.sort_array(
        F.array_compact(F.flatten(F.collect_list("_found")))
    )
    return (
        _select_ranked_values(df, keys, value_column, boundary_ranks)
        .groupBy(*keys)
        .agg(sorted_quantiles.alias("quantiles"))
    )


def _select_ranked_values(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks_fn: _RankArrayFunction,
    total_rows: int | None = None,
) -> DataFrame:
    """Return at most one row per group and rank. ``_found`` has an element per rank, populated in one of those rows."""
    row_limit = QUANTILE_ROWS.of(df.sparkSession)
    values = df.select(
        *keys,
        F.col(value_column).alias("_value"),
        *({FREQUENCY_COLUMN} & set(df.columns)),
    )
    large_groups = (
        None
        if total_rows is not None and total_rows <= row_limit
        else _find_large_groups(values, keys, row_limit)
    )
    if large_groups is None:
        runs = _sort_small_groups(values, keys).withColumns(
            {"_below": F.lit(0), "_total": F.col("_size")}
        )
    else:
        runs = _build_sorted_runs(
            values,
            keys,
            _find_rank_spans(values, keys, large_groups, ranks_fn, row_limit),
        )

    def value_at_rank(rank: Column) -> Column:
        rank_in_run = rank - F.col("_below")
        # A constant run stores its value once, regardless of its row count.
        index = F.least(rank_in_run, F.size("_sorted")) - 1
        return F.when(
            rank_in_run.between(1, F.col("_size")), F.get("_sorted", index.cast("int"))
        )

    return runs.select(
        *keys,
        "_total",
        F.transform(ranks_fn(F.col("_total")), value_at_rank).alias("_found"),
    )


def _find_large_groups(
    values: DataFrame, keys: Sequence[str], row_limit: int
) -> DataFrame | None:
    large_groups = materialize_lookup(
        values.groupBy(*keys)
        .agg(_weighted_count(values))
        .filter(F.col("_size") > row_limit)
        .select(*keys)
    )
    return None if large_groups.isEmpty() else large_groups


def _sort_small_groups(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort the values of groups already known to be within the row limit."""
    if FREQUENCY_COLUMN in values.columns:
        collected_values = F.flatten(
            F.collect_list(
                F.array_repeat("_value", F.col(FREQUENCY_COLUMN).cast("int"))
            )
        )
    else:
        collected_values = F.collect_list("_value")
    return values.groupBy(*keys).agg(
        F.sort_array(collected_values).alias("_sorted"), _weighted_count(values)
    )


def _build_sorted_runs(
    values: DataFrame, keys: Sequence[str], spans: DataFrame
) -> DataFrame:
    """Build one sorted run for each small group and for each span of a large group."""
    is_constant = F.col("_low") == F.col("_high")
    values_to_sort = lookup_join(values, spans, keys, "left").filter(
        F.col("_low").isNull() | (_in_span() & ~is_constant)
    )
    runs = _sort_small_groups(values_to_sort, [*keys, "_below", "_total"]).withColumns(
        {
            "_below": F.coalesce("_below", F.lit(0)),
            "_total": F.coalesce("_total", "_size"),
        }
    )
    constant_runs = (
        spans.filter(is_constant)
        .withColumn("_sorted", F.array("_low"))
        .drop("_low", "_high")
    )
    return runs.unionByName(constant_runs)


def _find_rank_spans(
    values: DataFrame,
    keys: Sequence[str],
    large_groups: DataFrame,
    ranks_fn: _RankArrayFunction,
    row_limit: int,
) -> DataFrame:
    """For each large group, find disjoint value spans that contain its target ranks and are cheap to sort.

    A span ranges from ``_low`` to ``_high`` and contains ``_size`` of the group's ``_total`` values.
    ``_below`` is the number of values smaller than ``_low``.
    """
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    # Prices span many orders of magnitude, so the first bins are logarithmic.
    log_magnitude = F.coalesce(
        F.log(F.abs(value.cast("double"))) - _LOWEST_LOG, F.lit(0.0)
    )
    scaled_value = F.signum(value) * log_magnitude * _BINS_PER_LOG_UNIT
    bins = _build_histogram(
        lookup_join(values, large_groups, keys, "left_semi"), keys, scaled_value
    )
    group_counts = {
        "_below": F.lit(0),
        "_total": F.sum("_size").over(Window.partitionBy(*keys)),
    }
    spans = materialize_lookup(
        _filter_bins_by_rank(bins.withColumns(group_counts), keys, ranks_fn)
    )

    needs_split = (F.col("_size") > row_limit) & (low < high)
    while not spans.filter(needs_split).isEmpty():
        span_values = lookup_join(values, spans.filter(needs_split), keys).filter(
            _in_span()
        )
        bins = _build_histogram(
            span_values,
            [*keys, "_below", "_total"],
            (value - low) / (high - low) * _BINS_PER_SPAN,
        )
        spans = materialize_lookup(
            spans.filter(~needs_split).unionByName(
                _filter_bins_by_rank(bins, keys, ranks_fn)
            )
        )
    return spans


def _build_histogram(
    values: DataFrame, keys: Sequence[str], scaled_value: Column
) -> DataFrame:
    bins = values.groupBy(*keys, F.floor(scaled_value).alias("_bin"))
    return bins.agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        _weighted_count(values),
    ).drop("_bin")


def _filter_bins_by_rank(
    bins: DataFrame, keys: Sequence[str], ranks_fn: _RankArrayFunction
) -> DataFrame:
    rows_below = F.col("_below")
    bin_size = F.col("_size")
    group_size = F.col("_total")

    def contains_rank(rank: Column) -> Column:
        # Clamp an out-of-range rank to the nearest bin; a group with no bins would be treated as small.
        return F.least(F.greatest(rank, F.lit(1)), group_size).between(
            rows_below + 1, rows_below + bin_size
        )

    span_window = Window.partitionBy(*keys, "_below").orderBy("_low")
    bins_with_offsets = bins.withColumn(
        "_below", rows_below + F.sum(bin_size).over(span_window) - bin_size
    )
    return bins_with_offsets.filter(F.exists(ranks_fn(group_size), contains_rank))


def _weighted_count(values: DataFrame) -> Column:
    return (
        F.sum(FREQUENCY_COLUMN) if FREQUENCY_COLUMN in values.columns else F.count("*")
    ).alias("_size")


def _in_span() -> Column:
    return F.col("_value").between(F.col("_low"), F.col("_high"))
