"""Window functions over ordered series that are too large for one task.

``Window.partitionBy("symbol")`` sends all rows of a high-volume symbol to one task, and an unpartitioned
window does so with the entire input. Here each series is split into consecutive blocks instead. The
window runs within each block, and any state needed from other blocks comes from a summary with one
row per block. The results match those of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ticklane.functions.columns import ColumnOrName
from ticklane.functions.epoch import bucket_number
from ticklane.operators.joins import lookup_join
from ticklane.settings import BLOCK_ROWS, BLOCKS_PER_SPLIT, shuffle_partitions
from ticklane.sources.scratch import materialize

_BLOCK_COLUMN = "_block"
_BLOCK_START_COLUMN = "_opens_block"
_OVERLAP_COLUMN = "_borrowed"
_SORT_KEY_COLUMN = "_sort_key"
_BUCKETS_PER_BLOCK = 4_096
_BLOCKS_PER_PARTITION = 32
_MAX_BLOCK_GROWTH = 50
_SAMPLES_PER_BLOCK = 20
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function evaluated over blocks in three steps.

    ``summarize(order)`` aggregates one block, ``carry(summary, blocks)`` computes the state carried
    in from other blocks, and ``finish(carry_in, rows)`` computes the value for each row of the block.
    If ``needs_next_row_only``, the first two steps can be skipped when blocks overlap by one row.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]
    needs_next_row_only: bool = False


def series_row_number() -> BlockWindowFunction:
    """Return the 1-based row number within the series."""
    return BlockWindowFunction(
        lambda order: F.count("*"),
        lambda summary, blocks: F.sum(summary).over(preceding_frame(blocks)),
        lambda carry_in, rows: F.coalesce(carry_in, F.lit(0))
        + F.row_number().over(rows),
    )


def next_value(value: ColumnOrName) -> BlockWindowFunction:
    """Return the next row's value, or null for the last row. Input values must not be null."""
    return BlockWindowFunction(
        lambda order: F.min_by(value, order),
        lambda summary, blocks: F.lead(summary).over(blocks),
        lambda carry_in, rows: F.coalesce(F.lead(value).over(rows), carry_in),
        needs_next_row_only=True,
    )


def previous_value(value: ColumnOrName) -> BlockWindowFunction:
    """Return the previous row's value, or null for the first row. Input values must not be null."""
    return BlockWindowFunction(
        lambda order: F.max_by(value, order),
        lambda summary, blocks: F.lag(summary).over(blocks),
        lambda carry_in, rows: F.coalesce(F.lag(value).over(rows), carry_in),
    )


def running_sum(value: ColumnOrName) -> BlockWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return BlockWindowFunction(
        lambda order: F.sum(value),
        lambda summary, blocks: F.sum(summary).over(preceding_frame(blocks)),
        lambda carry_in, rows: F.coalesce(carry_in, F.lit(0))
        + F.sum(value).over(cumulative_frame(rows)),
    )


def preceding_max(value: ColumnOrName) -> BlockWindowFunction:
    """Return the maximum over all preceding rows, or null for the first row."""
    return BlockWindowFunction(
        lambda order: F.max(value),
        lambda summary, blocks: F.max(summary).over(preceding_frame(blocks)),
        lambda carry_in, rows: F.greatest(
            carry_in, F.max(value).over(preceding_frame(rows))
        ),
    )


class Series:
    """Rows partitioned into series by the non-null ``keys`` and sorted ascending by ``order``.

    ``order`` must be unique within a series, with nulls first, and ``block`` must be non-decreasing
    in that order. The input is read more than once, so materialize it first if it is expensive.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
    ):
        self._rows = rows.withColumn(_BLOCK_COLUMN, block)
        self._columns = [
            name
            for name in rows.columns
            if name not in (_BLOCK_COLUMN, _BLOCK_START_COLUMN)
        ]
        self._order = list(order)
        self._block_keys = [_BLOCK_COLUMN, *keys]
        self._within_block = Window.partitionBy(*self._block_keys).orderBy(*order)
        self._across_blocks = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)

    @classmethod
    def of_buckets(
        cls, rows: DataFrame, keys: Sequence[str], width_ms: int
    ) -> "Series":
        """Build series with at most one row per ``bucket_ms``, so a fixed time range bounds the block size."""
        return cls(
            rows,
            keys,
            ["bucket_ms"],
            bucket_number("bucket_ms", width_ms * _BUCKETS_PER_BLOCK),
        )

    @classmethod
    def of_events(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Build series of any density, split into balanced blocks at sampled values of the full sort key.

        This splits even a burst of duplicates within one millisecond. The boundaries are computed up
        front, so block assignment is deterministic across retries.
        """
        return cls(
            _assign_balanced_blocks(rows, F.struct(*keys, *order)),
            keys,
            order,
            F.col(_BLOCK_COLUMN),
        )

    def measure(self, **window_fns: BlockWindowFunction) -> DataFrame:
        """Add one column per window function, shuffling the rows only once."""
        rows, fns_with_carry = (
            self._rows.withColumn(_OVERLAP_COLUMN, F.lit(False)),
            window_fns,
        )
        if _BLOCK_START_COLUMN in rows.columns:
            fns_with_carry = {
                name: window_fn
                for name, window_fn in window_fns.items()
                if not window_fn.needs_next_row_only
            }
        if len(fns_with_carry) < len(window_fns):
            rows = self._with_next_row_borrowed()
        if fns_with_carry:
            # A hash join on the window's partition keys reuses its shuffle and adds no sort.
            rows = rows.join(
                self._carries(fns_with_carry).hint("shuffle_hash"), self._block_keys
            )
        window_columns = {
            name: window_fn.finish(
                F.col(name) if name in fns_with_carry else F.lit(None),
                self._within_block,
            )
            for name, window_fn in window_fns.items()
        }
        return self._own_rows(rows, window_columns)

    def numbered_in_order(self, output_column: str) -> DataFrame:
        """Add the ``series_row_number`` and sort within and across partitions, shuffling the rows only once."""
        row_number = series_row_number()
        partitioned = lookup_join(
            self._rows, self._carries({output_column: row_number}), self._block_keys
        ).repartitionByRange(_BLOCK_COLUMN)
        sorted_rows = partitioned.sortWithinPartitions(*self._block_keys, *self._order)
        return sorted_rows.select(
            *self._columns,
            row_number.finish(F.col(output_column), self._within_block).alias(
                output_column
            ),
        )

    def look_back(
        self,
        lookback_rows: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns whose frames include at most ``lookback_rows`` preceding rows.

        That many preceding rows are copied into each block as overlap, from as many blocks as needed.
        """
        value_columns = (
            name
            for name in self._columns
            if name not in (*self._block_keys, *self._order)
        )
        descending_window = Window.partitionBy(*self._block_keys).orderBy(
            *map(F.desc, self._order)
        )
        block_tails = (
            self._rows.withColumn("_from_end", F.row_number().over(descending_window))
            .filter(F.col("_from_end") <= lookback_rows)
            .groupBy(*self._block_keys)
            .agg(F.collect_list(F.struct(*self._order, *value_columns)).alias("tail"))
        )
        preceding_tails = F.flatten(
            F.collect_list("tail").over(
                self._across_blocks.rowsBetween(-lookback_rows, -1)
            )
        )
        overlap_by_block = block_tails.withColumn(
            "nearest",
            F.slice(F.sort_array(preceding_tails, asc=False), 1, lookback_rows),
        )
        overlap_rows = overlap_by_block.select(
            *self._block_keys, F.inline("nearest"), F.lit(True).alias(_OVERLAP_COLUMN)
        )
        original_rows = self._rows.select(
            _BLOCK_COLUMN, *self._columns, F.lit(False).alias(_OVERLAP_COLUMN)
        )
        return self._own_rows(
            original_rows.unionByName(overlap_rows), build_columns(self._within_block)
        )

    def _carries(self, window_fns: dict[str, BlockWindowFunction]) -> DataFrame:
        """Return one row per block, with the state carried in from other blocks for each window function."""
        order = F.struct(*self._order)
        summaries = self._rows.groupBy(*self._block_keys).agg(
            *(
                window_fn.summarize(order).alias(name)
                for name, window_fn in window_fns.items()
            )
        )
        return summaries.withColumns(
            {
                name: window_fn.carry(F.col(name), self._across_blocks)
                for name, window_fn in window_fns.items()
            }
        )

    def _with_next_row_borrowed(self) -> DataFrame:
        """Copy each block's first row into the previous block. It is the sampled boundary, so no extra pass is needed."""
        is_overlap = F.explode(
            F.when(F.col(_BLOCK_START_COLUMN), F.lit([False, True])).otherwise(
                F.lit([False])
            )
        )
        return self._rows.withColumn(_OVERLAP_COLUMN, is_overlap).withColumn(
            _BLOCK_COLUMN, F.col(_BLOCK_COLUMN) - F.col(_OVERLAP_COLUMN).cast("int")
        )

    def _own_rows(
        self, rows: DataFrame, window_columns: dict[str, Column]
    ) -> DataFrame:
        return (
            rows.withColumns(window_columns)
            .filter(~F.col(_OVERLAP_COLUMN))
            .select(*self._columns, *window_columns)
        )


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _assign_balanced_blocks(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Assign rows to blocks: consecutive sort key ranges with roughly equal row counts.

    Blocks grow beyond ``BLOCK_ROWS`` once every task has enough of them, but only up to a limit. If that
    requires more than ``BLOCKS_PER_SPLIT`` blocks, each block is split again.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    blocks_per_split = BLOCKS_PER_SPLIT.of(spark)
    max_blocks = row_count // BLOCK_ROWS.of(spark)
    target_blocks = max(
        min(max_blocks, shuffle_partitions(spark) * _BLOCKS_PER_PARTITION),
        max_blocks // _MAX_BLOCK_GROWTH,
    )
    with_blocks = rows.withColumns(
        {
            _SORT_KEY_COLUMN: sort_key,
            _BLOCK_COLUMN: F.lit(0),
            _BLOCK_START_COLUMN: F.lit(False),
        }
    )
    num_blocks = 1
    while 2 * num_blocks <= target_blocks:
        split_fn = _split_all_rows if num_blocks == 1 else _split_each_block
        num_blocks = min(num_blocks * blocks_per_split, target_blocks)
        samples_per_block = min(_SAMPLES_PER_BLOCK, row_count // num_blocks)
        with_blocks = split_fn(
            with_blocks, num_blocks * samples_per_block / row_count, samples_per_block
        )
    return with_blocks.drop(_SORT_KEY_COLUMN)


def _split_all_rows(rows: DataFrame, fraction: float, per_block: int) -> DataFrame:
    """Split the rows at sampled keys, which are embedded in the query plan as a constant array."""
    key_type = rows.schema[_SORT_KEY_COLUMN].dataType
    # The keys are serialized as JSON, which would corrupt a string that is not valid UTF-8.
    survives_round_trip = F.from_json(
        F.to_json(_SORT_KEY_COLUMN, _MICROSECOND_TIMESTAMP_OPTIONS),
        key_type,
        _MICROSECOND_TIMESTAMP_OPTIONS,
    ) == F.col(_SORT_KEY_COLUMN)
    boundaries = (
        rows.select(_SORT_KEY_COLUMN)
        .sample(fraction, seed=0)
        .filter(survives_round_trip)
        .agg(_block_boundaries(per_block))
    )
    boundaries_json, num_boundaries = boundaries.select(
        F.to_json("_cuts", _MICROSECOND_TIMESTAMP_OPTIONS), F.size("_cuts")
    ).first()
    return _assign_blocks_by_boundary(
        rows,
        F.from_json(
            F.lit(boundaries_json), ArrayType(key_type), _MICROSECOND_TIMESTAMP_OPTIONS
        ),
        num_boundaries,
    )


def _split_each_block(rows: DataFrame, fraction: float, per_block: int) -> DataFrame:
    """Split each block at keys sampled within it, and number all the new blocks consecutively."""
    # A block's first row is not a new boundary, but including it ensures every block appears in the sample.
    sample = rows.filter((F.rand(1) < fraction) | F.col(_BLOCK_START_COLUMN))
    candidates = sample.withColumn(
        _SORT_KEY_COLUMN, F.when(~F.col(_BLOCK_START_COLUMN), F.col(_SORT_KEY_COLUMN))
    )
    boundaries = materialize(
        candidates.groupBy(_BLOCK_COLUMN).agg(_block_boundaries(per_block))
    )
    num_preceding_boundaries = F.coalesce(
        F.sum(F.size("_cuts")).over(preceding_frame(Window.orderBy(_BLOCK_COLUMN))),
        F.lit(0),
    )
    block_offsets = boundaries.select(
        _BLOCK_COLUMN, (F.col(_BLOCK_COLUMN) + num_preceding_boundaries).alias("_first")
    )
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0] or 0
    with_sub_blocks = _assign_blocks_by_boundary(
        lookup_join(
            rows, boundaries.join(block_offsets, _BLOCK_COLUMN), [_BLOCK_COLUMN], "left"
        ),
        F.col("_cuts"),
        max_boundaries,
    )
    return with_sub_blocks.withColumn(
        _BLOCK_COLUMN, F.col(_BLOCK_COLUMN) + F.coalesce("_first", F.lit(0))
    ).drop("_cuts", "_first")


def _block_boundaries(per_block: int) -> Column:
    sampled_keys = F.sort_array(F.collect_set(_SORT_KEY_COLUMN))
    return F.filter(sampled_keys, lambda _, index: (index + 1) % per_block == 0).alias(
        "_cuts"
    )


def _assign_blocks_by_boundary(
    rows: DataFrame, boundaries: Column, max_boundaries: int
) -> DataFrame:
    """Set the block to the number of boundaries at or below the key, using a binary search unrolled for codegen."""
    block = F.col(_BLOCK_COLUMN)
    sort_key = F.col(_SORT_KEY_COLUMN)
    with_blocks = rows.withColumn(_BLOCK_COLUMN, F.lit(0))
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        reaches_boundary = F.get(boundaries, block + (step - 1)) <= sort_key
        with_blocks = with_blocks.withColumn(
            _BLOCK_COLUMN, block + F.when(reaches_boundary, step).otherwise(0)
        )
    return with_blocks.withColumn(
        _BLOCK_START_COLUMN,
        F.col(_BLOCK_START_COLUMN) | F.get(boundaries, block - 1).eqNullSafe(sort_key),
    )
