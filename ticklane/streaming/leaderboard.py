"""A live leaderboard of each hour's most active symbols."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.functions.epoch import DAY_MS, HOUR_MS, bucket_number
from ticklane.operators.buckets import time_bucket
from ticklane.operators.terms import OTHER, top_per_group
from ticklane.operators.usable import filter_with_symbol_and_time
from ticklane.operators.wire import decode_trades
from ticklane.sources.scratch import materialize
from ticklane.sources.tables import KeyedTable, collect_partition_values
from ticklane.streaming.run import StreamRun


def keep_leaderboard(
    log: DataFrame, output: str, run: StreamRun, size: int = 5
) -> StreamingQuery:
    """Count trades per hour and symbol, and re-rank each hour whose counts changed.

    The leaderboard is keyed by hour and rank, so a symbol that drops out is overwritten by its replacement.
    """
    counts_table = KeyedTable(
        log.sparkSession, f"{output}/counts", ["bucket_ms", "symbol"], slot=_day()
    )
    leaderboard = _leaderboard_table(log.sparkSession, output)

    def process_batch(batch: DataFrame, tag: str) -> None:
        changed_counts = materialize(batch)
        counts_table.upsert(changed_counts, tag)
        affected_partitions = (
            counts_table.read_slots(collect_partition_values(changed_counts, _day()))
            or changed_counts
        )
        counts_to_rank = affected_partitions.join(
            changed_counts.select("bucket_ms").distinct(), "bucket_ms", "left_semi"
        )
        leaderboard.upsert(rank_symbols_by_hour(counts_to_rank, size), tag)

    return run.each_batch(
        filter_with_symbol_and_time(decode_trades(log))
        .groupBy(time_bucket(HOUR_MS), "symbol")
        .count(),
        process_batch,
        "update",
    )


def read_leaderboard(spark: SparkSession, output: str) -> DataFrame:
    """Return the current leaderboard for every hour."""
    return _leaderboard_table(spark, output).read()


def rank_symbols_by_hour(counts: DataFrame, size: int) -> DataFrame:
    """Given one ``count`` per hour and symbol, return each hour's top symbols and one row totalling the rest."""
    top_symbols = top_per_group(
        counts, ["bucket_ms"], [F.desc("count"), "symbol"], size, "activity_rank"
    )
    other_symbols = counts.join(top_symbols, ["bucket_ms", "symbol"], "left_anti")
    other_totals = other_symbols.groupBy("bucket_ms").agg(
        F.lit(OTHER).alias("symbol"),
        F.sum("count").alias("count"),
        F.lit(size + 1).alias("activity_rank"),
    )
    is_other = (F.col("activity_rank") > size).alias("is_other")
    return top_symbols.unionByName(other_totals).select(
        "bucket_ms",
        "activity_rank",
        "symbol",
        is_other,
        F.col("count").alias("trade_count"),
    )


def _leaderboard_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/board", ["bucket_ms", "activity_rank"], slot=_day()
    )


def _day() -> Column:
    return bucket_number("bucket_ms", DAY_MS)
