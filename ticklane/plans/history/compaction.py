"""Compact the small files written by a streaming sink into a few files per date partition."""

import math
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.epoch import DAY_MS, iso_date
from ticklane.operators.buckets import time_bucket
from ticklane.sources.commits import COMMIT_COLUMN, CommitMode
from ticklane.sources.files import escape_glob
from ticklane.sources.history import history_table

UNDATED = "undated"
MAX_ROWS_PER_FILE = 1_000_000

# Target this fraction of the row limit so that an uneven hash distribution does not create extra files.
_FILL_FACTOR = 0.9


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted files do not match the originals."""


def trade_day() -> Column:
    """Return ``trade_date`` as a string, or ``undated`` if it is null."""
    return F.coalesce(F.col("trade_date").cast("string"), F.lit(UNDATED))


def compact_history(
    spark: SparkSession,
    path: str,
    file_rows: int = MAX_ROWS_PER_FILE,
    files_per_commit: int = 20_000,
) -> list[str]:
    """Compact date partitions that have more files than their row count requires, and return their dates.

    Partitions are replaced in batches, each in a single commit after its row counts are validated.
    An interrupted compaction therefore loses no data, and the next run resumes where it stopped.
    Other partitions are unchanged, and a stream can append concurrently.
    """
    history = history_table(spark, path)
    commits = history.live_commits()
    rows = history.scan(commits).drop(COMMIT_COLUMN)
    file_stats = (
        rows.withColumn("file", F.input_file_name())
        .groupBy(trade_day().alias("day"), "file")
        .count()
    )
    day_stats = sorted(
        file_stats.groupBy("day").agg(F.sum("count"), F.count("*")).collect()
    )
    row_counts = {day: row_count for day, row_count, _ in day_stats}
    target_file_counts = {
        day: math.ceil(row_count / (file_rows * _FILL_FACTOR))
        for day, row_count in row_counts.items()
    }
    days_to_compact = [
        day for day, _, file_count in day_stats if file_count > target_file_counts[day]
    ]

    file_offsets = dict(
        zip(
            days_to_compact,
            accumulate((target_file_counts[day] for day in days_to_compact), initial=0),
        )
    )
    for _, batch_days in groupby(
        days_to_compact, lambda day: file_offsets[day] // files_per_commit
    ):
        files_per_day = {day: target_file_counts[day] for day in batch_days}
        with history.commit(
            CommitMode.REPLACE_PARTITIONS, rewriting=commits[-1]
        ) as commit_dir:
            history.write_files(
                _deal_into_files(rows, files_per_day), commit_dir, file_rows
            )
            compacted = (
                spark.read.schema(rows.schema)
                .option("basePath", commit_dir)
                .parquet(escape_glob(commit_dir))
            )
            _check_row_counts(
                compacted, {day: row_counts[day] for day in files_per_day}
            )
    return days_to_compact


def describe_days(history: DataFrame) -> DataFrame:
    """Return the row count, symbol count and record ID range per day. Compaction must preserve these."""
    day_stats = history.groupBy(time_bucket(DAY_MS)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )
    return day_stats.select(
        F.coalesce(iso_date("bucket_ms"), F.lit(UNDATED)).alias("trade_day"), "*"
    ).drop("bucket_ms")


def _check_row_counts(compacted: DataFrame, expected: dict[str, int]) -> None:
    actual = dict(compacted.groupBy(trade_day()).count().collect())
    if actual != expected:
        raise CompactionError(
            f"Expected {expected} rows per day but wrote {actual}; those days are unchanged"
        )


def _deal_into_files(rows: DataFrame, files_per_day: dict[str, int]) -> DataFrame:
    """Repartition into one Spark partition per output file, so that large days are written in parallel."""
    file_offsets = dict(
        zip(files_per_day, accumulate(files_per_day.values(), initial=0))
    )
    partition_id = _lookup_by_day(file_offsets) + F.pmod(
        F.hash(*rows.columns), _lookup_by_day(files_per_day)
    )
    repartitioned = rows.filter(trade_day().isin(*files_per_day)).repartitionById(
        sum(files_per_day.values()), partition_id
    )
    return repartitioned.sortWithinPartitions("trade_date", "original_time")


def _lookup_by_day(values_by_day: dict[str, int]) -> Column:
    return F.map_from_arrays(
        F.lit(list(values_by_day)), F.lit(list(values_by_day.values()))
    )[trade_day()]
