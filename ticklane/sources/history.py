"""Read and write trade history, partitioned by trade date or by index name."""

import math
import re
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.epoch import CALENDAR_END_MS, CALENDAR_START_MS, utc_date
from ticklane.sources import files
from ticklane.sources.commits import COMMIT_COLUMN
from ticklane.sources.tables import Table, union_existing

_INDEX_FOLDER = "index"
# Prevents an empty index name from being written to Spark's default partition for nulls.
_INDEX_PREFIX = "name-"


def history_table(spark: SparkSession, path: str) -> Table:
    """Return a history table partitioned by UTC trade date. Null dates get their own partition."""
    return Table(spark, path, partition="trade_date")


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add the ``trade_date`` partition column, the UTC date of the trade."""
    return trades.withColumn("trade_date", utc_date("original_time"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history table written by this library, or plain Parquet files with the same schema.

    History ingested from the log has no ``record_id`` or ``index_name``; these default to the
    message id and the directory name.
    """
    table = history_table(spark, path)
    history = table.read() if table.exists() else spark.read.parquet(path)
    defaults = {
        "record_id": F.col("message_id"),
        "index_name": F.lit(path.rstrip("/").rsplit("/", 1)[-1]),
    }
    return history.withColumns(
        {name: value for name, value in defaults.items() if name not in history.columns}
    )


def read_histories(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Union all history tables in a directory whose names match a glob pattern."""
    paths = files.glob(spark, folder, pattern)
    if not paths:
        raise FileNotFoundError(f"No history in {folder} matches {pattern}")
    return union_existing(*(read_history(spark, path) for path in paths))


def filter_time_range(
    history: DataFrame,
    start_ms: int | None = None,
    end_ms: int | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Filter to trade times in ``[start_ms, end_ms)``. Rows with a null trade time are always dropped.

    If ``trade_date`` is present, the range is also applied to it to enable partition pruning.
    """
    df = history.filter(F.col("original_time").isNotNull())
    if start_ms is not None:
        df = df.filter(F.col("original_time") >= start_ms)
    if end_ms is not None:
        df = df.filter(F.col("original_time") < end_ms)
    if "trade_date" in history.columns:
        df = df.filter(_date_partition_filter(start_ms, end_ms))
    return df if condition is None else df.filter(condition)


def write_indexes(history: DataFrame, path: str) -> None:
    """Write each ``index_name`` to its own Parquet partition in a single pass."""
    partition_value = F.concat(F.lit(_INDEX_PREFIX), F.url_encode("index_name"))
    Table(history.sparkSession, path, _INDEX_FOLDER).replace(
        history.withColumn(_INDEX_FOLDER, partition_value)
    )


def read_indexes(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the indexes whose full name matches ``pattern``, where ``*`` is a wildcard.

    Each call matches the pattern against directory names, so files in other indexes are never listed.
    """
    name_regex = re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)
    table = Table(spark, path, _INDEX_FOLDER)
    commits = table.live_commits()
    folders = [
        folder
        for folder in table.live_folders(commits)
        if name_regex.fullmatch(_parse_index_name(folder))
    ]
    return table.scan(commits, folders).drop(COMMIT_COLUMN, _INDEX_FOLDER)


def _parse_index_name(folder: str) -> str:
    # Decode twice: Spark escapes the URL-encoded name again when it creates the partition directory.
    return unquote_plus(unquote(folder.rsplit("=", 1)[1])).removeprefix(_INDEX_PREFIX)


def _date_partition_filter(start_ms: int | None, end_ms: int | None) -> Column:
    bounds = [
        -math.inf if start_ms is None else start_ms,
        math.inf if end_ms is None else end_ms - 1,
    ]
    clamped_bounds = [
        min(max(bound, CALENDAR_START_MS), CALENDAR_END_MS) for bound in bounds
    ]
    in_range = F.col("trade_date").between(
        *(utc_date(F.lit(bound).cast("bigint")) for bound in clamped_bounds)
    )
    # Times outside the supported calendar have a null date, so read the null partition only if a bound was clamped.
    return (
        in_range
        if bounds == clamped_bounds
        else in_range | F.col("trade_date").isNull()
    )
