"""Loaders for CLI input locations. Inputs are read as Parquet unless prefixed with ``text:``."""

from pyspark.sql import DataFrame, SparkSession

from ticklane import schemas
from ticklane.functions.epoch import parse_instant
from ticklane.plans.learning.examples import get_imported_tables, read_examples
from ticklane.sources import landed
from ticklane.sources.exports import resolve_export_path
from ticklane.sources.history import filter_time_range, read_histories, read_history
from ticklane.sources.log import TEXT_SCHEME

TABLE_SCHEME = "table:"


def load_catalog(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(TEXT_SCHEME):
        return landed.read_catalog_files(spark, location.removeprefix(TEXT_SCHEME))
    return spark.read.schema(schemas.CATALOG_RESPONSES).parquet(location)


def load_connections(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_CONNECTIONS).parquet(location)


def frames(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(TEXT_SCHEME):
        return landed.frames_from_lines(
            spark.read.text(location.removeprefix(TEXT_SCHEME))
        )
    return spark.read.schema(schemas.FEED_FRAMES).parquet(location)


def load_frame_stream(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(TEXT_SCHEME):
        return landed.frames_from_lines(
            landed.stream_lines(spark, location.removeprefix(TEXT_SCHEME))
        )
    return landed.stream_parquet(spark, location, schemas.FEED_FRAMES)


def training_lines(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(TEXT_SCHEME):
        return landed.read_csv_lines(
            spark, resolve_export_path(spark, location.removeprefix(TEXT_SCHEME))
        )
    return spark.read.schema(schemas.TRAINING_LINES).parquet(location)


def load_examples(spark: SparkSession, location: str) -> DataFrame:
    """Load examples from raw training lines, or from an imported typed table if prefixed with ``table:``."""
    if location.startswith(TABLE_SCHEME):
        return (
            get_imported_tables(spark, location.removeprefix(TABLE_SCHEME))
            .accepted()
            .drop("file_name")
        )
    return read_examples(training_lines(spark, location))


def load_requests(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.SCORE_REQUESTS).parquet(location)


def load_history(
    spark: SparkSession, location: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Load a history, or all histories matching a ``*`` in the last path segment, with an optional time filter."""
    parent_dir, _, basename = location.rstrip("/").rpartition("/")
    trades_df = (
        read_histories(spark, parent_dir or ".", basename)
        if "*" in basename
        else read_history(spark, location)
    )
    return (
        filter_time_range(
            trades_df, parse_optional_instant(start), parse_optional_instant(end)
        )
        if start or end
        else trades_df
    )


def parse_optional_instant(text: str | None) -> int | None:
    return None if text is None else parse_instant(text)
