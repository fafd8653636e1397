"""Readers for raw landing files from collectors: Parquet with ids and arrival times, or plain text.

The text readers return the same columns as the Parquet tables, using file modification time as arrival time.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ticklane.functions.csv_text import parse_csv_fields
from ticklane.operators.joins import lookup_join, materialize_lookup
from ticklane.schemas import TRAINING_COLUMNS
from ticklane.sources import files
from ticklane.sources.scratch import materialize


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a single Parquet file, or a directory of them recursively."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files recursively into a ``value`` column, one row per line."""
    return spark.read.text(path, recursiveFileLookup=True)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files, or a single file."""
    return (
        _file_stream(spark, max_files)
        .schema(schema)
        .parquet(_resolve_stream_path(spark, path))
    )


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream a directory of text files into a ``value`` column, one row per line."""
    return _file_stream(spark, max_files).text(_resolve_stream_path(spark, path))


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog responses stored one per file."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        landed_at().alias("fetched_at"),
        F.col("value").alias("body"),
    )


def frames_from_lines(lines: DataFrame) -> DataFrame:
    """Convert each line of a batch or streaming text source to a feed frame with a null ``connection_id``."""
    return with_line_numbers(lines).select(
        F.col("line_id").alias("frame_id"),
        F.lit(None).cast("bigint").alias("connection_id"),
        F.col("landed_at").alias("received_at"),
        F.col("value").cast("string").alias("body"),
    )


def read_csv_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the unparsed training CSV lines, and the files with missing training columns (listed in ``lacking``).

    ``header`` holds the fields of each file's first line, and ``is_first`` flags that line.
    Line ids are stable as long as the files and split sizes are unchanged. Multiline fields are not supported.
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("csv_line"),
    )
    lines = materialize(lines)
    position = F.struct("file_block_start", "line_id")
    header = parse_csv_fields(F.min_by("csv_line", position)).alias("header")
    headers = materialize_lookup(
        lines.groupBy("file_path").agg(
            header, F.min_by("line_id", position).alias("first_id")
        )
    )
    missing_columns = F.array_except(F.lit(list(TRAINING_COLUMNS)), "header").alias(
        "lacking"
    )
    is_first = (F.col("line_id") == F.col("first_id")).alias("is_first")
    return (
        lookup_join(lines, headers, ["file_path"]).select(
            "line_id", "file_name", "csv_line", "header", is_first
        ),
        headers.select("file_path", "header", missing_columns).where(
            F.size("lacking") > 0
        ),
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read training CSV lines, raising on an incomplete header. Files starting with a number are headerless."""
    lines, incomplete_headers = read_csv_files(spark, path)
    has_header = F.array_join("header", "").rlike(r"^\s*\p{L}")
    if invalid_file := incomplete_headers.where(has_header).first():
        raise ValueError(
            f"The header of {invalid_file.file_path} lacks {invalid_file.lacking}"
        )
    return lines.withColumn("header", F.when(has_header, F.col("header"))).drop(
        "is_first"
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``landed_at``, ``line_no`` and ``line_id`` to batch or streaming text, and cast ``value`` to binary.

    Line numbers and ids increase within a file, so duplicate lines stay distinct. They are deterministic
    on replay as long as split sizes are unchanged. Ids are offset by a hash of the file path. Spark does
    not expose line positions in a stream, so each task counts the lines in its own splits.
    """

    def assign_line_numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_line_by_split: dict[tuple[int, int], int] = {}
        for batch in batches:
            for (file_id, split_start), split_pdf in batch.groupby(
                ["file_id", "start"], sort=False
            ):
                # A split has at most as many lines as bytes, except the first, which may have one more.
                first_line_no = next_line_by_split.get(
                    (file_id, split_start), split_start + (split_start > 0)
                )
                next_line_by_split[file_id, split_start] = first_line_no + len(
                    split_pdf
                )
                numbered_pdf = split_pdf.assign(
                    line_no=range(first_line_no, first_line_no + len(split_pdf))
                )
                yield numbered_pdf.assign(line_id=file_id + numbered_pdf.line_no).drop(
                    columns=["file_id", "start"]
                )

    source_df = lines.select(
        F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2).alias("file_id"),
        F.col("_metadata.file_block_start").alias("start"),
        F.unix_micros(landed_at()).alias("landed_at"),
        F.col("value").cast("binary"),
    )
    numbered_df = source_df.mapInPandas(
        assign_line_numbers,
        "landed_at bigint, value binary, line_no bigint, line_id bigint",
    )
    return numbered_df.withColumn("landed_at", F.timestamp_micros("landed_at"))


def landed_at() -> Column:
    """Return the modification time of the row's source file."""
    return F.col("_metadata.file_modification_time")


def _file_stream(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    # The streaming file source only accepts directories and globs, so turn a file path into a glob that matches it.
    if not files.is_file(spark, path):
        return path
    return f"{files.escape_glob(path[:-1])}[{files.escape_glob(path[-1])}]"
