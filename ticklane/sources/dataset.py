"""Readers for the seven tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ticklane import schemas
from ticklane.sources.landed import stream_parquet

TABLES = {
    "catalog_responses": schemas.CATALOG_RESPONSES,
    "feed_connections": schemas.FEED_CONNECTIONS,
    "feed_frames": schemas.FEED_FRAMES,
    "trade_log": schemas.TRADE_LOG,
    "trade_history": schemas.TRADE_HISTORY,
    "training_lines": schemas.TRAINING_LINES,
    "score_requests": schemas.SCORE_REQUESTS,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in place as a streaming DataFrame."""
    return stream_parquet(spark, table_path(data_dir, table_name), TABLES[table_name])
