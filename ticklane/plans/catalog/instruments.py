"""A table with the latest record for every instrument that the catalog has ever listed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.plans.catalog.replies import (
    decode_successful_responses,
    explode_instruments,
)
from ticklane.sources.tables import Table, union_existing

_ATTRIBUTE_COLUMNS = ("quote_coin", "trading_status", "volume_24h")


def upsert_instruments(responses: DataFrame, path: str) -> None:
    """Upsert catalog responses into the stored table. The merge is idempotent and order-independent.

    Each row records its source response, so only a newer response can overwrite it. A sentinel row
    with a null symbol tracks the latest response overall, which may have listed no instruments.
    """
    successful_responses = decode_successful_responses(responses)
    instruments = explode_instruments(successful_responses).filter(
        F.col("symbol").isNotNull()
    )
    updates = union_existing(
        instruments, successful_responses.select("response_id", "fetched_at")
    ).select(
        "symbol",
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        "response_id",
        "pos",
        *_ATTRIBUTE_COLUMNS,
    )
    table = Table(responses.sparkSession, path)
    precedence_key = F.struct("last_seen", "response_id", -F.col("pos"))
    all_records = union_existing(updates, table.read() if table.commits() else None)
    merged = all_records.groupBy("symbol").agg(
        F.min("first_seen").alias("first_seen"),
        F.max_by(
            F.struct("last_seen", "response_id", "pos", *_ATTRIBUTE_COLUMNS),
            precedence_key,
        ).alias("newest"),
    )
    table.replace(merged.select("symbol", "first_seen", "newest.*"))


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored instruments, with ``is_listed`` flagging those present in the latest response."""
    stored = Table(spark, path).read()
    latest_response_id = (
        stored.filter(F.col("symbol").isNull()).select("response_id").scalar()
    )
    return stored.filter(F.col("symbol").isNotNull()).select(
        "symbol",
        *_ATTRIBUTE_COLUMNS,
        "first_seen",
        "last_seen",
        (F.col("response_id") == latest_response_id).alias("is_listed"),
    )
