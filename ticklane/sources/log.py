"""Read and write the trade log, backed by a Kafka topic or a directory.

A location is ``kafka://host:port[,host:port]/topic``, a directory of Parquet files, or a directory of
JSON Lines files prefixed with ``text:``. All three are read with the ``schemas.TRADE_LOG`` schema.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane import schemas
from ticklane.sources import landed
from ticklane.sources.segments import FolderLog
from ticklane.sources.tables import Table

StartPosition = Literal["earliest", "latest"]

KAFKA_SCHEME = "kafka://"
TEXT_SCHEME = "text:"
_OFFSET_BITS = 48


@dataclass(frozen=True)
class LogLocation:
    """A log's Spark data source format and its path or topic."""

    format: Literal["kafka", "text", "parquet"]
    name: str
    servers: str | None = None

    @classmethod
    def parse(cls, location: str) -> "LogLocation":
        if location.startswith(KAFKA_SCHEME):
            servers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
            if not servers or not topic:
                raise ValueError(f"Expected kafka://host:port/topic, got {location}")
            return cls("kafka", topic, servers)
        if location.startswith(TEXT_SCHEME):
            return cls("text", location.removeprefix(TEXT_SCHEME))
        return cls("parquet", location)

    def read_options(
        self, start_position: StartPosition = "earliest", batch_size: int | None = None
    ) -> dict[str, str]:
        """Return the Kafka source options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start_position,
        }
        return (
            {**options, "maxOffsetsPerTrigger": str(batch_size)}
            if batch_size
            else options
        )

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


def read_log(
    spark: SparkSession, location: str, origin: str | None = None
) -> DataFrame:
    """Read all retained messages. ``origin`` is the DDL schema of any extra columns published to a Parquet log."""
    log = LogLocation.parse(location)
    if log.format == "kafka":
        return from_kafka_records(
            spark.read.format("kafka").options(**log.read_options()).load()
        )
    if log.format == "text":
        return _from_lines(landed.read_lines(spark, log.name))
    return landed.read_parquet(
        spark,
        log.name,
        f"{schemas.TRADE_LOG}, {origin}" if origin else schemas.TRADE_LOG,
    )


def stream_log(
    spark: SparkSession,
    location: str,
    checkpoint: str,
    start: StartPosition = "earliest",
    batch_size: int | None = None,
) -> DataFrame:
    """Stream the log for the consumer whose progress is stored in ``checkpoint``.

    ``start`` only applies to the first run, where ``latest`` skips the existing backlog. Restarts
    resume from the checkpoint. ``batch_size`` limits each micro-batch, in messages for Kafka and
    in files for a directory.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', got {start!r}")
    log = LogLocation.parse(location)
    if log.format == "kafka":
        reader = spark.readStream.format("kafka").options(
            **log.read_options(start, batch_size)
        )
        return from_kafka_records(reader.load())
    if log.format == "text":
        return _from_lines(
            _skip_backlog(
                landed.stream_lines(spark, log.name, batch_size), log, checkpoint, start
            )
        )
    return _skip_backlog(
        landed.stream_parquet(spark, log.name, schemas.TRADE_LOG, batch_size),
        log,
        checkpoint,
        start,
    )


def publish(
    messages: DataFrame, location: str, order_by: Sequence[str], tag: str | None = None
) -> None:
    """Append rows with a JSON ``message`` column to the log as unkeyed messages, sorted by ``order_by``.

    A file-based log preserves that order and uses ``tag`` as an idempotency key. Kafka delivery is
    at-least-once and ordered only within each partition.
    """
    log = LogLocation.parse(location)
    if log.format == "kafka":
        to_kafka_records(messages, order_by).write.format("kafka").options(
            **log.write_options()
        ).save()
    else:
        FolderLog(messages.sparkSession, log.name, log.format == "text").append(
            messages, order_by, tag
        )


def to_kafka_records(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort messages within partitions and convert them to the Kafka sink schema."""
    return messages.sortWithinPartitions(*order_by).select(
        F.col("message").cast("binary").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the log schema, deriving ``message_id`` from the partition and offset."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("partition").alias("log_shard"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("logged_at"),
        F.col("value").alias("payload"),
    )


def _from_lines(lines: DataFrame) -> DataFrame:
    return landed.with_line_numbers(lines).select(
        F.col("line_id").alias("message_id"),
        F.lit(0).alias("log_shard"),
        F.col("line_no").alias("log_offset"),
        F.col("landed_at").alias("logged_at"),
        F.col("value").alias("payload"),
    )


def _skip_backlog(
    df: DataFrame, log: LogLocation, checkpoint: str, start: StartPosition
) -> DataFrame:
    """Exclude files that existed when the stream first started at ``latest``. They are pruned without being opened."""
    spark = df.sparkSession
    file_key = "xxhash64(_metadata.file_path)"
    skipped_files = Table(spark, f"{checkpoint}/start_position")
    if not skipped_files.exists():
        existing_files = spark.read.format("binaryFile").load(
            log.name, recursiveFileLookup=True
        )
        skipped_files.replace(
            existing_files.filter(F.lit(start == "latest")).select(
                F.expr(file_key).alias("file_key")
            )
        )
    # Safe to collect: one hash per file, and the file source already keeps its file list in memory.
    skipped_keys = ", ".join(f"{key}L" for (key,) in skipped_files.read().collect())
    return df.filter(f"{file_key} NOT IN ({skipped_keys})") if skipped_keys else df
