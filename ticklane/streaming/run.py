"""Start streaming queries with checkpointing and exactly-once writes."""

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticklane.settings import session_settings
from ticklane.sources import files
from ticklane.sources.scratch import scratch_scope
from ticklane.sources.tables import KeyedTable, Table

# Takes a micro-batch and an idempotency tag that is stable across replays of that batch.
BatchHandler = Callable[[DataFrame, str], object]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config at startup, so overrides are applied only while it starts, under this lock.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state settings for one streaming query.

    With an ``interval`` such as ``"5 seconds"``, the query runs until stopped. Otherwise it processes
    all available data and terminates, which suits scheduled jobs.

    For a stateful query, ``state_partitions`` is fixed on the first run, so size it for the largest
    expected cluster. It defaults to the session's ``spark.sql.shuffle.partitions``.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query that writes to a built-in Spark sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with _start_lock, session_settings(
            spark, _get_state_store_defaults(spark) | partition_conf
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def each_batch(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch. Tag its writes to make replays idempotent."""
        spark = df.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch ids restart with a new checkpoint, but the query id also changes, which keeps tags unique.
            query_id = json.loads(
                files.read_text(spark, f"{self.checkpoint}/metadata")
            )["id"]
            with scratch_scope(spark):
                handler(batch, f"{query_id}-{batch_id}")

        return self.start(
            spark, df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def append_to(
        self, df: DataFrame, table: Table, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that appends each emitted row to a table exactly once."""
        return self.each_batch(df, _make_idempotent_handler(table.append), output_mode)

    def upsert_into(self, aggregates: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Start a query that upserts changed aggregates into a table."""
        return self.each_batch(
            aggregates, _make_idempotent_handler(table.upsert), "update"
        )


def _make_idempotent_handler(write: Callable[[DataFrame, str], bool]) -> BatchHandler:
    def write_batch(batch: DataFrame, tag: str) -> None:
        if not write(batch, tag):
            # A replayed batch is already written, but Spark updates its state store only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()

    return write_batch


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset session configs: use the RocksDB state store and disable unneeded features."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Keeping this metric exact costs a read before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # No job here emits rows solely because the watermark advances.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
