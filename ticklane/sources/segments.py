"""Append to a file-based log, which has no broker to assign offsets.

Batch and streaming jobs share one write path. Messages get sequential ids continuing from the previous
append, and are then staged, committed and published as a single ``segment-<number>`` directory.
Readers therefore see only complete appends, in order. This requires a file system with atomic
directory renames; on a plain object store, use a Kafka topic.
"""

import json
import time
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane import schemas
from ticklane.operators.series import Series
from ticklane.sources import files, landed
from ticklane.sources.commits import (
    Commit,
    ConcurrentWriteError,
    CommitMode,
    TransactionalOutput,
)
from ticklane.sources.scratch import materialize, scratch_scope

SHARDS = 8

_LEDGER_DIR = "_ledger"
_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class _AppendPosition:
    """The minimum message id and log timestamp for the next append."""

    message_id: int
    logged_ms: int


@dataclass(frozen=True)
class FolderLog:
    """A log stored as a directory of Parquet files with the ``schemas.TRADE_LOG`` schema, or of JSON Lines files."""

    spark: SparkSession
    path: str
    is_text: bool = False

    def append(
        self, messages: DataFrame, order_by: Sequence[str], tag: str | None = None
    ) -> None:
        """Append rows with a JSON ``message`` column, sorted by ``order_by``. Idempotent if ``tag`` is set.

        A Parquet log also keeps the remaining columns to record each message's provenance.
        On a write conflict, the append is retried with new message ids.
        """
        if tag and (existing_commit := self._ledger.tagged(tag)):
            return self._reveal(existing_commit)
        with scratch_scope(self.spark):
            df = materialize(messages)
            numbered_df = Series.of_events(df, [], order_by).numbered_in_order("_place")
            message_count = df.count()
            for _ in range(_MAX_ATTEMPTS - 1):
                with suppress(ConcurrentWriteError):
                    return self._commit(numbered_df, message_count, tag)
            return self._commit(numbered_df, message_count, tag)

    @property
    def _ledger(self) -> TransactionalOutput:
        return TransactionalOutput(self.spark, f"{self.path}/{_LEDGER_DIR}")

    def _commit(
        self, numbered_df: DataFrame, message_count: int, tag: str | None
    ) -> None:
        with self._ledger.commit(CommitMode.APPEND, tag) as folder:
            last_commit = next(self._ledger.newest_first(), None)
            position = self._end_after(last_commit)
            logged_ms = max(position.logged_ms, time.time_ns() // 1_000_000)
            records = self._records(numbered_df, position.message_id, logged_ms)
            records.write.save(
                f"{folder}/messages", "text" if self.is_text else "parquet"
            )
            # Streams read files in modification time order, and that is the only timestamp a text log has.
            part_files = files.glob(self.spark, folder, "messages/part-*")
            for index, part_file in enumerate(part_files):
                files.set_modified(self.spark, part_file, logged_ms + index)
            next_position = _AppendPosition(
                position.message_id + message_count, logged_ms + len(part_files)
            )
            files.create_text(
                self.spark, f"{folder}/end.json", json.dumps(asdict(next_position))
            )
            if next(self._ledger.newest_first(), None) != last_commit:
                raise ConcurrentWriteError(
                    f"{self.path} was appended to while these messages were numbered"
                )
        self._reveal(self._ledger.latest())

    def _records(
        self, numbered_df: DataFrame, first_id: int, logged_ms: int
    ) -> DataFrame:
        if self.is_text:
            return numbered_df.select("message")
        message_id = F.col("_place") + (first_id - 1)
        log_columns = {
            "message_id": message_id,
            "log_shard": (message_id % SHARDS).cast("int"),
            "log_offset": F.call_function("div", message_id, F.lit(SHARDS)),
            "logged_at": F.timestamp_millis(F.lit(logged_ms)),
            "payload": F.col("message").cast("binary"),
        }
        return numbered_df.withColumns(log_columns).drop("message", "_place")

    def _end_after(self, last_commit: Commit | None) -> _AppendPosition:
        if last_commit:
            self._reveal(last_commit)
            return _AppendPosition(
                **json.loads(
                    files.read_text(self.spark, f"{last_commit.folder}/end.json")
                )
            )
        if files.glob(self.spark, self.path, "_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a file sink, whose readers would not see an append"
            )
        if self.is_text or not files.glob(self.spark, self.path, "[!_.]*"):
            return _AppendPosition(0, 0)
        # Another tool wrote this directory, so derive the append position from the existing messages.
        next_id = F.greatest(
            F.max("message_id") + 1, (F.max("log_offset") + 1) * SHARDS, F.lit(0)
        )
        next_ms = F.coalesce(F.unix_millis(F.max("logged_at")) + 1, F.lit(0))
        return _AppendPosition(
            *landed.read_parquet(self.spark, self.path, schemas.TRADE_LOG)
            .agg(next_id, next_ms)
            .first()
        )

    def _reveal(self, commit: Commit) -> None:
        """Publish a committed segment. If the writer crashes first, its replay or the next append publishes it."""
        files.move_if_present(
            self.spark,
            f"{commit.folder}/messages",
            f"{self.path}/segment-{commit.number:010d}",
        )
