"""Finalized trade counts per time bucket, published once and never updated.

Spark's watermark tracks the maximum event time, so one future-dated trade would close every bucket,
and lateness would depend on micro-batch boundaries. Instead, each trade's lateness is measured against
its own log timestamp, and buckets close as log time advances. Open buckets are kept in a small state table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.functions.epoch import MINUTE_MS
from ticklane.operators.buckets import time_bucket
from ticklane.operators.usable import filter_with_symbol_and_time
from ticklane.operators.wire import TRADE_COLUMNS, decode_trades
from ticklane.sources.scratch import materialize
from ticklane.sources.tables import Table, union_existing
from ticklane.streaming.run import StreamRun


@dataclass(frozen=True)
class ClosedBuckets:
    """Maintains the ``closed``, ``late`` and ``open`` tables under ``output``. Messages must arrive in log order."""

    spark: SparkSession
    output: str
    width_ms: int = 5 * MINUTE_MS
    max_delay_ms: int = 10 * MINUTE_MS

    @property
    def closed(self) -> Table:
        """The finalized counts, each appended exactly once."""
        return Table(self.spark, f"{self.output}/closed")

    @property
    def late(self) -> Table:
        """The trades excluded from the counts because their delay exceeded ``max_delay_ms``."""
        return Table(self.spark, f"{self.output}/late")

    @property
    def open(self) -> Table:
        """The partial counts that on-time trades can still update."""
        return Table(self.spark, f"{self.output}/open")

    def start(self, log: DataFrame, run: StreamRun) -> StreamingQuery:
        """Count on-time trades per symbol and bucket, and route late trades to the ``late`` table."""
        trades = filter_with_symbol_and_time(decode_trades(log)).select(
            "message_id", "logged_at", *TRADE_COLUMNS
        )
        return run.each_batch(trades, self._update)

    def finish(self) -> None:
        """Finalize all open buckets. Call this only once the log has ended, not when simply stopping the query."""
        tag = "end-of-log"
        open_counts = self.open.read_before(tag)
        if open_counts is not None:
            self.closed.append(open_counts, tag)
            self.open.replace(open_counts.filter(F.lit(False)), tag)

    def _update(self, batch_df: DataFrame, tag: str) -> None:
        trades = materialize(batch_df)
        logged_ms = F.unix_millis("logged_at")
        is_late = F.col("original_time") < logged_ms - self.max_delay_ms
        self.late.append(trades.filter(is_late), tag)

        on_time_df = trades.filter(~is_late).select(
            "symbol", time_bucket(self.width_ms), F.lit(1).alias("trade_count")
        )
        pending_df = union_existing(on_time_df, self.open.read_before(tag))
        counts = materialize(
            pending_df.groupBy("symbol", "bucket_ms").agg(
                F.sum("trade_count").alias("trade_count")
            )
        )
        watermark_ms = trades.agg(F.max(logged_ms) - self.max_delay_ms).scalar()
        is_closed = (F.col("bucket_ms") <= watermark_ms - self.width_ms).eqNullSafe(
            True
        )
        self.closed.append(counts.filter(is_closed), tag)
        self.open.replace(counts.filter(~is_closed), tag)
