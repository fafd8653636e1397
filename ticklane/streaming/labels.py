"""Maintain a training set incrementally by labelling trades as their successors arrive.

A late trade affects two labels, its own and its predecessor's. To look up adjacent trades, all trades are
stored in hourly partitions, with an index of the days and minutes in which each symbol traded. A batch then
reads back only the affected minutes and the nearest non-empty minute on either side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, bucket_number
from ticklane.operators.buckets import time_bucket, with_time_bucket
from ticklane.operators.joins import lookup_join
from ticklane.operators.series import Series, next_value, previous_value
from ticklane.operators.wire import decode_trades
from ticklane.plans.learning.labels import (
    BY_SYMBOL,
    label_trades,
    filter_labellable_trades,
)
from ticklane.schemas import LOG_ORDER, TRAINING_COLUMNS
from ticklane.sources.scratch import materialize
from ticklane.sources.tables import (
    TIME_PARTITION_COLUMN,
    KeyedTable,
    TimePartitionedTable,
    collect_partition_values,
    union_existing,
)
from ticklane.streaming.run import StreamRun

_BUCKET_KEYS = ("symbol", "bucket_ms")
_TRADES_COMPACTION_THRESHOLD = 30
# The stream rarely needs to read labels back, so their upserts are compacted far less often than the default.
_LABELS_COMPACTION_THRESHOLD = 200


class LiveLabels:
    """Maintains the ``labels`` table and its supporting state tables under one output path."""

    def __init__(self, spark: SparkSession, output: str):
        self._hour = bucket_number("original_time", HOUR_MS)
        self._day = bucket_number("bucket_ms", DAY_MS)
        self._labels = KeyedTable(
            spark,
            f"{output}/labels",
            ["message_id"],
            _LABELS_COMPACTION_THRESHOLD,
            self._hour,
        )
        self._trades = TimePartitionedTable(spark, f"{output}/trades")
        self._minutes = KeyedTable(
            spark, f"{output}/minutes", _BUCKET_KEYS, slot=self._day
        )
        self._days = KeyedTable(spark, f"{output}/days", _BUCKET_KEYS)

    def read(self) -> DataFrame:
        """Return the labelled trades, keyed by message id."""
        return self._labels.read().drop("original_time")

    def update(self, new_trades: DataFrame, tag: str) -> DataFrame:
        """Process a materialized batch from ``extract_labellable_trades`` and return the new or corrected labels.

        Each label includes ``known_at``, the log time by which both the trade and its successor had arrived.
        """
        minutes, days = (
            new_trades.select("symbol", time_bucket(width_ms)).distinct()
            for width_ms in (MINUTE_MS, DAY_MS)
        )
        trades = union_existing(
            new_trades.withColumn("is_new", F.lit(True)),
            self._neighbours(minutes, days, tag),
        )
        labelled = label_trades(
            trades,
            BY_SYMBOL,
            LOG_ORDER,
            successor=next_value(F.struct("is_new", "logged_at")),
        )
        known_at = F.greatest("logged_at", "successor.logged_at").alias("known_at")
        changed_labels = labelled.filter(F.col("is_new") | F.col("successor.is_new"))
        changed_labels = materialize(
            changed_labels.select(
                "message_id", "symbol", *TRAINING_COLUMNS, "original_time", known_at
            )
        )

        self._labels.upsert(changed_labels.drop("known_at"), tag)
        self._trades.append(
            new_trades.withColumn(TIME_PARTITION_COLUMN, self._hour), tag
        )
        self._trades.fold(_TRADES_COMPACTION_THRESHOLD)
        self._minutes.upsert(minutes, tag)
        self._days.upsert(days, tag)
        return changed_labels

    def replaced_by(self, changed_labels: DataFrame, tag: str) -> DataFrame | None:
        """Return the labels that ``changed_labels`` overwrote in batch ``tag``, each with its correction time."""
        previous_labels = self._labels.read_slots(
            collect_partition_values(changed_labels, self._hour), before=tag
        )
        return (
            None
            if previous_labels is None
            else previous_labels.join(
                changed_labels.select("message_id", "known_at"), "message_id"
            )
        )

    def _neighbours(
        self, minutes: DataFrame, days: DataFrame, tag: str
    ) -> DataFrame | None:
        """Return the stored trades that may be adjacent to a new trade, pruning by day and then by minute."""
        stored_days = self._days.read_before(tag)
        if stored_days is None:
            return None
        candidate_days = _with_neighbour_buckets(days, stored_days, DAY_MS)
        candidate_minutes = _with_neighbour_buckets(
            minutes,
            self._minutes.read_slots(
                collect_partition_values(candidate_days, self._day), tag
            ),
            MINUTE_MS,
        )
        stored_trades = self._trades.scan_slots(
            collect_partition_values(
                candidate_minutes, bucket_number("bucket_ms", HOUR_MS)
            ),
            self._trades.tagged(tag),
        )
        if stored_trades is None:
            return None
        candidate_trades = lookup_join(
            with_time_bucket(stored_trades, MINUTE_MS),
            candidate_minutes,
            _BUCKET_KEYS,
            "left_semi",
        )
        return materialize(candidate_trades).withColumn("is_new", F.lit(False))


def extract_labellable_trades(log: DataFrame) -> DataFrame:
    """Decode the log and return the trades that can be labelled."""
    return filter_labellable_trades(decode_trades(log)).select(
        "symbol", *LOG_ORDER, "logged_at", "price", "quantity", "side"
    )


def keep_labels(log: DataFrame, output: str, run: StreamRun) -> StreamingQuery:
    """Upsert labels for new trades that have a successor and for existing trades whose successor changed."""
    labels = LiveLabels(log.sparkSession, output)
    return run.each_batch(
        extract_labellable_trades(log),
        lambda batch, tag: labels.update(materialize(batch), tag),
    )


def _with_neighbour_buckets(
    affected_buckets: DataFrame, stored_buckets: DataFrame | None, width_ms: int
) -> DataFrame:
    """Return the affected buckets plus the nearest non-empty bucket before and after each one, per symbol."""
    flagged_buckets = union_existing(
        affected_buckets.withColumn("is_touched", F.lit(True)), stored_buckets
    )
    buckets = flagged_buckets.groupBy(*_BUCKET_KEYS).agg(
        (F.count("is_touched") > 0).alias("is_touched")
    )
    with_neighbour_flags = Series.of_buckets(buckets, BY_SYMBOL, width_ms).measure(
        follows=previous_value("is_touched"), precedes=next_value("is_touched")
    )
    return materialize(
        with_neighbour_flags.filter(
            F.col("is_touched") | F.col("follows") | F.col("precedes")
        ).select(*_BUCKET_KEYS)
    )
