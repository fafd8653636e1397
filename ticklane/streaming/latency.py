"""Measure each trade's latency from the feed to the log.

A stream-stream join needs a watermark, so it drops matches from batches that arrive too late.
Instead, both sides are stored in a table partitioned by arrival hour, and each batch is joined only
with the partitions within its latency window. Batches may arrive in any order and with any delay.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.functions.epoch import HOUR_MS, MINUTE_MS, bucket_number
from ticklane.functions.trades import all_not_null
from ticklane.operators.joins import two_sided_salted_join
from ticklane.operators.wire import decode_trades
from ticklane.plans.feed.audit import extract_feed_trades
from ticklane.plans.history.copies import TRADE_KEY
from ticklane.sources.scratch import materialize
from ticklane.sources.tables import (
    TIME_PARTITION_COLUMN,
    TimePartitionedTable,
    Table,
    collect_partition_values,
    union_existing,
)
from ticklane.streaming.run import StreamRun

MAX_LATENCY_MS = 10 * MINUTE_MS
_COMPACTION_THRESHOLD = 30


def latency_table(spark: SparkSession, output: str) -> Table:
    """Return the latency table, with one row per matched pair of feed trade and log message."""
    return Table(spark, f"{output}/pairs")


def start_latency_stream(
    frames: DataFrame,
    log: DataFrame,
    output: str,
    run: StreamRun,
    max_latency_ms: int = MAX_LATENCY_MS,
) -> StreamingQuery:
    """Append each matched pair that is at most ``max_latency_ms`` apart, as soon as both sides have arrived."""
    pairs_table = latency_table(log.sparkSession, output)
    events_table = TimePartitionedTable(log.sparkSession, f"{output}/seen")
    hour_bounds = (
        bucket_number(F.col("seen_ms") + offset_ms, HOUR_MS)
        for offset_ms in (-max_latency_ms, max_latency_ms)
    )
    candidate_hours = F.explode(F.sequence(*hour_bounds))

    def join_feed_to_log(feed_side: DataFrame, log_side: DataFrame) -> DataFrame:
        feed_events = feed_side.filter("is_received").withColumn(
            TIME_PARTITION_COLUMN, candidate_hours
        )
        feed_events = feed_events.select(
            *TRADE_KEY,
            TIME_PARTITION_COLUMN,
            "frame_id",
            "pos",
            F.col("seen_ms").alias("received_ms"),
            "row_no",
        )
        log_events = log_side.filter(~F.col("is_received")).select(
            *TRADE_KEY, TIME_PARTITION_COLUMN, "message_id", "seen_ms", "row_no"
        )
        latency = (F.col("seen_ms") - F.col("received_ms")).alias("latency_ms")
        joined = two_sided_salted_join(
            feed_events, log_events, [*TRADE_KEY, TIME_PARTITION_COLUMN], "row_no"
        )
        pairs_in_window = joined.filter(F.abs(latency) <= max_latency_ms)
        return pairs_in_window.select(
            "frame_id", "pos", "message_id", "symbol", "trade_id", latency
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        # The row id distinguishes duplicates of a frame, so that salting can spread them across partitions.
        new_events = materialize(
            batch.withColumn("row_no", F.monotonically_increasing_id())
        )
        stored_events = events_table.scan_slots(
            collect_partition_values(new_events, candidate_hours),
            events_table.tagged(tag),
        )
        stored_feed_matches = (
            None
            if stored_events is None
            else join_feed_to_log(stored_events, new_events)
        )
        pairs_table.append(
            union_existing(
                join_feed_to_log(new_events, union_existing(new_events, stored_events)),
                stored_feed_matches,
            ),
            tag,
        )
        events_table.append(new_events, tag)
        events_table.fold(_COMPACTION_THRESHOLD)

    return run.each_batch(_build_arrival_events(frames, log), process_batch)


def _build_arrival_events(frames: DataFrame, log: DataFrame) -> DataFrame:
    feed_events = extract_feed_trades(frames).select(
        *TRADE_KEY,
        "frame_id",
        "pos",
        F.unix_millis("received_at").alias("seen_ms"),
        F.lit(True).alias("is_received"),
    )
    log_events = decode_trades(log).select(
        *TRADE_KEY,
        "message_id",
        F.unix_millis("logged_at").alias("seen_ms"),
        F.lit(False).alias("is_received"),
    )
    valid_events = union_existing(feed_events, log_events).filter(
        all_not_null(*TRADE_KEY, "seen_ms")
    )
    return valid_events.withColumn(
        TIME_PARTITION_COLUMN, bucket_number("seen_ms", HOUR_MS)
    )
