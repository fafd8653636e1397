"""Queries that run the feed jobs and their individual steps against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.trades import topic_ends_with_any, topic_names_any
from ticklane.operators.wire import TRADE_COLUMNS, decode_trades
from ticklane.plans.feed import audit, coverage, frames
from ticklane.sources import log
from ticklane.sources.dataset import read_table
from ticklane.sources.scratch import scratch_path


def feed_frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames by connection and topic filter outcome."""
    return audit.audit_frames(
        read_table(spark, data_dir, "feed_frames"), _read_connections(spark, data_dir)
    )


def reconcile_feed_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades that were received but never logged, and vice versa, per symbol and hour."""
    return audit.reconcile(
        read_table(spark, data_dir, "feed_frames"),
        read_table(spark, data_dir, "trade_log"),
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each subscription as active, dead or quiet (no trades on any connection)."""
    return coverage.subscription_coverage(
        read_table(spark, data_dir, "feed_frames"), _read_connections(spark, data_dir)
    )


def decoded_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested frame with its topic and trade count."""
    return _with_trade_count(_read_decoded_frames(spark, data_dir))


def traffic_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames and trades per topic. A null topic becomes an empty string; missing data counts as zero trades."""
    by_topic = _read_decoded_frames(spark, data_dir).groupBy(
        F.coalesce("topic", F.lit("")).alias("topic")
    )
    return by_topic.agg(
        F.count("*").alias("frame_count"), F.sum(F.size("data")).alias("trade_count")
    )


def topic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact and suffix matches between each frame's topic and its connection's symbols."""
    return frames.with_subscriptions(
        _read_decoded_frames(spark, data_dir), _read_connections(spark, data_dir)
    ).select(
        "frame_id",
        "topic",
        topic_names_any("topic", "symbols").alias("is_exact"),
        topic_ends_with_any("topic", "symbols").alias("is_suffix"),
    )


def subscribed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames that pass their connection's topic filter."""
    return _with_trade_count(
        frames.filter_subscribed(
            _read_decoded_frames(spark, data_dir), _read_connections(spark, data_dir)
        )
    )


def frame_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per trade in each frame."""
    return audit.extract_feed_trades(read_table(spark, data_dir, "feed_frames")).select(
        "frame_id", "pos", *TRADE_COLUMNS
    )


def published_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the subscribed trades to a JSON Lines log, then read it back and decode it."""
    location = f"text:{scratch_path(spark, 'log')}"
    raw_frames = read_table(spark, data_dir, "feed_frames")
    log.publish(
        frames.extract_subscribed_messages(
            raw_frames, _read_connections(spark, data_dir)
        ),
        location,
        frames.FEED_ORDER,
    )
    return decode_trades(log.read_log(spark, location)).select(*TRADE_COLUMNS)


def _read_decoded_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.decode_frames(read_table(spark, data_dir, "feed_frames"))


def _read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_connections")


def _with_trade_count(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "frame_id",
        "connection_id",
        "is_readable",
        "topic",
        F.size("data").alias("trade_count"),
    )
