"""Ingest the raw feed into the trade log, and inspect the log's messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticklane import schemas
from ticklane.plans.feed.frames import FEED_ORDER, extract_subscribed_messages
from ticklane.plans.messages.inspection import describe_messages
from ticklane.sources.landed import read_parquet
from ticklane.sources.log import publish
from ticklane.sources.tables import Table
from ticklane.streaming.run import StreamRun


def ingest_feed(
    frames: DataFrame, connections_path: str, log_location: str, run: StreamRun
) -> StreamingQuery:
    """Publish one JSON message per trade from the frames that match their connection's subscriptions.

    Malformed and control frames are skipped. Trades are published in arrival order, without validation.
    The connections are reloaded for each batch, so the collector may open new ones at any time.
    """

    def publish_batch(batch: DataFrame, tag: str) -> None:
        connections = read_parquet(
            batch.sparkSession, connections_path, schemas.FEED_CONNECTIONS
        )
        publish(
            extract_subscribed_messages(batch, connections),
            log_location,
            FEED_ORDER,
            tag,
        )

    return run.each_batch(frames, publish_batch)


def tap_log(log: DataFrame, output: str | None, run: StreamRun) -> StreamingQuery:
    """Decode every message without a schema and write it to a table, or to the console if ``output`` is None.

    The query has its own checkpoint, so it neither waits for nor blocks other consumers.
    """
    messages = describe_messages(log)
    if output is None:
        return run.start(
            log.sparkSession,
            messages.writeStream.format("console").option("truncate", False),
        )
    return run.append_to(messages, Table(log.sparkSession, output))
