"""Streaming commands. Queries run until stopped with ``--interval``, otherwise until available data is processed."""

import json
from pkgutil import resolve_name
from typing import Literal

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklane.cli import inputs
from ticklane.plans.catalog.universe import UniverseRule
from ticklane.sources.log import StartPosition, stream_log
from ticklane.streaming import aggregates
from ticklane.streaming.bursts import keep_bursts
from ticklane.streaming.closed_buckets import ClosedBuckets
from ticklane.streaming.dedupe import dedupe_log, deduplicated_trades_table
from ticklane.streaming.enrich import (
    enrich_feed,
    enrich_log,
    enrich_to_sink,
    enrich_with_newest_model,
)
from ticklane.streaming.ingest import ingest_feed, tap_log
from ticklane.streaming.labels import keep_labels
from ticklane.streaming.latency import MAX_LATENCY_MS, start_latency_stream
from ticklane.streaming.leaderboard import keep_leaderboard
from ticklane.streaming.online import OnlineLearner
from ticklane.streaming.price_alerts import raise_price_alerts
from ticklane.streaming.run import StreamRun

LIVE_TABLES = {
    "minute-bars": aggregates.MINUTE_BARS.start,
    "latest-prices": aggregates.LATEST_PRICES.start,
    "median-prices": aggregates.MEDIAN_PRICES.start,
    "side-balance": aggregates.SIDE_BALANCE.start,
    "leaderboard": keep_leaderboard,
    "closed-buckets": lambda messages_df, output, run_config: ClosedBuckets(
        messages_df.sparkSession, output
    ).start(messages_df, run_config),
    "bursts": keep_bursts,
    "unique-trades": dedupe_log,
    "price-alerts": raise_price_alerts,
    "labels": keep_labels,
    "online-scores": lambda messages_df, output, run_config: OnlineLearner(
        messages_df.sparkSession, output
    ).start(messages_df, run_config),
}


def ingest(
    spark: SparkSession,
    frames: str,
    connections: str,
    log: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish trades for subscribed symbols from the raw feed to the trade log."""
    return ingest_feed(
        inputs.load_frame_stream(spark, frames),
        connections,
        log,
        StreamRun(checkpoint, interval),
    )


def enrich(
    spark: SparkSession,
    log: str,
    checkpoint: str,
    model: str | None = None,
    scorer: str | None = None,
    history: str | None = None,
    sink_format: str | None = None,
    sink_options: str = "{}",
    start: StartPosition = "earliest",
    interval: str | None = None,
    batch_size: int | None = None,
    follow_model: bool = False,
    display_only: bool = False,
) -> StreamingQuery:
    """Decode and score the trade log, and append every message to the history.

    Pass a saved model with --model, or a custom function with --scorer package.module:name. The model is
    loaded once, unless --follow-model is set to reload it whenever a new version is published. Instead of
    --history, use --sink-format and --sink-options (a JSON object) to write to any Spark streaming sink;
    --display-only limits that sink's output to the ten columns needed for charts.
    """
    if bool(model) == bool(scorer) or bool(history) == bool(sink_format):
        raise ValueError(
            "Give one of --model and --scorer, and one of --history and --sink-format"
        )
    if follow_model and not (model and history):
        raise ValueError("--follow-model needs --model and --history")
    messages_df = stream_log(spark, log, checkpoint, start, batch_size)
    run_config = StreamRun(checkpoint, interval)
    model_or_scorer = model or resolve_name(scorer)
    if sink_format:
        return enrich_to_sink(
            messages_df,
            model_or_scorer,
            sink_format,
            json.loads(sink_options),
            run_config,
            whole=not display_only,
        )
    return (enrich_with_newest_model if follow_model else enrich_log)(
        messages_df, model_or_scorer, history, run_config
    )


def collect(
    spark: SparkSession,
    catalog: str,
    frames: str,
    model: str,
    history: str,
    checkpoint: str,
    size: int = UniverseRule.size,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the end-to-end streaming pipeline as one job: select symbols, flatten the feed, score and store trades."""
    frames_df = inputs.load_frame_stream(spark, frames)
    responses_df = inputs.load_catalog(spark, catalog)
    return enrich_feed(
        frames_df,
        responses_df,
        model,
        history,
        StreamRun(checkpoint, interval),
        UniverseRule(size=size),
    )


def tap(
    spark: SparkSession,
    log: str,
    checkpoint: str,
    output: str | None = None,
    start: StartPosition = "earliest",
    interval: str | None = None,
) -> StreamingQuery:
    """Stream raw trade log messages to the console or a table without applying a schema."""
    return tap_log(
        stream_log(spark, log, checkpoint, start),
        output,
        StreamRun(checkpoint, interval),
    )


def keep(
    spark: SparkSession,
    table: Literal[*LIVE_TABLES],
    log: str,
    output: str,
    checkpoint: str,
    start: StartPosition = "earliest",
    interval: str | None = None,
    batch_size: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Incrementally update a result table from the trade log.

    --state-partitions defaults to spark.sql.shuffle.partitions and cannot be changed after the first run.
    """
    messages_df = stream_log(spark, log, checkpoint, start, batch_size)
    return LIVE_TABLES[table](
        messages_df, output, StreamRun(checkpoint, interval, state_partitions)
    )


def close_buckets(spark: SparkSession, output: str) -> None:
    """Flush the remaining open buckets of a closed-buckets table. Use only once its log will receive no more data."""
    ClosedBuckets(spark, output).finish()


def fold_unique_trades(spark: SparkSession, output: str) -> None:
    """Compact the small commits of a unique-trades table into one. Safe to run while its stream is active."""
    deduplicated_trades_table(spark, output).fold()


def latency(
    spark: SparkSession,
    frames: str,
    log: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    max_latency_ms: int = MAX_LATENCY_MS,
) -> StreamingQuery:
    """Join the feed with the log to measure each trade's forwarding latency."""
    frames_df = inputs.load_frame_stream(spark, frames)
    messages_df = stream_log(spark, log, checkpoint)
    return start_latency_stream(
        frames_df, messages_df, output, StreamRun(checkpoint, interval), max_latency_ms
    )


COMMANDS = (
    ingest,
    enrich,
    collect,
    tap,
    keep,
    close_buckets,
    fold_unique_trades,
    latency,
)
