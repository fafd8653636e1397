"""Run the streaming jobs against a data directory.

Each job streams the directory's tables in place, runs until all available data is processed, and returns
the contents of its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.epoch import utc_date
from ticklane.operators.wire import TRADE_COLUMNS, decode_trades
from ticklane.plans.history.records import DISPLAY_COLUMNS, to_records
from ticklane.plans.learning.queries import example_scorer, publish_model
from ticklane.sources.dataset import read_table, stream_table, table_path
from ticklane.sources.history import history_table
from ticklane.sources.log import stream_log, read_log
from ticklane.sources.scratch import scratch_path
from ticklane.sources.tables import Table
from ticklane.streaming import (
    aggregates,
    dedupe,
    enrich,
    ingest,
    labels,
    latency,
    leaderboard,
    price_alerts,
)
from ticklane.streaming.closed_buckets import ClosedBuckets
from ticklane.streaming.online import OnlineLearner
from ticklane.streaming.run import StreamRun


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's subscribed trades into a log."""
    output, run = _new_run(spark)
    connections_path = table_path(data_dir, "feed_connections")
    ingest.ingest_feed(
        _stream_frames(spark, data_dir), connections_path, output, run
    ).awaitTermination()
    published = decode_trades(
        read_log(spark, output, origin="frame_id bigint, pos int, topic string")
    )
    return published.select(
        "frame_id",
        "pos",
        "topic",
        "trade_id",
        F.col("payload").cast("string").alias("message"),
    )


def enrich_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, score and store every log message."""
    return _build_enriched_history(spark, data_dir).select(
        "message_id", *DISPLAY_COLUMNS, "prediction_ok"
    )


def stream_score_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every message with an example user-defined scorer and write to a JSON Lines sink."""
    output, run = _new_run(spark)
    log = _stream_log(spark, data_dir)
    scorer = example_scorer()
    enrich.enrich_to_sink(
        log, scorer, "json", {"path": output}, run, whole=True
    ).awaitTermination()
    scored = spark.read.schema(enrich.score_records(log, scorer).schema).json(output)
    trade_columns = (
        "trade_id",
        "symbol",
        "original_time",
        "price",
        "quantity",
        "is_buy",
    )
    return scored.select("message_id", *trade_columns, "outcome", "prediction")


def tap_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message without a schema."""
    output, run = _new_run(spark)
    ingest.tap_log(_stream_log(spark, data_dir), output, run).awaitTermination()
    return Table(spark, output).read()


def feed_to_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the symbol universe, then filter, explode, score and store the feed in a single query."""
    output, run = _new_run(spark)
    responses = read_table(spark, data_dir, "catalog_responses")
    model_path = publish_model(spark, data_dir)
    enrich.enrich_feed(
        _stream_frames(spark, data_dir), responses, model_path, output, run
    ).awaitTermination()
    history = history_table(spark, output).read()
    return history.select(
        "frame_id",
        "pos",
        "trade_id",
        "symbol",
        "original_time",
        "price",
        "quantity",
        "is_buy",
        "prediction",
    )


def stream_dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, keeping the first delivery of each trade."""
    output, run = _new_run(spark)
    dedupe.dedupe_log(_stream_log(spark, data_dir), output, run).awaitTermination()
    trades = dedupe.deduplicated_trades_table(spark, output).read()
    return trades.select(
        "symbol", "trade_id", "message_id", "original_time", "price", "quantity"
    )


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute price bars per symbol."""
    return _run_live_aggregate(spark, data_dir, aggregates.MINUTE_BARS)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each symbol."""
    return _run_live_aggregate(spark, data_dir, aggregates.LATEST_PRICES)


def stream_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate hourly median price per side."""
    return _run_live_aggregate(spark, data_dir, aggregates.MEDIAN_PRICES)


def stream_sliding_side_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy/sell balance over five-minute windows that slide every minute."""
    return _run_live_aggregate(spark, data_dir, aggregates.SIDE_BALANCE)


def stream_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's five most active symbols and one row totalling the rest."""
    output, run = _new_run(spark)
    leaderboard.keep_leaderboard(
        _stream_log(spark, data_dir), output, run
    ).awaitTermination()
    return leaderboard.read_leaderboard(spark, output)


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final five-minute counts of the trades that were logged on time."""
    output, run = _new_run(spark)
    buckets = ClosedBuckets(spark, output)
    buckets.start(_stream_log(spark, data_dir), run).awaitTermination()
    buckets.finish()
    return buckets.closed.read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that moved their symbol's live price by more than 2%."""
    output, run = _new_run(spark)
    price_alerts.raise_price_alerts(
        _stream_log(spark, data_dir), output, run
    ).awaitTermination()
    return price_alerts.outbox_table(spark, output).read()


def stream_label_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label logged trades, including late ones, by their symbol's next price in trade-time order."""
    output, run = _new_run(spark)
    labels.keep_labels(_stream_log(spark, data_dir), output, run).awaitTermination()
    return labels.LiveLabels(spark, output).read()


def stream_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each trade's latency from the feed to the log."""
    output, run = _new_run(spark)
    latency.start_latency_stream(
        _stream_frames(spark, data_dir), _stream_log(spark, data_dir), output, run
    ).awaitTermination()
    return latency.latency_table(spark, output).read()


def stream_online_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged trade with a model trained only on earlier trades, and return it with its label."""
    output, run = _new_run(spark)
    learner = OnlineLearner(spark, output)
    learner.start(_stream_log(spark, data_dir), run).awaitTermination()
    return learner.read()


def delivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard, offset and payload size of every message delivered to a log consumer."""
    output, run = _new_run(spark)
    payload_bytes = F.octet_length("payload").alias("payload_bytes")
    log = stream_log(spark, table_path(data_dir, "trade_log"), run.checkpoint)
    positions = log.select("message_id", "log_shard", "log_offset", payload_bytes)
    run.append_to(positions, Table(spark, output)).awaitTermination()
    return Table(spark, output).read()


def tapped_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages from ``tap_trade_stream`` by JSON type and key set."""
    return (
        tap_trade_stream(spark, data_dir)
        .groupBy("json_kind", "key_list")
        .agg(F.count("*").alias("message_count"))
    )


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to a history table without scoring it."""
    return _build_unscored_history(spark, data_dir).select(
        "message_id", *TRADE_COLUMNS, "trade_date"
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log in a history table and count, per trade date, all records and those logged on a later date."""
    is_late = utc_date(F.unix_millis("logged_at")) > F.col("trade_date")
    by_date = _build_unscored_history(spark, data_dir).groupBy("trade_date")
    return by_date.agg(
        F.count("*").alias("record_count"), F.count_if(is_late).alias("late_count")
    )


def enrichment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enriched records per trade date and prediction. The counts sum to the number of log messages."""
    by_date_and_prediction = _build_enriched_history(spark, data_dir).groupBy(
        "trade_date", "prediction_ok", "prediction"
    )
    return by_date_and_prediction.agg(F.count("*").alias("record_count"))


def _stream_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "trade_log")


def _stream_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_frames")


def _new_run(spark: SparkSession) -> tuple[str, StreamRun]:
    run_dir = scratch_path(spark, "stream")
    # This checkpoint is never resumed, so the state partition count only needs to match the current parallelism.
    return f"{run_dir}/output", StreamRun(
        f"{run_dir}/progress", state_partitions=spark.sparkContext.defaultParallelism
    )


def _run_live_aggregate(
    spark: SparkSession, data_dir: str, aggregate: aggregates.LiveAggregate
) -> DataFrame:
    output, run = _new_run(spark)
    aggregate.start(_stream_log(spark, data_dir), output, run).awaitTermination()
    return aggregate.read(spark, output)


def _build_unscored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    output, run = _new_run(spark)
    enrich.store_records(
        to_records(_stream_log(spark, data_dir)), output, run
    ).awaitTermination()
    return history_table(spark, output).read()


def _build_enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    output, run = _new_run(spark)
    enrich.enrich_log(
        _stream_log(spark, data_dir), publish_model(spark, data_dir), output, run
    ).awaitTermination()
    return history_table(spark, output).read()
