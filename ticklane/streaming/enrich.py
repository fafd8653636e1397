"""Score live trades and append them to the history table.

These queries are stateless, need no shuffle, and run no Python on the executors when using the forest model.
They have no watermark: even late or malformed messages are stored, partitioned by trade date.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.plans.catalog.universe import UniverseRule, get_latest_symbols
from ticklane.plans.feed.frames import decode_frames, filter_universe, explode_trades
from ticklane.plans.history.records import DISPLAY_COLUMNS, to_records
from ticklane.plans.learning.external import BatchScorer, Scorer, score_with_fallback
from ticklane.plans.learning.forest import ModelStore, with_prediction
from ticklane.sources.history import history_table
from ticklane.streaming.run import StreamRun

# The path of a saved forest model, or a user-defined scorer.
Model = str | Scorer | BatchScorer


def store_records(
    records: DataFrame,
    history_path: str,
    run: StreamRun,
    on_stored: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Append a stream of records to a history table, creating it on the first write.

    ``on_stored`` is called after a batch is written but before it is committed to the checkpoint, for example
    to notify downstream readers. If the job fails at that point, the batch is replayed but not written again.
    """
    history = history_table(records.sparkSession, history_path)

    def write_batch(batch: DataFrame, tag: str) -> None:
        history.append(batch, tag)
        if on_stored:
            on_stored()

    return run.each_batch(records, write_batch)


def score_records(log: DataFrame, model: Model) -> DataFrame:
    """Convert log messages to scored records. A saved model is loaded eagerly and must exist."""
    if isinstance(model, str):
        return with_prediction(
            to_records(log), ModelStore(log.sparkSession, model).load()
        )
    scored = score_with_fallback(to_records(log), model)
    return scored.withColumn("prediction_ok", F.col("outcome") == "scored")


def enrich_log(
    log: DataFrame, model: Model, history_path: str, run: StreamRun
) -> StreamingQuery:
    """Start the main job: decode and score every log message, and append it to the history table."""
    return store_records(score_records(log, model), history_path, run)


def enrich_to_sink(
    log: DataFrame,
    model: Model,
    sink_format: str,
    options: Mapping[str, str],
    run: StreamRun,
    whole: bool = False,
) -> StreamingQuery:
    """Write scored records to any streaming sink on the classpath, such as a search index.

    Only the display columns are written by default. Set ``whole`` to write full records, as in the history table.
    """
    writer = (
        score_records(log, model)
        .select("*" if whole else list(DISPLAY_COLUMNS))
        .writeStream.format(sink_format)
    )
    return run.start(log.sparkSession, writer.options(**options))


def enrich_with_newest_model(
    log: DataFrame, model_path: str, history_path: str, run: StreamRun
) -> StreamingQuery:
    """Start the main job, scoring each micro-batch with the latest published model.

    Each record includes its ``model_version``. A replayed batch keeps its originally stored scores.
    """
    model_store = ModelStore(log.sparkSession, model_path)
    history = history_table(log.sparkSession, history_path)
    load_model = lru_cache(maxsize=1)(model_store.load)
    load_model(model_store.latest())

    def score_and_store(records: DataFrame, tag: str) -> None:
        version = model_store.latest()
        history.append(
            with_prediction(records, load_model(version)).withColumn(
                "model_version", F.lit(version.number)
            ),
            tag,
        )

    return run.each_batch(to_records(log), score_and_store)


def enrich_feed(
    frames: DataFrame,
    catalog_responses: DataFrame,
    model_path: str,
    history_path: str,
    run: StreamRun,
    rule: UniverseRule = UniverseRule(),
) -> StreamingQuery:
    """Run the feed-to-history pipeline as a single query, without an intermediate log.

    The symbol universe, taken from the latest catalog response, and the model are both fixed at startup.
    """
    trades = explode_trades(
        filter_universe(
            decode_frames(frames), get_latest_symbols(catalog_responses, rule)
        )
    )
    # Duplicate frames are not removed, so each resulting message needs a unique id.
    message_id = F.xxhash64(F.expr("uuid()")).alias("message_id")
    messages = trades.select(
        message_id, "frame_id", "pos", "received_at", F.col("message").alias("payload")
    )
    return enrich_log(messages, model_path, history_path, run)
