"""Deduplicate trades that were stored more than once by write retries and replays.

Trade IDs are not unique across symbols, so the key includes both. Deduplication uses partial
aggregation instead of window ranking, so heavily duplicated trades do not cause data skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.trades import all_not_null
from ticklane.operators.wire import TRADE_COLUMNS, decode_trades
from ticklane.schemas import ARRIVAL_ORDER
from ticklane.sources.history import history_table, with_trade_date
from ticklane.sources.scratch import materialize, scratch_scope
from ticklane.sources.tables import KeyedTable, Table

TRADE_KEY = ("trade_id", "symbol")
_COMPARISON_COLUMNS = ("original_time", "price", "quantity", "side")
_VALUE_COLUMNS = (
    *(name for name in TRADE_COLUMNS if name not in TRADE_KEY),
    "prediction",
)


def deduplicate_trades(history: DataFrame) -> DataFrame:
    """Return the first stored record for each trade, with ``copy_count`` and a flag for conflicting duplicates.

    Records with a null symbol or trade ID cannot be matched and are always kept.
    """
    columns = history.drop("copy_count", "has_conflict").columns
    unmatched_id = F.when(~all_not_null(*TRADE_KEY), F.col("record_id"))
    values = F.struct(*_COMPARISON_COLUMNS)
    deduplicated = history.groupBy(*TRADE_KEY, unmatched_id.alias("unmatched_id")).agg(
        F.min_by(
            F.struct(*(name for name in columns if name not in TRADE_KEY)), "record_id"
        ).alias("kept"),
        F.count("*").alias("copy_count"),
        (F.min(values) != F.max(values)).alias("has_conflict"),
    )
    return deduplicated.select("*", "kept.*").select(
        *columns, "copy_count", "has_conflict"
    )


def dedupe_history(history: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated history to ``path`` and read it back."""
    table = history_table(history.sparkSession, path)
    # The aggregation partitions rows by trade key, so without the hint every task would write to every date partition.
    table.replace(
        with_trade_date(deduplicate_trades(history)).hint("rebalance", "trade_date")
    )
    return table.read()


def open_keyed_history(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``merge_log`` upserts into, which has one row per trade."""
    return KeyedTable(spark, f"{output}/trades", TRADE_KEY)


def init_keyed_history(history: DataFrame, output: str) -> None:
    """Create the keyed table from ``history`` if it does not exist. Records with null keys are quarantined."""
    spark = history.sparkSession
    table = open_keyed_history(spark, output)
    if not table.changes.exists():
        Table(spark, f"{output}/keyless_records").replace(
            history.filter(~all_not_null(*TRADE_KEY))
        )
        table.upsert(
            _deduplicate_by_trade_key(
                history, F.min_by(F.struct(*_VALUE_COLUMNS), "record_id")
            )
        )


def merge_log(log: DataFrame, output: str) -> DataFrame:
    """Upsert a log into the keyed table, and return the table with each trade's ``outcome``.

    A trade's latest message overwrites its stored values, even with nulls, and clears its prediction.
    Only those trades are written, in a single commit, so an interrupted merge is safe to retry.
    Messages with null keys are quarantined in ``keyless_messages``, deduplicated by ``message_id``.
    """
    spark = log.sparkSession
    has_key = all_not_null(*TRADE_KEY)
    decoded = decode_trades(log).withColumn("prediction", F.lit(None).cast("int"))
    table = open_keyed_history(spark, output)
    keyless_table = KeyedTable(spark, f"{output}/keyless_messages", ["message_id"])
    with scratch_scope(spark):
        messages = materialize(
            decoded.withColumn("payload", F.when(~has_key, F.col("payload")))
        )
        keyless_table.upsert(messages.filter(~has_key).select(*log.columns))
        table.upsert(
            _deduplicate_by_trade_key(
                messages, F.max_by(F.struct(*_VALUE_COLUMNS), F.struct(*ARRIVAL_ORDER))
            )
        )
    return table.read_with_outcome().select(
        "symbol", "trade_id", *_VALUE_COLUMNS, "outcome"
    )


def _deduplicate_by_trade_key(trades: DataFrame, agg_expr: Column) -> DataFrame:
    keyed_trades = trades.filter(all_not_null(*TRADE_KEY))
    return (
        keyed_trades.groupBy(*TRADE_KEY)
        .agg(agg_expr.alias("winner"))
        .select(*TRADE_KEY, "winner.*")
    )
