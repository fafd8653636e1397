"""Deduplicate trades that the log delivers more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.functions.trades import all_not_null
from ticklane.operators.wire import TRADE_COLUMNS, decode_trades
from ticklane.plans.history.copies import TRADE_KEY
from ticklane.schemas import ARRIVAL_ORDER
from ticklane.sources.scratch import materialize
from ticklane.sources.tables import KeyedTable, Table, union_existing
from ticklane.streaming.run import StreamRun


def deduplicated_trades_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each trade's first delivery. Updates are rare, so compaction is left to the caller."""
    return KeyedTable(spark, f"{output}/trades", TRADE_KEY, fold_after=None)


def keyless_messages_table(spark: SparkSession, output: str) -> Table:
    """Return the table of messages, with payloads, that lack the symbol or trade id needed to deduplicate them."""
    return Table(spark, f"{output}/keyless")


def dedupe_log(log: DataFrame, output: str, run: StreamRun) -> StreamingQuery:
    """Keep the first delivery of each trade, regardless of how late or out of order its duplicates arrive.

    The state store is on disk, partitioned across the cluster, and holds only the log time and id of each
    trade's earliest message so far. A micro-batch writes a trade only if it contains that message.
    """
    trades_table = deduplicated_trades_table(log.sparkSession, output)
    keyless_table = keyless_messages_table(log.sparkSession, output)
    has_key = all_not_null(*TRADE_KEY)
    value_columns = [name for name in TRADE_COLUMNS if name not in TRADE_KEY]

    def process_batch(batch: DataFrame, tag: str) -> None:
        batch_df = materialize(batch)
        keyless_table.append(
            batch_df.filter(~has_key).select(*ARRIVAL_ORDER, "payload"), tag
        )
        delivery = F.when(
            F.col("first_id").isNull(), F.struct(*ARRIVAL_ORDER, *value_columns)
        )
        by_trade = batch_df.filter(has_key).groupBy(*TRADE_KEY)
        earliest_deliveries = by_trade.agg(
            F.min(delivery).alias("own"), F.max("first_id").alias("first_id")
        )
        trades_table.upsert(
            earliest_deliveries.filter(
                F.col("own.message_id") == F.col("first_id")
            ).select(*TRADE_KEY, "own.*"),
            tag,
        )

    keyless_payload = F.when(~has_key, F.col("payload")).alias("payload")
    deliveries = decode_trades(log).select(
        *ARRIVAL_ORDER, *TRADE_COLUMNS, keyless_payload
    )
    first_id = F.min(F.struct(*ARRIVAL_ORDER))["message_id"].alias("first_id")
    first_message_ids = deliveries.filter(has_key).groupBy(*TRADE_KEY).agg(first_id)
    return run.each_batch(
        union_existing(deliveries, first_message_ids), process_batch, "update"
    )
