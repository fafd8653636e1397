"""Detect sudden moves in the live price and write alerts to an outbox for a notifier to send.

State keyed by symbol would route all trades of a hot symbol through a single task. A symbol's live price
is simply the latest of its earlier arrivals, so it is computed in parallel as a running maximum instead.

Alerts are never retracted, so batches must follow arrival order. An out-of-order batch is evaluated
as if it had arrived last, logged as a warning, and recorded in ``out_of_order_table``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.operators.joins import lookup_join
from ticklane.operators.series import Series, preceding_max
from ticklane.operators.usable import filter_valid_price
from ticklane.operators.wire import decode_trades
from ticklane.schemas import ARRIVAL_ORDER
from ticklane.sources.scratch import materialize
from ticklane.sources.tables import Table, union_existing
from ticklane.streaming.run import StreamRun

logger = logging.getLogger(__name__)

# Field order matters: quotes are compared by trade time, with ties broken by the latest arrival.
_QUOTE_COLUMNS = ("original_time", *ARRIVAL_ORDER, "price")


def outbox_table(spark: SparkSession, output: str) -> Table:
    """Return the append-only table of alerts raised so far."""
    return Table(spark, f"{output}/outbox")


def out_of_order_table(spark: SparkSession, output: str) -> Table:
    """Return the table that counts, per batch and symbol, trades processed after a later arrival of that symbol."""
    return Table(spark, f"{output}/disorder")


def raise_price_alerts(
    log: DataFrame, output: str, run: StreamRun, min_move: float = 0.02
) -> StreamingQuery:
    """Append an alert for each trade that moves its symbol's live price by more than ``min_move``.

    A trade that is older than one already seen neither updates the live price nor raises an alert.
    """
    alerts_table = outbox_table(log.sparkSession, output)
    report_table = out_of_order_table(log.sparkSession, output)
    live_prices_table = Table(log.sparkSession, f"{output}/live_prices")

    def process_batch(batch: DataFrame, tag: str) -> None:
        new_trades = materialize(batch).withColumns(
            {"is_new": F.lit(True), "arrival": F.struct(*ARRIVAL_ORDER)}
        )
        trades = union_existing(new_trades, live_prices_table.read_before(tag))
        out_of_order_counts = materialize(
            _count_out_of_order_trades(
                new_trades, trades.filter(~F.col("is_new"))
            ).withColumn("batch", F.lit(tag))
        )
        if symbol_count := out_of_order_counts.count():
            logger.warning(
                "Batch %s breaks the arrival order of %d symbols; see %s",
                tag,
                symbol_count,
                report_table.path,
            )
        if symbol_count or not report_table.exists():
            report_table.append(out_of_order_counts, tag)
        alerts_table.append(_detect_price_moves(trades.drop("arrival"), min_move), tag)
        latest_quote = F.max(F.struct(*_QUOTE_COLUMNS)).alias("quote")
        last_arrival = F.max("arrival").alias("arrival")
        latest_prices = trades.groupBy("symbol").agg(latest_quote, last_arrival)
        live_prices_table.replace(
            latest_prices.select(
                "symbol", "quote.*", "arrival", F.lit(False).alias("is_new")
            ),
            tag,
        )

    return run.each_batch(
        filter_valid_price(decode_trades(log)).select("symbol", *_QUOTE_COLUMNS),
        process_batch,
    )


def _count_out_of_order_trades(
    new_trades: DataFrame, stored_prices: DataFrame
) -> DataFrame:
    joined = lookup_join(
        new_trades,
        stored_prices.select("symbol", F.col("arrival").alias("judged_up_to")),
        ["symbol"],
    )
    out_of_order_by_symbol = joined.filter(
        F.col("arrival") < F.col("judged_up_to")
    ).groupBy("symbol")
    return out_of_order_by_symbol.agg(
        F.count("*").alias("trade_count"),
        F.min("arrival")["message_id"].alias("first_message_id"),
    )


def _detect_price_moves(trades: DataFrame, min_move: float) -> DataFrame:
    """Return price moves above ``min_move``. A stored price sorts first, so it is a baseline and never alerts."""
    arrivals = Series.of_events(trades, ["symbol"], ["is_new", *ARRIVAL_ORDER])
    with_live_price = arrivals.measure(live=preceding_max(F.struct(*_QUOTE_COLUMNS)))
    change = F.col("price") / F.col("live.price") - 1
    return with_live_price.filter(
        (F.col("original_time") >= F.col("live.original_time"))
        & (F.abs(change) > min_move)
    ).select(
        "message_id",
        "symbol",
        "original_time",
        "price",
        F.col("live.price").alias("previous_price"),
        (100 * change).alias("change_pct"),
    )
