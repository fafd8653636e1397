"""Streaming aggregate tables over the trade log that accept arbitrarily late trades.

The aggregations run in update mode: partial aggregation limits skew from high-volume symbols, and each
batch writes only the rows it changed. There is no watermark, because it would drop late trades. State
holds one entry per result row, so it grows with the time range covered rather than the trade count.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.functions.epoch import (
    DAY_MS,
    MINUTE_MS,
    bucket_number,
    bucket_start,
    saturating_subtract,
)
from ticklane.functions.trades import BUY, SELL
from ticklane.operators.usable import filter_with_symbol_and_time, filter_valid_price
from ticklane.operators.wire import decode_trades
from ticklane.plans.dashboard.estimates import median_price
from ticklane.plans.market.bars import build_price_bars
from ticklane.schemas import LOG_ORDER
from ticklane.sources.tables import KeyedTable
from ticklane.streaming.run import StreamRun


@dataclass(frozen=True)
class LiveAggregate:
    """An aggregation of decoded trades, with its result's key columns and an optional time key to partition by."""

    aggregate: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    time_key: str | None = None

    def start(self, log: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
        """Start a query that aggregates log messages and upserts the results into the table at ``path``."""
        return run.upsert_into(
            self.aggregate(decode_trades(log)), self._table(log.sparkSession, path)
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the current snapshot of the result table."""
        return self._table(spark, path).read()

    def _table(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(
            spark,
            path,
            self.keys,
            slot=bucket_number(self.time_key, DAY_MS) if self.time_key else None,
        )


def minute_bars(trades: DataFrame) -> DataFrame:
    """Build one-minute OHLCV bars per symbol by trade time."""
    return build_price_bars(trades, MINUTE_MS, LOG_ORDER).select(
        "symbol",
        "bucket_ms",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "trade_count",
    )


def latest_prices(trades: DataFrame) -> DataFrame:
    """Return the latest trade per symbol by trade time. A late-arriving older trade only increments the count."""
    latest_trade = F.max_by(
        F.struct("message_id", "original_time", "price", "side"), F.struct(*LOG_ORDER)
    )
    latest_df = (
        filter_valid_price(trades)
        .groupBy("symbol")
        .agg(latest_trade.alias("last"), F.count("*").alias("trade_count"))
    )
    return latest_df.select("symbol", "last.*", "trade_count")


def median_price_by_side(trades: DataFrame) -> DataFrame:
    """Compute the approximate hourly median price per side. State holds a sketch rather than individual prices."""
    return median_price(trades, "side")


def sliding_side_balance(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Count buys and sells per symbol in sliding windows of length ``minutes`` with a one-minute slide."""
    trade_minute = bucket_start("original_time", MINUTE_MS)
    window_starts = F.explode(
        F.array_distinct(
            F.array(
                *(
                    saturating_subtract(trade_minute, offset * MINUTE_MS)
                    for offset in range(minutes)
                )
            )
        )
    )
    windowed_df = (
        filter_with_symbol_and_time(trades)
        .filter(F.col("side").isin(BUY, SELL))
        .withColumn("window_start_ms", window_starts)
    )
    buy_count = F.count_if(F.col("side") == BUY)
    return windowed_df.groupBy("symbol", "window_start_ms").agg(
        buy_count.alias("buy_count"),
        (F.count("*") - buy_count).alias("sell_count"),
        (100.0 * buy_count / F.count("*")).alias("buy_pct"),
    )


MINUTE_BARS = LiveAggregate(minute_bars, ("symbol", "bucket_ms"), "bucket_ms")
LATEST_PRICES = LiveAggregate(latest_prices, ("symbol",))
MEDIAN_PRICES = LiveAggregate(median_price_by_side, ("side", "bucket_ms"), "bucket_ms")
SIDE_BALANCE = LiveAggregate(
    sliding_side_balance, ("symbol", "window_start_ms"), "window_start_ms"
)
