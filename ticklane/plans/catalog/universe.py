"""Select the universe: the highest-volume instruments in a catalog response, batched into feed subscriptions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions.trades import topic_name
from ticklane.plans.catalog import replies
from ticklane.sources.exports import write_json
from ticklane.sources.tables import Table


@dataclass(frozen=True)
class UniverseRule:
    """Instrument selection criteria and the number of symbols per feed connection."""

    quote_coin: str = "USDT"
    status: str = "Trading"
    size: int = 100
    batch_size: int = 10


def filter_tradable(
    instruments: DataFrame, rule: UniverseRule = UniverseRule()
) -> DataFrame:
    """Keep instruments with a non-null symbol whose quote coin and status exactly match the rule."""
    return instruments.filter(
        F.col("symbol").isNotNull()
        & (F.col("quote_coin") == rule.quote_coin)
        & (F.col("trading_status") == rule.status)
    )


def rank_by_volume(instruments: DataFrame) -> DataFrame:
    """Add ``volume_rank`` within each response, breaking ties by list position.

    Each window partition is bounded by the size of one response, which arrived as a single row.
    """
    volume_window = Window.partitionBy("response_id").orderBy(
        F.desc("volume_24h"), "pos"
    )
    return instruments.withColumn("volume_rank", F.row_number().over(volume_window))


def with_batches(ranked: DataFrame, batch_size: int) -> DataFrame:
    """Add a zero-based ``batch_id``, assigned in rank order, and each symbol's ``topic``."""
    batch_id = F.floor((F.col("volume_rank") - 1) / batch_size).cast("int")
    return ranked.withColumns({"batch_id": batch_id, "topic": topic_name("symbol")})


def select_universe(
    successful_responses: DataFrame, rule: UniverseRule = UniverseRule()
) -> DataFrame:
    """Select the universe for each response. Duplicate entries for a symbol are ranked separately."""
    ranked = rank_by_volume(
        filter_tradable(replies.explode_instruments(successful_responses), rule)
    )
    top = with_batches(
        ranked.filter(F.col("volume_rank") <= rule.size), rule.batch_size
    )
    return top.select(
        "response_id", "volume_rank", "symbol", "volume_24h", "batch_id", "topic"
    )


def get_latest_symbols(
    responses: DataFrame, rule: UniverseRule = UniverseRule()
) -> list[str]:
    """Return the latest successful response's universe in rank order, up to ``rule.size`` symbols."""
    latest_response = (
        replies.decode_successful_responses(responses)
        .orderBy(*map(F.desc, replies.RESPONSE_ORDER))
        .limit(1)
    )
    ranked = (
        select_universe(latest_response, rule).select("volume_rank", "symbol").collect()
    )
    return [symbol for _, symbol in sorted(ranked)]


def build_subscribe_requests(universe: DataFrame) -> DataFrame:
    """Build the subscribe request (``op`` and ``args``) that a collector sends for each batch."""
    sorted_topics = F.sort_array(F.collect_list(F.struct("volume_rank", "topic")))
    return universe.groupBy("response_id", "batch_id").agg(
        F.lit("subscribe").alias("op"), sorted_topics["topic"].alias("args")
    )


def publish_universe(
    responses: DataFrame, output_dir: str, rule: UniverseRule = UniverseRule()
) -> DataFrame:
    """Select the symbols to collect from each catalog response and return the stored universe.

    Writes the tables ``universe`` and ``failed_replies`` and the JSON export ``subscriptions``.
    """
    spark = responses.sparkSession
    decoded = replies.decode_responses(responses)
    Table(spark, f"{output_dir}/failed_replies").replace(replies.filter_failed(decoded))
    table = Table(spark, f"{output_dir}/universe")
    table.replace(select_universe(replies.filter_successful(decoded), rule))
    universe = table.read()
    write_json(build_subscribe_requests(universe), f"{output_dir}/subscriptions")
    return universe
