"""Catalog jobs and their intermediate steps, as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.plans.catalog import instruments, membership, replies, universe
from ticklane.sources.dataset import read_table
from ticklane.sources.scratch import scratch_path


def select_symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 100 USDT instruments by volume per response, in subscription batches of ten."""
    return universe.publish_universe(
        _read_responses(spark, data_dir), scratch_path(spark, "universe")
    )


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols to subscribe to or unsubscribe from after each response."""
    return membership.universe_changes(_read_responses(spark, data_dir))


def trades_in_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored trade's symbol was in the universe at trade time."""
    history = read_table(spark, data_dir, "trade_history").select(
        "record_id", "symbol", "original_time"
    )
    ranked = membership.with_universe_rank(history, _read_responses(spark, data_dir))
    return ranked.select(
        "record_id", "symbol", "response_id", "volume_rank", "in_universe"
    )


def upsert_instrument_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into an instrument table and read it back."""
    path = scratch_path(spark, "instruments")
    instruments.upsert_instruments(_read_responses(spark, data_dir), path)
    return instruments.read_instruments(spark, path)


def decoded_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw response into its return code, message and entry count."""
    return _with_entry_count(replies.decode_responses(_read_responses(spark, data_dir)))


def successful_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful responses, which are eligible for universe selection."""
    return _with_entry_count(_read_successful_responses(spark, data_dir)).select(
        "response_id", "fetched_at", "entry_count"
    )


def listed_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instruments of every successful response, with their list positions."""
    return replies.explode_instruments(
        _read_successful_responses(spark, data_dir)
    ).drop("fetched_at")


def tradable_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instruments that are quoted in USDT and open for trading."""
    return universe.filter_tradable(listed_instruments(spark, data_dir)).drop(
        "quote_coin", "trading_status"
    )


def instruments_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tradable instruments in each response by 24-hour volume."""
    return universe.rank_by_volume(tradable_instruments(spark, data_dir))


def top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 symbols by volume for each response."""
    return _load_universe(spark, data_dir).select(
        "response_id", "volume_rank", "symbol"
    )


def subscription_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a subscribe request for each batch of ten ranked symbols."""
    requests = universe.build_subscribe_requests(_load_universe(spark, data_dir))
    return requests.select(
        "response_id", "batch_id", "op", F.array_join("args", ",").alias("args")
    )


def subscribed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed topic of every symbol that has been in a universe."""
    return _load_universe(spark, data_dir).select("symbol", "topic").distinct()


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_responses")


def _read_successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.decode_successful_responses(_read_responses(spark, data_dir))


def _load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.select_universe(_read_successful_responses(spark, data_dir))


def _with_entry_count(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("entry_count", F.size("entries")).drop("entries")
