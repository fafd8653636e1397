"""Changes in universe membership over time, and point-in-time membership for each trade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.epoch import DAY_MS, HOUR_MS, bucket_number
from ticklane.operators.buckets import explode_steps
from ticklane.operators.joins import lookup_join
from ticklane.operators.series import Series, next_value
from ticklane.operators.usable import filter_with_symbol_and_time
from ticklane.plans.catalog.replies import RESPONSE_ORDER, decode_successful_responses
from ticklane.plans.catalog.universe import UniverseRule, select_universe
from ticklane.sources.scratch import materialize


def universe_changes(
    responses: DataFrame, rule: UniverseRule = UniverseRule()
) -> DataFrame:
    """Return the symbols that enter or leave the universe at each successful response, with their rank as a member."""
    successful_responses = decode_successful_responses(responses)
    next_response_ids = (
        _build_response_series(successful_responses)
        .measure(next_id=next_value("response_id"))
        .select("response_id", "next_id")
    )
    # Emit "entered" at a member's own response and "left" at the next; the events cancel out if it remains a member.
    entry_and_exit = F.stack(
        F.lit(2), "response_id", F.lit("entered"), "next_id", F.lit("left")
    )
    members = _get_universe_members(successful_responses, rule).join(
        next_response_ids, "response_id"
    )
    events = members.select(
        "symbol", "volume_rank", entry_and_exit.alias("reply", "movement")
    )
    event_counts = events.groupBy(F.col("reply").alias("response_id"), "symbol").agg(
        F.min("movement").alias("movement"),
        F.min("volume_rank").alias("volume_rank"),
        F.count("*").alias("moves"),
    )
    return event_counts.filter(
        F.col("response_id").isNotNull() & (F.col("moves") == 1)
    ).drop("moves")


def with_universe_rank(
    history: DataFrame, responses: DataFrame, rule: UniverseRule = UniverseRule()
) -> DataFrame:
    """Enrich each trade with the response effective at its time, its symbol's rank there, and ``in_universe``.

    This is an as-of join. Each response is exploded into the hourly buckets of its validity interval,
    so a trade is compared only with the responses in its own hour.
    """
    successful_responses = materialize(decode_successful_responses(responses))
    latest_hour = (
        successful_responses.agg(
            F.max(bucket_number(_effective_from_ms(), HOUR_MS))
        ).first()[0]
        or 0
    )
    validity_intervals = _build_response_series(successful_responses).measure(
        until_ms=next_value("from_ms")
    )
    end_hour = F.coalesce(bucket_number("until_ms", HOUR_MS), F.lit(latest_hour))
    response_hours = explode_steps(
        validity_intervals, "hour", bucket_number("from_ms", HOUR_MS), end_hour, 1
    )
    responses_by_hour = response_hours.groupBy("hour").agg(
        F.collect_list(F.struct("from_ms", *RESPONSE_ORDER)).alias("replies")
    )

    trades = filter_with_symbol_and_time(history)
    # The latest response never expires, so clamp the join key of later trades to its hour.
    join_hour = F.least(bucket_number("original_time", HOUR_MS), F.lit(latest_hour))
    candidate_responses = F.filter(
        "replies", lambda response: response["from_ms"] <= F.col("original_time")
    )
    matched = lookup_join(
        trades.withColumn("hour", join_hour), responses_by_hour, ["hour"], "left"
    ).select(
        *trades.columns,
        F.array_max(candidate_responses)["response_id"].alias("response_id"),
    )
    ranked = lookup_join(
        matched,
        _get_universe_members(successful_responses, rule),
        ["response_id", "symbol"],
        "left",
    )
    return ranked.withColumn("in_universe", F.col("volume_rank").isNotNull())


def _get_universe_members(
    successful_responses: DataFrame, rule: UniverseRule
) -> DataFrame:
    return (
        select_universe(successful_responses, rule)
        .groupBy("response_id", "symbol")
        .agg(F.min("volume_rank").alias("volume_rank"))
    )


def _build_response_series(successful_responses: DataFrame) -> Series:
    effective_times = successful_responses.select(
        *RESPONSE_ORDER, _effective_from_ms().alias("from_ms")
    )
    return Series(effective_times, [], RESPONSE_ORDER, bucket_number("from_ms", DAY_MS))


def _effective_from_ms() -> Column:
    """Round ``fetched_at`` up to epoch milliseconds, giving the earliest trade time the response applies to."""
    return bucket_number(F.unix_micros("fetched_at") + 999, 1_000)
