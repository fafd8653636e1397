"""Distinguish dead subscriptions from quiet markets.

A subscription is dead if its connection received no trades for the symbol while other connections
did. The trade count for an interval is the difference between the cumulative counts at its
boundaries, which avoids a range join between frames and connections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.trades import topic_name
from ticklane.operators.joins import lookup_join
from ticklane.operators.series import Series, running_sum
from ticklane.plans.feed.frames import decode_frames
from ticklane.sources.scratch import materialize

_SUBSCRIPTION_KEY = ["connection_id", "topic"]
_MAX_TIME = 2**63 - 1


def subscription_coverage(frames: DataFrame, connections: DataFrame) -> DataFrame:
    """Count trades per connection and subscribed symbol while it was open, on that connection and on others.

    The ``outcome`` is ``active``, ``dead`` or ``quiet``. Only the symbol's exact trade topic is counted,
    and duplicate frames are counted once.
    """
    opened = F.unix_micros("opened_at")
    closed = F.coalesce(F.unix_micros("closed_at"), F.lit(_MAX_TIME))
    subscriptions = connections.select(
        "connection_id",
        opened.alias("opened"),
        F.greatest(opened, closed).alias("closed"),
        F.explode(F.array_distinct(F.array_compact("symbols"))).alias("symbol"),
    ).withColumn("topic", topic_name("symbol"))

    received_at = F.unix_micros("received_at").alias("at")
    trade_count = F.size("data").alias("trades")
    received = materialize(
        decode_frames(frames)
        .select("frame_id", *_SUBSCRIPTION_KEY, received_at, trade_count)
        .distinct()
    )
    is_open = (F.col("at") >= F.col("opened")) & (F.col("at") < F.col("closed"))
    by_subscription = (
        lookup_join(received, subscriptions, _SUBSCRIPTION_KEY)
        .filter(is_open)
        .groupBy(*_SUBSCRIPTION_KEY)
    )
    counts = _count_trades_while_open(received, subscriptions).join(
        by_subscription.sum("trades"), _SUBSCRIPTION_KEY, "left"
    )

    own_count = F.coalesce("sum(trades)", F.lit(0))
    return counts.join(subscriptions, _SUBSCRIPTION_KEY).select(
        "connection_id",
        "symbol",
        own_count.alias("trade_count"),
        (F.col("anywhere") - own_count).alias("elsewhere_count"),
        F.when(own_count > 0, "active")
        .when(F.col("anywhere") > 0, "dead")
        .otherwise("quiet")
        .alias("outcome"),
    )


def _count_trades_while_open(
    received: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Count trades on each subscription's topic across all connections. Open and close events sort first on ties."""
    bounds = F.stack(F.lit(2), "opened", F.lit(-1), "closed", F.lit(1)).alias(
        "at", "sign"
    )
    boundary_events = subscriptions.select(
        "topic", bounds, F.col("connection_id").alias("id"), F.lit(0).alias("trades")
    )
    frame_events = received.filter(F.col("topic").isNotNull()).select(
        "topic", "at", F.lit(2), "frame_id", "trades"
    )
    events = Series.of_events(
        boundary_events.union(frame_events), ["topic"], ["at", "sign", "id"]
    )
    boundary_totals = events.measure(so_far=running_sum("trades")).filter(
        F.col("sign") < 2
    )
    by_subscription = boundary_totals.groupBy(
        F.col("id").alias("connection_id"), "topic"
    )
    return by_subscription.agg(F.sum(F.col("sign") * F.col("so_far")).alias("anywhere"))
