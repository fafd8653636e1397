"""Convert feed frames to one JSON message per trade. The individual steps support batch and streaming input."""

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.json_values import variant_kind
from ticklane.functions.trades import (
    topic_ends_with_any,
    topic_ends_with_one_of,
    topic_names_any,
)
from ticklane.operators.joins import lookup_join
from ticklane.operators.json_text import STRICT_JSON_OPTIONS, with_parsed_json

# Trade arrival order. frame_row keeps the trades from each copy of a duplicate frame together.
FEED_ORDER = ("received_at", "frame_id", "frame_row", "pos")

_FRAME_SCHEMA = "struct<topic: string, data: array<string>>"
_TOPIC_MATCHERS = {"suffix": topic_ends_with_any, "exact": topic_names_any}


def decode_frames(frames: DataFrame) -> DataFrame:
    """Replace ``body`` with ``is_readable``, ``topic`` and ``data`` (an array of JSON strings).

    No frames are dropped. ``data`` is empty unless the body contains an array under that key.
    """
    parsed = with_parsed_json(frames, "_frame", "body", _FRAME_SCHEMA)
    decoded_columns = {
        "is_readable": F.col("_frame").isNotNull(),
        "topic": F.col("_frame.topic"),
        "data": F.coalesce(
            _as_json_text(F.col("_frame.data"), F.col("body")), F.array()
        ),
    }
    return parsed.withColumns(decoded_columns).drop("_frame", "body")


def with_subscriptions(frames: DataFrame, connections: DataFrame) -> DataFrame:
    """Add the ``symbols`` that the frame's connection subscribed to; null for an unknown connection."""
    return lookup_join(
        frames,
        connections.select("connection_id", "symbols"),
        ["connection_id"],
        "left",
    )


def filter_subscribed(
    frames: DataFrame,
    connections: DataFrame,
    match: Literal["suffix", "exact"] = "suffix",
) -> DataFrame:
    """Keep decoded frames whose topic matches one of their connection's symbols, without duplicating rows.

    ``suffix`` also matches other channels and longer symbols, such as ``1000AAAUSDT`` for
    ``AAAUSDT``; ``exact`` matches only the symbol's trade topic.
    """
    subscribed = with_subscriptions(frames, connections).filter(
        _TOPIC_MATCHERS[match]("topic", "symbols")
    )
    return subscribed.select(*frames.columns)


def filter_universe(frames: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Keep decoded frames whose topic ends with a symbol in the universe, regardless of connection."""
    return frames.filter(topic_ends_with_one_of("topic", symbols))


def explode_trades(frames: DataFrame) -> DataFrame:
    """Explode ``data`` into one row per element, with its index as ``pos`` and unvalidated JSON as ``message``."""
    return frames.select("*", F.posexplode("data").alias("pos", "message")).drop(
        "data", "is_readable"
    )


def extract_subscribed_messages(
    raw_frames: DataFrame, connections: DataFrame
) -> DataFrame:
    """Extract subscribed trade messages and their feed ordering columns from a table or micro-batch of frames."""
    subscribed = filter_subscribed(decode_frames(raw_frames), connections)
    trades = explode_trades(
        subscribed.withColumn("frame_row", F.monotonically_increasing_id())
    )
    return trades.select(*FEED_ORDER, "topic", "message")


def _as_json_text(elements: Column, body: Column) -> Column:
    """Restore the JSON nulls and string quotes that are lost when elements are parsed as strings.

    This requires a second parse, which runs only for the rare frames with non-object elements.
    """
    has_only_objects = F.forall(
        elements, lambda text: text.startswith("{")
    ) & ~body.contains('"{')
    variants = F.coalesce(
        F.from_json(body, "data array<variant>", STRICT_JSON_OPTIONS)["data"], F.array()
    )

    def restore_json(text: Column, value: Column) -> Column:
        return F.when(variant_kind(value) == "string", F.to_json(value)).otherwise(
            F.coalesce(text, F.lit("null"))
        )

    return F.when(has_only_objects, elements).otherwise(
        F.zip_with(elements, variants, restore_json)
    )
