"""Decode raw instrument catalog responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.json_values import variant_as
from ticklane.functions.numbers import finite_or, parse_number
from ticklane.operators.json_text import with_parsed_json

# Schemas for a catalog response and a single list entry, using the exchange's field names.
_RESPONSE_SCHEMA = (
    "struct<retCode: variant, retMsg: string, result: struct<list: array<string>>>"
)
_ENTRY_SCHEMA = (
    "struct<symbol: string, quoteCoin: string, status: string, volume24h: string>"
)
_SUCCESS_CODE = 0

RESPONSE_ORDER = ("fetched_at", "response_id")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response, including malformed ones, with ``entries`` as an array of JSON strings."""
    return with_parsed_json(responses, "reply", "body", _RESPONSE_SCHEMA).select(
        "response_id",
        "fetched_at",
        F.col("reply").isNotNull().alias("is_readable"),
        variant_as(F.col("reply.retCode"), "bigint").alias("ret_code"),
        F.col("reply.retMsg").alias("ret_msg"),
        F.coalesce("reply.result.list", F.array()).alias("entries"),
    )


def filter_successful(responses: DataFrame) -> DataFrame:
    """Keep responses with a success code. A failed response may still contain entries, but they are stale."""
    return responses.filter(F.col("ret_code") == _SUCCESS_CODE)


def filter_failed(responses: DataFrame) -> DataFrame:
    """Return unsuccessful responses with the failure reason (``problem``) and the exchange's code and message."""
    failure_reason = F.when(~F.col("is_readable"), "unreadable").when(
        F.col("ret_code").isNull(), "no_code"
    )
    return responses.filter(~F.col("ret_code").eqNullSafe(_SUCCESS_CODE)).select(
        "response_id",
        "fetched_at",
        failure_reason.otherwise("failed").alias("problem"),
        "ret_code",
        "ret_msg",
    )


def explode_instruments(responses: DataFrame) -> DataFrame:
    """Return one row per list entry, with its index ``pos``. A missing or invalid volume defaults to 0."""
    entries = responses.select(
        "response_id", "fetched_at", F.posexplode("entries").alias("pos", "text")
    )
    return with_parsed_json(entries, "entry", "text", _ENTRY_SCHEMA).select(
        "response_id",
        "fetched_at",
        "pos",
        F.col("entry.symbol").alias("symbol"),
        F.col("entry.quoteCoin").alias("quote_coin"),
        F.col("entry.status").alias("trading_status"),
        finite_or(parse_number("entry.volume24h"), 0.0).alias("volume_24h"),
    )


def decode_successful_responses(responses: DataFrame) -> DataFrame:
    """Decode raw responses and keep only the successful ones."""
    return filter_successful(decode_responses(responses))
