"""The trade wire format: one JSON object per trade, with short, case-sensitive keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.json_values import variant_as
from ticklane.functions.numbers import parse_number
from ticklane.operators.barrier import with_column_no_pushdown
from ticklane.operators.json_text import decode_utf8, with_parsed_json


class WireField(NamedTuple):
    """Maps a key of the trade message to its column name and SQL type."""

    key: str
    column: str
    sql_type: str


# Fields of the exchange's trade message, in its key order. Doubles are serialized as decimal strings.
WIRE_FIELDS = (
    WireField("i", "trade_id", "string"),
    WireField("T", "original_time", "bigint"),
    WireField("p", "price", "double"),
    WireField("v", "quantity", "double"),
    WireField("S", "side", "string"),
    WireField("s", "symbol", "string"),
    WireField("BT", "is_block_trade", "boolean"),
    WireField("RPI", "reduce_position_indicator", "boolean"),
)

# The same fields in the column order of the history table.
TRADE_COLUMNS = (
    "trade_id",
    "original_time",
    "price",
    "quantity",
    "symbol",
    "side",
    "is_block_trade",
    "reduce_position_indicator",
)

# Nearly every message is "plain": exactly the WIRE_FIELDS keys, in order, with simple values and no escapes.
_PLAIN_VALUE_PATTERNS = {
    "string": r'"([\w-]++)"',
    "bigint": r"([1-9]\d{0,17}+)",
    "double": r'"(\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"',
    "boolean": r"(true|false)",
}
_PLAIN_PAIRS_PATTERN = ", ?".join(
    f'"{field.key}": ?{_PLAIN_VALUE_PATTERNS[field.sql_type]}' for field in WIRE_FIELDS
)
_PLAIN_MESSAGE_PATTERN = rf"\A\{{{_PLAIN_PAIRS_PATTERN}\}}\z"

# The parser would reformat an unquoted number read as a string, such as 1.50, so it is quoted first.
# A marker inside the quotes, which cannot occur in the message, lets this be undone within nested values.
_TEXT_KEYS_PATTERN = "|".join(
    field.key for field in WIRE_FIELDS if field.sql_type in ("string", "double")
)
_UNQUOTED_NUMBER_PATTERN = (
    rf'("(?:{_TEXT_KEYS_PATTERN})"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)


def is_plain_message(payload_column: str = "payload") -> Column:
    """Check whether a message has the standard layout. A match guarantees valid JSON and is much cheaper than parsing."""
    return F.col(payload_column).cast("string").rlike(_PLAIN_MESSAGE_PATTERN)


def decode_trades(messages: DataFrame, payload_column: str = "payload") -> DataFrame:
    """Add the eight typed trade columns and ``is_readable`` to a batch or streaming DataFrame of messages.

    No rows are dropped. A missing or mistyped field becomes null without affecting the others, unknown
    keys are ignored, and the last value is used for a duplicate key. Anything other than one complete
    UTF-8 JSON object is marked unreadable, with all eight columns null.

    Plain messages take a fast path with a single regex match. The rest fall back to the JSON parser.
    """
    wire_schema = ", ".join(
        f"{field.key}: {_parsed_type(field)}" for field in WIRE_FIELDS
    )
    output_schema = ", ".join(
        f"{field.column}: {_parsed_type(field)}" for field in WIRE_FIELDS
    )
    plain_values = F.col("_plain")
    parsed = F.col("_parsed")
    is_plain = plain_values[0] != ""
    quoted_replacement = F.concat(F.lit('$1"'), "_mark", F.lit('$2"'))
    fallback_json = F.when(
        ~is_plain,
        F.regexp_replace(
            decode_utf8(payload_column), _UNQUOTED_NUMBER_PATTERN, quoted_replacement
        ),
    )
    df = messages.withColumn(
        "_plain", _extract_plain_values(payload_column)
    ).withColumn("_mark", F.when(~is_plain, F.sha1(payload_column)))
    df = with_parsed_json(
        df,
        "_parsed",
        fallback_json,
        f"struct<{wire_schema}>",
        f"struct<{output_schema}>",
    )

    def decode_field(index: int, field: WireField) -> Column:
        return F.when(is_plain, plain_values[index].try_cast(field.sql_type)).otherwise(
            _cast_field(field, parsed[field.column])
        )

    decoded_fields = {
        field.column: decode_field(index, field)
        for index, field in enumerate(WIRE_FIELDS)
    }
    is_readable = (is_plain | parsed.isNotNull()).alias("is_readable")
    trade = F.struct(
        *(decoded_fields[name].alias(name) for name in TRADE_COLUMNS), is_readable
    )
    return with_column_no_pushdown(df, "_trade", trade).select(
        *messages.columns, "_trade.*"
    )


def encode_trade() -> Column:
    """Serialize the trade columns as a wire message, omitting null fields. Decoding it returns the same values."""
    values = (
        F.col(field.column)
        .cast("string" if field.sql_type == "double" else field.sql_type)
        .alias(field.key)
        for field in WIRE_FIELDS
    )
    return F.to_json(F.struct(*values), {"ignoreNullFields": "true"})


def _extract_plain_values(payload_column: str) -> Column:
    """Extract a plain message's values as a string array. Any other message gives empty strings."""
    text = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    backreferences = ",".join(f"${group}" for group in range(1, len(WIRE_FIELDS) + 1))
    return F.split(
        F.regexp_replace(text, rf"{_PLAIN_MESSAGE_PATTERN}|(?s)\A.*", backreferences),
        ",",
    )


def _parsed_type(field: WireField) -> str:
    return "string" if field.sql_type in ("string", "double") else "variant"


def _cast_field(field: WireField, parsed: Column) -> Column:
    if _parsed_type(field) == "variant":
        return variant_as(parsed, field.sql_type)
    marked_number_pattern = F.concat(F.lit('"?'), "_mark", F.lit('([^"]+)"?'))
    text = F.when(
        parsed.contains(F.col("_mark")),
        F.regexp_replace(parsed, marked_number_pattern, "$1"),
    ).otherwise(parsed)
    return (
        text if field.sql_type == "string" else parse_number(F.replace(parsed, "_mark"))
    )
