"""Profile the JSON structure of log messages without assuming a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.json_values import text_kind, variant_kind
from ticklane.operators.json_text import with_parsed_json
from ticklane.operators.wire import WIRE_FIELDS, is_plain_message

_JSON_WHITE_SPACE = " \t\r\n"

# Messages in the standard wire format have known keys and JSON types, so they need no parsing.
_WIRE_JSON_TYPES = {
    "string": "string",
    "double": "string",
    "bigint": "number",
    "boolean": "boolean",
}
_STANDARD_KEY_TYPES = {
    field.key: _WIRE_JSON_TYPES[field.sql_type] for field in WIRE_FIELDS
}


def describe_messages(log_df: DataFrame) -> DataFrame:
    """Return each message's JSON type, sorted keys (for objects) and text. Supports batch and streaming input."""
    text = F.btrim(F.col("payload").cast("string"), F.lit(_JSON_WHITE_SPACE))
    message = F.col("message")
    # Every JSON value can be parsed as a string except `null`, which must be detected from the raw text.
    is_json = F.col("is_plain") | F.col("parsed").isNotNull() | (text == "null")
    parsed_df = _parse_nonstandard_payloads(log_df, "string").withColumn(
        "message", F.when(is_json, text)
    )
    keys = F.array_join(
        F.sort_array(F.array_distinct(F.json_object_keys(message))), ","
    )
    return parsed_df.select(
        "message_id",
        F.when(message.isNull(), "unreadable")
        .otherwise(text_kind(message))
        .alias("json_kind"),
        F.when(F.col("is_plain"), ",".join(sorted(_STANDARD_KEY_TYPES)))
        .otherwise(keys)
        .alias("key_list"),
        message,
    )


def profile_keys(log_df: DataFrame) -> DataFrame:
    """Return the message count and the first and last log times for each top-level key and JSON type."""

    def build_key_struct(name: Column, json_type: Column) -> Column:
        return F.struct(name.alias("key_name"), json_type.alias("json_kind"))

    standard_keys = F.array(
        *(
            build_key_struct(F.lit(name), F.lit(json_type))
            for name, json_type in _STANDARD_KEY_TYPES.items()
        )
    )
    parsed_keys = F.transform(
        _deduplicate_json_keys(F.col("parsed")),
        lambda entry: build_key_struct(entry.key, variant_kind(entry.value)),
    )
    parsed_df = _parse_nonstandard_payloads(log_df, "map<string, variant>")
    keys_df = parsed_df.select(
        "logged_at",
        F.inline(F.when(F.col("is_plain"), standard_keys).otherwise(parsed_keys)),
    )
    profile_df = keys_df.groupBy("key_name", "json_kind").agg(
        F.count("*").alias("message_count"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )
    return profile_df.withColumn(
        "is_known", F.col("key_name").isin(*_STANDARD_KEY_TYPES)
    )


def _parse_nonstandard_payloads(log_df: DataFrame, schema: str) -> DataFrame:
    flagged_df = log_df.withColumn("is_plain", is_plain_message())
    return with_parsed_json(
        flagged_df, "parsed", F.when(~F.col("is_plain"), F.col("payload")), schema
    )


def _deduplicate_json_keys(json_map: Column) -> Column:
    """Return the last entry for each key of a parsed JSON object, since parsing retains duplicate keys."""
    entries = F.map_entries(json_map)
    keys = F.map_keys(json_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
