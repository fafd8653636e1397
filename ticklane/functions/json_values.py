"""Type inspection for JSON values stored as variants or JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_as(value: Column, sql_type: str) -> Column:
    """Cast a variant if its type matches exactly, else return null: ``"5"`` is not a bigint, nor ``1`` a boolean."""
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type)
    )


def variant_kind(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    sql_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    json_types = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    return _lookup_json_kind(sql_type, json_types)


def text_kind(json_text: Column) -> Column:
    """Infer the JSON type of valid, trimmed JSON text from its first character."""
    json_types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    return _lookup_json_kind(F.left(json_text, F.lit(1)), json_types)


def _lookup_json_kind(key: Column, json_types: dict[str, str]) -> Column:
    lookup_map = F.create_map(
        *(F.lit(text) for pair in json_types.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit("number"))
