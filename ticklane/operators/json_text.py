"""Strict JSON parsing that returns null for malformed input instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, as_column
from ticklane.operators.barrier import with_column_no_pushdown

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def with_parsed_json(
    df: DataFrame,
    name: str,
    text: ColumnOrName,
    json_schema: str,
    cast_schema: str | None = None,
) -> DataFrame:
    """Add a column with ``text`` parsed as JSON, or null unless it contains exactly one JSON value.

    ``from_json`` stops after the first value and so accepts trailing garbage. The text is therefore
    wrapped in an envelope whose final ``sealed`` field is reached only if nothing follows the value. The
    text could close that envelope by injecting a bracket, so it must also parse in a second envelope with no
    open array. There the value is skipped rather than converted, so any syntax error inside a field is rejected.

    ``cast_schema`` renames struct fields by position, so keys that differ only in case can be
    distinguished in a case-insensitive session.
    """
    envelope_schema = "struct<items: array<{}>, sealed: boolean>"
    df = with_column_no_pushdown(df, name, decode_utf8(text))
    text = F.col(name)
    array_envelope = F.concat(F.lit('{"items":['), text, F.lit('],"sealed":true}'))
    parsed = F.from_json(
        array_envelope, envelope_schema.format(json_schema), STRICT_JSON_OPTIONS
    )
    if cast_schema:
        parsed = parsed.cast(envelope_schema.format(cast_schema))
    object_envelope = F.concat(F.lit('{"item":'), text, F.lit(',"sealed":true}'))
    is_well_formed = F.from_json(
        object_envelope, "sealed boolean", STRICT_JSON_OPTIONS
    )["sealed"]
    parsed_df = with_column_no_pushdown(df, name, F.when(is_well_formed, parsed))
    items = F.col(f"{name}.items")
    return parsed_df.withColumn(
        name, F.when(F.col(f"{name}.sealed") & (F.size(items) == 1), F.get(items, 0))
    )
