"""Parse CSV lines with an unknown number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, as_column

_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of strings. Quoted fields may contain commas and escaped (doubled) quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    line = as_column(line)
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)), unquote
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))
