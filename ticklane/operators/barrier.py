"""An optimizer barrier that keeps an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown on it.

    Use this for expensive values, such as parsed text, that downstream filters reference. Spark pushes
    a filter below a projection by inlining the projected expression into each of its conditions. It
    cannot push a filter below the generator that produces its input.
    """
    return df.withColumn(name, F.explode(F.array(value)))
