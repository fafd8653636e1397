"""Parse and validate prices, quantities and volumes."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, as_column

# A plain cast would also accept Java numeric literals such as "1d" or "0x1p3".
NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, accepting exponents, NaN and Infinity. Return null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_finite(*values: ColumnOrName) -> Column:
    """Check that every value is finite. Return false, never null, for null, NaN and infinities."""
    return _all_finite_above(-math.inf, values)


def is_positive(*values: ColumnOrName) -> Column:
    """Check that every value is finite and greater than zero. The result is never null."""
    return _all_finite_above(0.0, values)


def finite_or(value: ColumnOrName, default: float) -> Column:
    """Return the value if it is finite, otherwise the default."""
    return F.when(is_finite(value), as_column(value)).otherwise(default)


def _all_finite_above(lower_bound: float, values: tuple[ColumnOrName, ...]) -> Column:
    # Spark orders NaN above infinity, so plain comparisons exclude it and can be pushed down to the Parquet scan.
    columns = map(as_column, values)
    return reduce(
        and_,
        (
            column.isNotNull() & (column > lower_bound) & (column < math.inf)
            for column in columns
        ),
    )
