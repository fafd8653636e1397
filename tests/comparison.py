"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import glob
import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticklane.sources.dataset import TABLES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                connection.read_parquet(
                    glob.glob(f"{path}/*.parquet") or path
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and floating-point error."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            is_close = np.isclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=_absolute_tolerance(expected, name),
                equal_nan=True,
            )
            assert (
                is_close.all()
            ), f"{name}: {actual_values[~is_close][:5]} != {expected_values[~is_close][:5]}"
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"{left} != {right}"
                    for left, right in row_pairs
                    if left[name] != right[name]
                )
            )


def _absolute_tolerance(table: pa.Table, column: str) -> np.ndarray | float:
    """Return the absolute tolerance for a column, allowing for cancellation when subtracting nearly equal values."""
    if column in ("macd", "signal_line"):
        return 1e-12 * table["slow_ema"].to_numpy()
    return 1e-12 if column == "correlation" else 0.0


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
