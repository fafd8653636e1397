"""Builders for small test DataFrames. All symbols, trades and messages are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklane import schemas

NAN = float("nan")
INF = float("inf")

_DEFAULT_TRADE = {
    "index_name": "trades",
    "original_time": 0,
    "price": 1.0,
    "quantity": 1.0,
    "symbol": "A",
    "side": "Buy",
}


def utc_datetime(epoch_ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=epoch_ms)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Uses Arrow to keep Python execution out of the query plan."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_history(spark: SparkSession, trades: Iterable[dict]) -> DataFrame:
    """Build a trade history DataFrame with ids starting at 1 and defaults for omitted fields."""
    records = (
        {**_DEFAULT_TRADE, "record_id": n, "trade_id": f"{n:06d}", **trade}
        for n, trade in enumerate(trades, start=1)
    )
    return make_df(spark, schemas.TRADE_HISTORY, records)


def make_message(**fields: object) -> str:
    """Build a trade message in the JSON wire format, with defaults for omitted keys."""
    return json.dumps(
        {"i": "1", "T": 0, "p": "1", "v": "1", "S": "Buy", "s": "A", **fields}
    )


def log(
    spark: SparkSession,
    payloads: Sequence[str | bytes | None],
    logged_ms: Sequence[float] = (),
    first_id: int = 1,
) -> DataFrame:
    """Build a single-shard trade log with ids starting at ``first_id`` and timestamps 1 ms apart by default."""
    ids = range(first_id, first_id + len(payloads))
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    rows = (
        (n, 0, n, utc_datetime(ms), payload)
        for n, ms, payload in zip(ids, logged_ms or ids, encoded, strict=True)
    )
    return make_df(spark, schemas.TRADE_LOG, rows)


def frames(
    spark: SparkSession,
    bodies: Sequence[str | None],
    connection_id: int = 1,
    at_ms: int = 1,
) -> DataFrame:
    rows = (
        (n, connection_id, utc_datetime(at_ms), body)
        for n, body in enumerate(bodies, start=1)
    )
    return make_df(spark, schemas.FEED_FRAMES, rows)


def make_connections(
    spark: SparkSession, *subscriptions: list[str | None]
) -> DataFrame:
    rows = (
        (n, utc_datetime(0), None, symbols)
        for n, symbols in enumerate(subscriptions, start=1)
    )
    return make_df(spark, schemas.FEED_CONNECTIONS, rows)


def make_csv_lines(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        schemas.TRAINING_LINES,
        ((n, "made_up.csv", line) for n, line in enumerate(lines, start=1)),
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_column(df: DataFrame, column: str, by: str) -> list:
    """Collect the values of ``column``, sorted by the ``by`` column."""
    return [value for _, value in collect_rows(df, by, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
