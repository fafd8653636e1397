"""Helpers for building small synthetic test corpora."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ticklane.llm.queries import TABLES
from ticklane.sources.dataset import table_path

SYLLABLES = "ba ke mi lo tu ra sen dal vor nik pe so".split()
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "fields",
    "attach_key",
    "row_key",
    "is_first",
    "size",
    "tokens",
    "seed",
    "row",
    "mix_row",
    "a.b",
)


def generate_text(
    seed: object, num_words: int = 60, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: list[int], prefix: str = "zzz") -> str:
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples or plain texts, which are numbered from 0."""
    records = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.orderBy("doc_id").select(column).collect()]


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return sorted(connection.sql(sql).fetchall(), key=repr)
