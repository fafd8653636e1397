"""JSON and CSV exports for downstream tools. Each export atomically replaces the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklane import schemas
from ticklane.sources.commits import TransactionalOutput
from ticklane.sources.files import escape_glob


def write_json(df: DataFrame, path: str) -> None:
    """Export rows as UTF-8 JSON Lines. Null fields are written explicitly, and NaN and infinities are quoted."""
    with TransactionalOutput(df.sparkSession, path).commit() as commit_dir:
        df.write.json(commit_dir, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the current JSON export, failing on a schema mismatch instead of returning a row of nulls."""
    return spark.read.schema(schema).json(
        resolve_export_path(spark, path), mode="FAILFAST"
    )


def write_training_csv(examples_df: DataFrame, path: str) -> None:
    """Export labelled examples as CSV files, each with the header ``price,quantity,is_buy,target``."""
    is_buy = F.col("is_buy")
    is_buy_str = F.when(is_buy.isin(0, 1), is_buy.cast("int").cast("string")).otherwise(
        is_buy.cast("string")
    )
    with TransactionalOutput(examples_df.sparkSession, path).commit() as commit_dir:
        examples_df.withColumn("is_buy", is_buy_str).select(
            *schemas.TRAINING_COLUMNS
        ).write.csv(commit_dir, header=True)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current training CSV. It is assumed clean, so a header mismatch or malformed line is an error."""
    reader = spark.read.schema(schemas.TRAINING_CSV)
    return reader.csv(
        resolve_export_path(spark, path),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return the export's latest commit directory, or ``path`` itself for externally written files."""
    commits = TransactionalOutput(spark, path).commits()
    return escape_glob(commits[-1].folder) if commits else path
