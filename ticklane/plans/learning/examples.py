"""Parse labelled examples from the lines of training CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklane.functions.csv_text import parse_csv_fields
from ticklane.functions.numbers import is_finite, parse_number
from ticklane.operators.barrier import with_column_no_pushdown
from ticklane.schemas import FEATURES, TRAINING_COLUMNS, TRAINING_CSV
from ticklane.sources.landed import read_csv_files
from ticklane.sources.quarantine import TableWithQuarantine
from ticklane.sources.scratch import materialize
from ticklane.sources.tables import Table

logger = logging.getLogger(__name__)

OK = "ok"
HEADER = ",".join(TRAINING_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's validation ``outcome`` and, if it is ``ok``, its values cast to the training schema.

    Unlike Spark's CSV reader, this reports why a line is malformed. If the input has a ``header`` column,
    fields may be quoted and are resolved by name; otherwise the default column order is assumed.
    """
    line, fields = F.col("csv_line"), F.col("fields")
    column_names, split_fields = F.lit(list(TRAINING_COLUMNS)), F.split(line, ",")
    if "header" in lines.columns:
        column_names, split_fields = F.coalesce(
            "header", column_names
        ), parse_csv_fields(line)
    positions = {
        name: F.array_position(column_names, name).cast("int") - 1
        for name in TRAINING_COLUMNS
    }
    numeric_columns = {
        name: parse_number(F.get(fields, position))
        for name, position in positions.items()
    }
    outcome = (
        F.when(F.coalesce(line, F.lit("")) == "", "blank")
        .when(fields == column_names, "header")
        .when(F.size(fields) != F.size(column_names), "bad_shape")
        .when(~is_finite(*FEATURES), "bad_feature")
        .when(F.col("target").isin(0, 1), OK)
        .otherwise("bad_target")
    )
    typed_columns = (
        F.when(F.col("outcome") == OK, F.col(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(TRAINING_CSV)
    )
    validated = (
        lines.withColumn("fields", split_fields)
        .withColumns(numeric_columns)
        .withColumn("outcome", outcome)
    )
    return with_column_no_pushdown(
        validated, "parsed", F.struct("outcome", *typed_columns)
    ).select(*lines.columns, "parsed.*")


def filter_valid_examples(parsed: DataFrame) -> DataFrame:
    """Return the valid examples from parsed lines, without deduplicating them."""
    return parsed.filter(F.col("outcome") == OK).select("line_id", *TRAINING_COLUMNS)


def read_examples(lines: DataFrame) -> DataFrame:
    """Parse raw lines and materialize the valid examples, since training makes many passes over them."""
    return materialize(filter_valid_examples(parse_lines(lines)))


def skipped_lines(parsed: DataFrame) -> dict[str, int]:
    """Count the parsed lines that are not valid examples, by reason."""
    return dict(
        parsed.filter(F.col("outcome") != OK).groupBy("outcome").count().collect()
    )


def import_lines(lines: DataFrame, output_path: str) -> None:
    """Publish the typed examples and quarantine all other lines unchanged, with their file name and reason."""
    get_imported_tables(lines.sparkSession, output_path).replace(
        parse_lines(lines), F.col("outcome") == OK
    )


def load_csv_folder(spark: SparkSession, input_dir: str, output_path: str) -> None:
    """Import CSV files of any layout like ``import_lines``, resolving columns from each file's header.

    Invalid lines are quarantined as ``missing_column`` or ``bad_value``, and the ``_refused`` table lists
    each rejected file's missing columns in ``lacking``. A line keeps its source ``line_id`` if it has one,
    and is otherwise assigned a negative one.
    """
    lines, rejected_files = read_csv_files(spark, input_dir)
    Table(spark, f"{output_path}/_refused").replace(rejected_files)
    if rejected_count := rejected_files.count():
        logger.warning(
            "%d files lack a training column; see %s/_refused",
            rejected_count,
            output_path,
        )
    source_id = F.get(
        parse_csv_fields("csv_line"),
        F.array_position("header", "line_id").cast("int") - 1,
    ).try_cast("bigint")
    has_all_columns = (
        F.size(F.array_except(F.lit(list(TRAINING_COLUMNS)), "header")) == 0
    )
    outcome = (
        F.when(~has_all_columns, "missing_column")
        .when(F.col("outcome") == OK, OK)
        .otherwise("bad_value")
    )
    parsed = parse_lines(lines.filter(~F.col("is_first")))
    validated = parsed.withColumns(
        {"line_id": F.coalesce(source_id, -1 - F.col("line_id")), "outcome": outcome}
    )
    get_imported_tables(spark, output_path).replace(validated, F.col("outcome") == OK)


def get_imported_tables(spark: SparkSession, output_path: str) -> TableWithQuarantine:
    """Return the accepted and quarantine tables written by ``import_lines`` or ``load_csv_folder``."""
    lineage_columns = ("line_id", "file_name")
    return TableWithQuarantine(
        spark,
        output_path,
        (*lineage_columns, *TRAINING_COLUMNS),
        (*lineage_columns, "csv_line", "outcome"),
    )
