"""Compute all panels from a single snapshot of the history and publish them atomically."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.epoch import HOUR_MS, bucket_start
from ticklane.operators.buckets import Extent
from ticklane.operators.concurrency import map_concurrently
from ticklane.operators.terms import Median, deduplicate_with_counts
from ticklane.plans.dashboard.panels import (
    PANELS,
    Panel,
    ViewOptions,
    compute_panel_cells,
)
from ticklane.sources.commits import TransactionalOutput
from ticklane.sources.exports import resolve_export_path
from ticklane.sources.scratch import materialize, scratch_scope

_RESULT_SCHEMA = (
    "panel int, series string, is_other boolean, bucket_ms bigint, metric double"
)


def refresh_dashboard(
    history: DataFrame,
    output_dir: str,
    view: ViewOptions = ViewOptions(width_ms=HOUR_MS),
) -> None:
    """Write one table per panel and publish all seven in one commit.

    The panels share one DataFrame, backed by immutable files that were listed when it was created.
    This keeps them consistent with each other even while a stream appends to the history.

    The history is scanned three times: for its extent, for quantities, and to pre-aggregate trade counts
    by bucket, series and price, which feed six panels. Each approximate median needs its own scan.
    """
    spark = history.sparkSession
    extent = Extent.of(view.trades(history))
    view = replace(view, width_ms=view.axis(history, extent).width_ms)
    bucket = bucket_start("original_time", view.width_ms).alias("original_time")
    group_cols = ["symbol", "side", *(["prediction", "price"] if view.exact else [])]
    with scratch_scope(spark), TransactionalOutput(
        spark, output_dir
    ).commit() as commit_dir:
        trade_counts = materialize(
            deduplicate_with_counts(view.trades(history), bucket, *group_cols)
        )

        def write_panel(panel: Panel) -> None:
            if (
                isinstance(panel.metric, Median)
                and panel.metric.field not in group_cols
            ):
                cells = compute_panel_cells(history, panel, view, extent)
            else:
                cells = compute_panel_cells(
                    trade_counts, panel, ViewOptions(width_ms=view.width_ms), extent
                )
            _to_result_schema(cells, panel).write.parquet(f"{commit_dir}/{panel.name}")

        map_concurrently(spark, write_panel, PANELS, at_once=len(PANELS))


def read_dashboard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cells of all panels from the latest refresh."""
    commit_dir = resolve_export_path(spark, output_dir)
    return spark.read.schema(_RESULT_SCHEMA).parquet(
        *(f"{commit_dir}/{panel.name}" for panel in PANELS)
    )


def _to_result_schema(cells: DataFrame, panel: Panel) -> DataFrame:
    return cells.select(
        F.lit(panel.number).alias("panel"),
        F.col(panel.key).cast("string").alias("series"),
        (F.col("is_other") if panel.top else F.lit(False)).alias("is_other"),
        (F.col("bucket_ms") if panel.over_time else F.lit(0))
        .cast("bigint")
        .alias("bucket_ms"),
        F.col("pct" if panel.as_share else panel.metric.name)
        .cast("double")
        .alias("metric"),
    )
