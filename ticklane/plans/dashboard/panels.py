"""Declarative definitions of the seven panels, and functions to compute them in sparse or dense form.

``compute_panel_cells`` returns a panel's non-empty cells. ``build_chart`` fills in the missing cells
with null metrics, so line charts and heatmaps show gaps where there were no trades.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.operators.buckets import (
    Extent,
    TimeAxis,
    fill_time_axis,
    with_time_bucket,
)
from ticklane.operators.terms import (
    Count,
    Median,
    Metric,
    aggregate,
    top_and_other,
    with_percent_of_total,
)
from ticklane.sources.history import filter_time_range


@dataclass(frozen=True)
class Panel:
    """A metric grouped by one column, and optionally by time.

    If ``top`` is set, the series are the top N keys by metric plus an "Other" group for the rest.
    Otherwise the key is a class label, and the chart shows exactly the given ``classes``.
    """

    number: int
    name: str
    key: str
    metric: Metric
    top: int | None = None
    classes: tuple[int, ...] = ()
    over_time: bool = False
    as_share: bool = False


PRICE_BY_SYMBOL = Panel(
    1, "price_by_symbol", "symbol", Median("price"), top=3, over_time=True
)
PRICE_BY_SIDE = Panel(
    2, "price_by_side", "side", Median("price"), top=3, over_time=True
)
SIDE_SHARE = Panel(3, "side_share", "side", Count(), top=5, as_share=True)
MOST_ACTIVE_SYMBOLS = Panel(4, "most_active_symbols", "symbol", Count(), top=5)
QUANTITY_BY_PREDICTION = Panel(
    5, "quantity_by_prediction", "prediction", Median("quantity"), classes=(0, 1)
)
PRICE_BY_PREDICTION = Panel(
    6,
    "price_by_prediction",
    "prediction",
    Median("price"),
    classes=(0, 1),
    over_time=True,
)
ACTIVITY_HEATMAP = Panel(
    7, "activity_heatmap", "symbol", Count(), top=5, over_time=True
)

PANELS = (
    PRICE_BY_SYMBOL,
    PRICE_BY_SIDE,
    SIDE_SHARE,
    MOST_ACTIVE_SYMBOLS,
    QUANTITY_BY_PREDICTION,
    PRICE_BY_PREDICTION,
    ACTIVITY_HEATMAP,
)


@dataclass(frozen=True)
class ViewOptions:
    """User-selected view settings: a half-open time range, a bucket width, and exact or approximate medians.

    The range defaults to the full history, and the width to one that gives at most 50 intervals.
    """

    start_ms: int | None = None
    end_ms: int | None = None
    width_ms: int | None = None
    exact: bool = True

    def trades(self, history: DataFrame) -> DataFrame:
        """Filter the history to the view's time range."""
        return filter_time_range(history, self.start_ms, self.end_ms)

    def axis(self, history: DataFrame, extent: Extent | None = None) -> TimeAxis:
        """Return the view's time axis. Pass the ``extent`` of the filtered records, if known, to avoid a scan."""
        return TimeAxis.covering(
            extent or self.trades(history), self.start_ms, self.end_ms, self.width_ms
        )


def compute_panel_cells(
    history: DataFrame,
    panel: Panel,
    view: ViewOptions = ViewOptions(),
    extent: Extent | None = None,
) -> DataFrame:
    """Compute the panel's non-empty cells. Scans the history at most twice, or once if ``extent`` is given."""
    trades = view.trades(history)
    inner_keys = []
    metric = panel.metric
    if panel.over_time and not view.width_ms:
        extent = extent or Extent.of(trades)
        view = replace(view, width_ms=view.axis(history, extent).width_ms)
    if panel.over_time:
        trades = with_time_bucket(trades, view.width_ms)
        inner_keys = ["bucket_ms"]
    if isinstance(metric, Median):
        metric = replace(
            metric, exact=view.exact, most_rows=extent.rows if extent else None
        )
    if panel.top is None:
        return aggregate(trades, [*inner_keys, panel.key], metric)
    groups = top_and_other(trades, panel.key, metric, panel.top, inner_keys)
    return with_percent_of_total(groups, metric.name) if panel.as_share else groups


def build_chart(
    history: DataFrame, panel: Panel, view: ViewOptions = ViewOptions()
) -> DataFrame:
    """Compute the panel with a row for every series and time bucket, including empty ones."""
    extent = Extent.of(view.trades(history)) if panel.over_time else None
    axis = view.axis(history, extent) if extent else None
    cells = compute_panel_cells(history, panel, view, extent)
    if panel.classes:
        return _fill_missing_classes(cells, panel, axis)
    return (
        fill_time_axis(cells, ["term_rank", panel.key, "is_other"], axis)
        if axis
        else cells
    )


def _fill_missing_classes(
    cells: DataFrame, panel: Panel, axis: TimeAxis | None
) -> DataFrame:
    spark = cells.sparkSession
    classes = F.explode(F.lit(list(panel.classes))).alias(panel.key)
    grid = (
        axis.buckets(spark).select("bucket_ms", classes)
        if axis
        else spark.range(1).select(classes)
    )
    return grid.join(cells, grid.columns, "left")
