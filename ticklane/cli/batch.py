"""Batch commands for the catalog, trade log, trade history and reports. Times are ISO-8601, in UTC."""

import logging
from datetime import date
from typing import Literal

from pyspark.sql import SparkSession

from ticklane.cli import inputs
from ticklane.functions.epoch import HOUR_MS
from ticklane.plans.catalog.instruments import upsert_instruments
from ticklane.plans.catalog.membership import universe_changes
from ticklane.plans.catalog.universe import UniverseRule, publish_universe
from ticklane.plans.dashboard import drilldowns, estimates
from ticklane.plans.dashboard.panels import ViewOptions
from ticklane.plans.dashboard.refresh import refresh_dashboard
from ticklane.plans.feed.audit import audit_frames, reconcile
from ticklane.plans.history import compaction, copies, quality, records
from ticklane.plans.learning import backtest
from ticklane.plans.market import (
    alerts,
    bars,
    comovement,
    daily,
    flow,
    indicators,
    patterns,
)
from ticklane.plans.messages.inspection import profile_keys
from ticklane.plans.messages.lag import build_lag_report
from ticklane.plans.messages.rollup import refresh_rollup
from ticklane.plans.messages.validation import quarantine_messages
from ticklane.sources.exports import write_json
from ticklane.sources.log import read_log
from ticklane.sources.tables import Table, read_result

logger = logging.getLogger(__name__)

REPORTS = {
    "quality": quality.quality_report,
    "gaps": quality.trading_gaps,
    "hours-of-day": drilldowns.hour_of_day_activity,
    "side-prices": drilldowns.price_by_side_and_symbol,
    "price-histogram": drilldowns.price_histogram,
    "median-prices": estimates.median_price,
    "active-symbols": estimates.active_symbols,
    "distinct-trades": estimates.distinct_trades,
    "value-percentiles": estimates.trade_value_percentiles,
    "bars": bars.ohlcv_bars,
    "filled-prices": bars.filled_prices,
    "bollinger": indicators.bollinger_bands,
    "crossovers": indicators.moving_average_crossovers,
    "rsi": indicators.relative_strength,
    "macd": indicators.macd,
    "volatility": daily.volatility,
    "top-movers": daily.top_movers,
    "rolling-stats": flow.rolling_trade_stats,
    "order-flow": flow.order_flow_balance,
    "volume-ranking": flow.volume_ranking,
    "price-spikes": alerts.price_spikes,
    "volume-surges": alerts.volume_surges,
    "large-trades": alerts.large_trades,
    "correlation": comovement.return_correlation,
    "correlated-groups": comovement.correlated_groups,
    "hour-clusters": patterns.cluster_by_hours,
    "prediction-accuracy": backtest.prediction_accuracy,
    "forward-returns": backtest.forward_returns,
}


def universe(
    spark: SparkSession,
    catalog: str,
    output: str,
    quote_coin: str = UniverseRule.quote_coin,
    size: int = UniverseRule.size,
    batch_size: int = UniverseRule.batch_size,
) -> None:
    """Select the most-traded instruments per catalog response, and write subscriptions and membership changes."""
    responses_df = inputs.load_catalog(spark, catalog)
    rule = UniverseRule(quote_coin, size=size, batch_size=batch_size)
    publish_universe(responses_df, output, rule)
    Table(spark, f"{output}/changes").replace(universe_changes(responses_df, rule))


def instruments(spark: SparkSession, catalog: str, output: str) -> None:
    """Upsert catalog responses into the instruments table."""
    upsert_instruments(inputs.load_catalog(spark, catalog), output)


def audit(
    spark: SparkSession, frames: str, connections: str, log: str, output: str
) -> None:
    """Audit feed-to-log ingestion: frame outcomes, missing trades, lag and message keys."""
    frames_df = inputs.frames(spark, frames)
    messages_df = read_log(spark, log)
    Table(spark, f"{output}/frames").replace(
        audit_frames(frames_df, inputs.load_connections(spark, connections))
    )
    Table(spark, f"{output}/reconciliation").replace(reconcile(frames_df, messages_df))
    Table(spark, f"{output}/lag").replace(build_lag_report(messages_df))
    Table(spark, f"{output}/keys").replace(profile_keys(messages_df))


def validate(spark: SparkSession, log: str, output: str) -> None:
    """Split the log into valid trades and quarantined messages."""
    quarantine_messages(read_log(spark, log), output)


def rollup(
    spark: SparkSession, log: str, output: str, before: str | None = None
) -> None:
    """Merge days with new log messages into the hourly rollup, up to an optional cutoff date."""
    applied_loads = refresh_rollup(
        read_log(spark, log), output, date.fromisoformat(before) if before else None
    )
    logger.info("Applied %d loads", len(applied_loads))


def backfill(spark: SparkSession, log: str, history: str) -> None:
    """Rebuild the history from the retained log."""
    records.backfill_history(read_log(spark, log), history)


def replay(
    spark: SparkSession,
    history: str,
    log: str,
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Replay stored trades to a log."""
    records.replay_to_log(inputs.load_history(spark, history, start, end), log)


def export(
    spark: SparkSession,
    history: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Export stored trades as JSON lines."""
    write_json(inputs.load_history(spark, history, start, end), output)


def dedupe(spark: SparkSession, history: str, output: str) -> None:
    """Deduplicate the history. The output may be the same location as the input."""
    copies.dedupe_history(inputs.load_history(spark, history), output)


def merge(spark: SparkSession, history: str, log: str, output: str) -> None:
    """Upsert a log into a table with one row per trade, initialised from the history on the first run."""
    copies.init_keyed_history(inputs.load_history(spark, history), output)
    copies.merge_log(read_log(spark, log), output)


def compact(
    spark: SparkSession, history: str, file_rows: int = compaction.MAX_ROWS_PER_FILE
) -> None:
    """Compact the history's small files into a few files per day."""
    logger.info(
        "Compacted %d days", len(compaction.compact_history(spark, history, file_rows))
    )


def dashboard(
    spark: SparkSession,
    history: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
    width_ms: int = HOUR_MS,
    auto_width: bool = False,
    approximate: bool = False,
) -> None:
    """Refresh the seven dashboard panels."""
    view_options = ViewOptions(
        inputs.parse_optional_instant(start),
        inputs.parse_optional_instant(end),
        None if auto_width else width_ms,
        exact=not approximate,
    )
    refresh_dashboard(inputs.load_history(spark, history), output, view_options)


def report(
    spark: SparkSession,
    name: Literal[*REPORTS],
    history: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Run the named report on the history and write the result to a table."""
    Table(spark, output).replace(
        REPORTS[name](inputs.load_history(spark, history, start, end))
    )


def show(spark: SparkSession, table: str, rows: int = 20) -> None:
    """Print a preview of a result table."""
    read_result(spark, table).show(rows, truncate=False)


def superseded(spark: SparkSession, output: str) -> None:
    """List output directories superseded by newer commits, for cleanup by a retention policy."""
    for commit_dir in Table(spark, output).superseded_folders():
        print(commit_dir)


COMMANDS = (
    universe,
    instruments,
    audit,
    validate,
    rollup,
    backfill,
    replay,
    export,
    dedupe,
    merge,
    compact,
    dashboard,
    report,
    show,
    superseded,
)
