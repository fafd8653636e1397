"""Query entry points that run the market analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticklane.plans.market import (
    alerts,
    bars,
    comovement,
    daily,
    flow,
    indicators,
    patterns,
)
from ticklane.sources.dataset import read_table
from ticklane.sources.scratch import scratch_path


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, hourly and daily OHLCV bars for each symbol."""
    return bars.ohlcv_bars(_read_history(spark, data_dir))


def filled_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly close prices for each symbol, forward-filling hours without trades."""
    return bars.filled_prices(_read_history(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands on one-minute close prices."""
    return indicators.bollinger_bands(_read_history(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between the 3-bar and 10-bar moving averages."""
    return indicators.moving_average_crossovers(_read_history(spark, data_dir))


def rsi_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) for each symbol."""
    return indicators.relative_strength(_read_history(spark, data_dir))


def macd_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12/26/9 moving average convergence-divergence (MACD) for each symbol."""
    return indicators.macd(_read_history(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol and day."""
    return daily.volatility(_read_history(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and top five losers."""
    return daily.top_movers(_read_history(spark, data_dir))


def rolling_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's statistics over a trailing five-minute window."""
    return flow.rolling_trade_stats(_read_history(spark, data_dir))


def order_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buy and sell volume per symbol and hour."""
    return flow.order_flow_balance(_read_history(spark, data_dir))


def rolling_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top 100 symbols by trailing 24-hour turnover."""
    return flow.volume_ranking(_read_history(spark, data_dir))


def price_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return alerts for price outliers relative to the symbol's previous 20 trades."""
    return alerts.publish_alerts(
        alerts.price_spikes(_read_history(spark, data_dir)),
        scratch_path(spark, "alerts"),
    )


def volume_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return alerts for hours with more than five times the symbol's baseline turnover."""
    return alerts.publish_alerts(
        alerts.volume_surges(_read_history(spark, data_dir)),
        scratch_path(spark, "alerts"),
    )


def large_trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades above their symbol's 99th percentile of trade value."""
    return alerts.large_trades(_read_history(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly log returns for each pair of symbols."""
    return comovement.return_correlation(_read_history(spark, data_dir))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols connected directly or transitively by strongly correlated returns."""
    return comovement.correlated_groups(_read_history(spark, data_dir))


def cluster_symbols_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign symbols to three clusters based on their hour-of-day trading activity."""
    return patterns.cluster_by_hours(_read_history(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_history")
