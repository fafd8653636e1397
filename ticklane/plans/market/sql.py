"""DuckDB reference SQL for the market queries, using standard window functions and recursive CTEs."""

from ticklane.plans.shared_sql import (
    HISTORY_ORDER,
    HAS_VALID_PRICE,
    HAS_VALID_PRICE_AND_QUANTITY,
    TRADE_DATE,
    bucket,
)

_OPEN = f"first(price ORDER BY {HISTORY_ORDER}) AS open_price"
_CLOSE = f"last(price ORDER BY {HISTORY_ORDER}) AS close_price"


def _bars_cte(width_ms: int) -> str:
    return f"""
    bars AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bucket_ms) AS bar_no
        FROM (
            SELECT symbol, {bucket(width_ms)} AS bucket_ms, {_CLOSE}, count(*) AS trade_count,
                max(original_time) AS last_trade_ms, min({TRADE_DATE}) AS trade_date
            FROM trade_history WHERE {HAS_VALID_PRICE} GROUP BY ALL
        )
    )"""


_HOURLY_TURNOVER_CTE = f"""
hourly AS (
    SELECT symbol, {bucket(3600000)} AS bucket_ms, sum(price * quantity) AS turnover, count(*) AS trade_count
    FROM trade_history WHERE {HAS_VALID_PRICE_AND_QUANTITY} GROUP BY ALL
)"""

_PAIR_CORRELATIONS_CTE = f"""{_bars_cte(3600000)},
grid AS (
    SELECT symbol, unnest(generate_series(min(bucket_ms), max(bucket_ms), 3600000)) AS bucket_ms
    FROM bars GROUP BY symbol
),
moves AS MATERIALIZED (
    SELECT symbol, bucket_ms, ln(close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY bucket_ms)) AS gain
    FROM grid ASOF JOIN bars USING (symbol, bucket_ms) QUALIFY gain IS NOT NULL
),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hour_count,
        CASE WHEN min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain) THEN corr(a.gain, b.gain) END AS correlation
    FROM moves AS a JOIN moves AS b ON a.bucket_ms = b.bucket_ms AND a.symbol < b.symbol
    GROUP BY ALL HAVING count(*) >= 24
)"""

OHLCV_BARS = f"""
SELECT symbol, width_ms, {bucket("width_ms")} AS bucket_ms, {_OPEN}, max(price) AS high_price,
    min(price) AS low_price, {_CLOSE}, sum(quantity) AS volume, sum(price * quantity) / sum(quantity) AS vwap,
    count(*) AS trade_count
FROM (SELECT *, unnest([60000, 3600000, 86400000]::BIGINT[]) AS width_ms FROM trade_history)
WHERE {HAS_VALID_PRICE_AND_QUANTITY} GROUP BY ALL"""

FILLED_PRICE_SERIES = f"""WITH {_bars_cte(3600000)},
grid AS (
    SELECT symbol, unnest(generate_series(min(bucket_ms), (SELECT max(bucket_ms) FROM bars), 3600000)) AS hour_ms
    FROM bars GROUP BY symbol
)
SELECT grid.symbol, hour_ms AS bucket_ms, if(hour_ms = bars.bucket_ms, trade_count, 0) AS trade_count,
    close_price, last_trade_ms
FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND hour_ms >= bars.bucket_ms"""

BOLLINGER_BANDS = f"""WITH {_bars_cte(60000)}
SELECT symbol, bucket_ms, close_price, avg(close_price) OVER recent AS middle_band,
    middle_band + 2 * stddev_pop(close_price) OVER recent AS upper_band,
    middle_band - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM bars WINDOW recent AS (PARTITION BY symbol ORDER BY bar_no ROWS 19 PRECEDING) QUALIFY bar_no >= 20"""

MOVING_AVERAGE_CROSSOVERS = f"""WITH {_bars_cte(60000)},
averaged AS (
    SELECT *, avg(close_price) OVER (PARTITION BY symbol ORDER BY bar_no ROWS 2 PRECEDING) AS fast_average,
        avg(close_price) OVER (PARTITION BY symbol ORDER BY bar_no ROWS 9 PRECEDING) AS slow_average,
        if(fast_average > slow_average * (1 + 1e-9), 'up', 'down') AS trend
    FROM bars QUALIFY bar_no >= 10
)
SELECT symbol, bucket_ms, trend, close_price, fast_average, slow_average
FROM averaged QUALIFY trend != lag(trend) OVER (PARTITION BY symbol ORDER BY bar_no)"""

RSI_BY_SYMBOL = f"""WITH RECURSIVE {_bars_cte(60000)},
moves AS MATERIALIZED (
    SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_no) AS rise FROM bars
),
smoothed AS (
    SELECT symbol, 15::BIGINT AS bar_no, sum(greatest(rise, 0)) / 14 AS gains, sum(greatest(-rise, 0)) / 14 AS losses
    FROM moves WHERE bar_no BETWEEN 2 AND 15 GROUP BY symbol
    UNION ALL
    SELECT bar.symbol, bar.bar_no, (13 * gains + greatest(rise, 0)) / 14, (13 * losses + greatest(-rise, 0)) / 14
    FROM smoothed JOIN moves AS bar ON bar.symbol = smoothed.symbol AND bar.bar_no = smoothed.bar_no + 1
)
SELECT symbol, bucket_ms, close_price, if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi
FROM smoothed JOIN bars USING (symbol, bar_no)"""

MACD_BY_SYMBOL = f"""WITH RECURSIVE {_bars_cte(60000)},
smoothed AS (
    SELECT symbol, bar_no, close_price AS fast_ema, close_price AS slow_ema, 0::DOUBLE AS signal_line
    FROM bars WHERE bar_no = 1
    UNION ALL
    SELECT bar.symbol, bar.bar_no, fast_ema + 2 / 13 * (close_price - fast_ema) AS fast,
        slow_ema + 2 / 27 * (close_price - slow_ema) AS slow, signal_line + 2 / 10 * (fast - slow - signal_line)
    FROM smoothed JOIN bars AS bar ON bar.symbol = smoothed.symbol AND bar.bar_no = smoothed.bar_no + 1
)
SELECT symbol, bucket_ms, close_price, fast_ema, slow_ema, fast_ema - slow_ema AS macd, signal_line
FROM smoothed JOIN bars USING (symbol, bar_no)"""

DAILY_VOLATILITY = f"""WITH {_bars_cte(60000)},
moves AS (
    SELECT symbol, trade_date, ln(close_price / lag(close_price) OVER today) AS gain,
        1 - close_price / max(close_price) OVER today AS drawdown
    FROM bars WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY bar_no)
)
SELECT symbol, trade_date, count(*) AS bar_count, sqrt(coalesce(sum(gain * gain), 0)) AS volatility,
    max(drawdown) AS max_drawdown
FROM moves GROUP BY ALL"""

DAILY_TOP_MOVERS = f"""
WITH daily AS (
    SELECT {TRADE_DATE} AS trade_date, symbol, {_OPEN}, {_CLOSE} FROM trade_history WHERE {HAS_VALID_PRICE} GROUP BY ALL
),
moves AS (
    SELECT *, 100 * (close_price / open_price - 1) AS change_pct, if(change_pct > 0, 'gainer', 'loser') AS direction
    FROM daily WHERE change_pct != 0
)
SELECT trade_date, direction,
    (row_number() OVER (PARTITION BY trade_date, direction ORDER BY abs(change_pct) DESC, symbol))::INT AS mover_rank,
    symbol, open_price, close_price, change_pct
FROM moves QUALIFY mover_rank <= 5"""

ROLLING_TRADE_STATS = f"""
SELECT record_id, symbol, original_time, count(*) OVER recent AS trade_count, sum(quantity) OVER recent AS volume,
    sum(price * quantity) OVER recent / volume AS vwap, min(price) OVER recent AS low_price,
    max(price) OVER recent AS high_price
FROM trade_history WHERE {HAS_VALID_PRICE_AND_QUANTITY}
WINDOW recent AS (PARTITION BY symbol ORDER BY original_time RANGE 300000 PRECEDING)"""

ORDER_FLOW_BALANCE = f"""
WITH flows AS (
    SELECT symbol, {bucket(3600000)} AS bucket_ms, sum(if(side = 'Buy', quantity, 0)) AS buy_volume,
        sum(if(side = 'Sell', quantity, 0)) AS sell_volume
    FROM trade_history WHERE {HAS_VALID_PRICE_AND_QUANTITY} AND side IN ('Buy', 'Sell') GROUP BY ALL
)
SELECT *, buy_volume / (buy_volume + sell_volume) AS buy_share,
    sum(buy_volume) OVER so_far / sum(buy_volume + sell_volume) OVER so_far AS running_buy_share
FROM flows WINDOW so_far AS (PARTITION BY symbol ORDER BY bucket_ms)"""

ROLLING_VOLUME_RANKING = f"""WITH {_HOURLY_TURNOVER_CTE},
clock AS (SELECT unnest(generate_series(min(bucket_ms), max(bucket_ms), 3600000)) AS hour_ms FROM hourly),
totals AS (
    SELECT hour_ms, symbol, sum(turnover) AS turnover_24h, sum(trade_count)::BIGINT AS trade_count_24h
    FROM clock JOIN hourly ON bucket_ms BETWEEN hour_ms - 23 * 3600000 AND hour_ms GROUP BY ALL
)
SELECT hour_ms AS bucket_ms, symbol,
    (row_number() OVER (PARTITION BY hour_ms ORDER BY turnover_24h DESC, symbol))::INT AS volume_rank,
    turnover_24h, trade_count_24h
FROM totals QUALIFY volume_rank <= 100"""

PRICE_SPIKE_ALERTS = f"""
SELECT record_id, symbol, original_time, price, avg(price) OVER baseline AS baseline_price,
    100 * (price / baseline_price - 1) AS change_pct
FROM trade_history WHERE {HAS_VALID_PRICE}
WINDOW baseline AS (PARTITION BY symbol ORDER BY {HISTORY_ORDER} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 20 AND abs(price - baseline_price) > 4 * stddev_pop(price) OVER baseline
    AND abs(price - baseline_price) > 0.01 * baseline_price"""

VOLUME_SURGE_ALERTS = f"""WITH {_HOURLY_TURNOVER_CTE}
SELECT symbol, bucket_ms, turnover,
    sum(turnover) OVER (PARTITION BY symbol ORDER BY bucket_ms RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING) / 24
        AS baseline_turnover,
    turnover / baseline_turnover AS surge_ratio
FROM hourly QUALIFY surge_ratio > 5 AND bucket_ms >= min(bucket_ms) OVER (PARTITION BY symbol) + 86400000"""

LARGE_TRADE_ALERTS = f"""
WITH valued AS (
    SELECT record_id, symbol, original_time, is_block_trade, price * quantity AS trade_value
    FROM trade_history WHERE {HAS_VALID_PRICE_AND_QUANTITY}
),
thresholds AS (
    SELECT symbol, list(trade_value ORDER BY trade_value)[(99 * count(*) + 99) // 100] AS threshold_value
    FROM valued GROUP BY symbol
)
SELECT valued.*, threshold_value FROM valued JOIN thresholds USING (symbol) WHERE trade_value > threshold_value"""

RETURN_CORRELATION = f"WITH {_PAIR_CORRELATIONS_CTE} SELECT * FROM pairs"

CORRELATED_SYMBOL_GROUPS = f"""WITH RECURSIVE {_PAIR_CORRELATIONS_CTE},
links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM pairs WHERE correlation >= 0.6
),
reachable AS (
    SELECT DISTINCT symbol, symbol AS reached FROM bars
    UNION
    SELECT symbol, other FROM reachable JOIN links ON one = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE one = symbol) AS link_count
FROM reachable GROUP BY symbol"""
