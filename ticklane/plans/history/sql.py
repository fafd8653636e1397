"""DuckDB reference SQL for the history queries."""

from ticklane.plans.shared_sql import (
    HISTORY_ORDER,
    IS_BUY,
    ISO_TIMESTAMP,
    LOG_TRADES,
    HAS_SYMBOL_AND_TIME,
    TRADE_DATE,
)

_IN_RANGE = """original_time >= epoch_ms(TIMESTAMP '2025-03-27 06:30:00')
    AND original_time < epoch_ms(TIMESTAMP '2025-03-29 18:00:00')"""

BACKFILL_TRADE_HISTORY = f"""WITH {LOG_TRADES}
SELECT message_id, trade_id, original_time, price, quantity, symbol, side, is_block_trade,
    reduce_position_indicator, {TRADE_DATE} AS trade_date, {ISO_TIMESTAMP} AS timestamp, {IS_BUY} AS is_buy
FROM log_trades"""

EXPORT_HISTORY_JSON = "SELECT * FROM trade_history"

SCAN_HISTORY_PATTERN = """
SELECT record_id, index_name, trade_id, symbol, original_time, price, quantity
FROM trade_history WHERE starts_with(index_name, 'trades')"""

HISTORY_TIME_RANGE = f"""
SELECT record_id, trade_id, symbol, side, original_time, price, quantity, {TRADE_DATE} AS trade_date
FROM trade_history WHERE {_IN_RANGE}"""

DEDUPE_TRADE_HISTORY = """
SELECT record_id, symbol, trade_id, original_time, price, quantity, prediction,
    count(*) OVER copies AS copy_count,
    count(DISTINCT (original_time, price, quantity, side)) OVER copies > 1 AS has_conflict
FROM trade_history
WINDOW copies AS (PARTITION BY symbol, trade_id, CASE WHEN symbol IS NULL OR trade_id IS NULL THEN record_id END)
QUALIFY record_id = min(record_id) OVER copies"""

MERGE_LOG_INTO_HISTORY = f"""WITH {LOG_TRADES},
stored AS (
    SELECT symbol, trade_id, original_time, price, quantity, side
    FROM trade_history WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY record_id) = 1
),
logged AS (
    SELECT symbol, trade_id, original_time, price, quantity, side
    FROM log_trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY logged_at DESC, message_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN logged USING (symbol, trade_id)
UNION ALL SELECT *, 'updated' FROM logged SEMI JOIN stored USING (symbol, trade_id)
UNION ALL SELECT *, 'inserted' FROM logged ANTI JOIN stored USING (symbol, trade_id)"""

HISTORY_QUALITY_REPORT = """
SELECT index_name, count(*) AS row_count, count(*) FILTER (original_time IS NULL) AS missing_time,
    count(*) FILTER (coalesce(symbol, '') = '') AS missing_symbol,
    count(*) FILTER ((isfinite(price) AND price > 0) IS NOT TRUE) AS bad_price,
    count(*) FILTER ((isfinite(quantity) AND quantity > 0) IS NOT TRUE) AS bad_quantity,
    count(*) FILTER (coalesce(side, '') NOT IN ('Buy', 'Sell')) AS odd_side,
    count(*) FILTER (prediction IS NULL) AS unscored,
    count(*) FILTER (symbol IS NOT NULL AND trade_id IS NOT NULL)
        - count(DISTINCT (symbol, trade_id)) FILTER (symbol IS NOT NULL AND trade_id IS NOT NULL) AS surplus_copies
FROM trade_history GROUP BY index_name"""

TRADING_GAPS = f"""
WITH times AS (
    SELECT false AS is_market, symbol, original_time AS end_ms FROM trade_history WHERE {HAS_SYMBOL_AND_TIME}
    UNION SELECT true, '', original_time FROM trade_history WHERE {HAS_SYMBOL_AND_TIME}
)
SELECT is_market, symbol, lag(end_ms) OVER (PARTITION BY is_market, symbol ORDER BY end_ms) AS start_ms, end_ms,
    end_ms - start_ms AS gap_ms
FROM times QUALIFY gap_ms > 600000"""

INDEX_SIZES = f"""
SELECT index_name, count(*) AS record_count, min(original_time) AS first_ms, max(original_time) AS last_ms
FROM ({SCAN_HISTORY_PATTERN}) GROUP BY index_name"""

TRADES_IN_RANGE = f"SELECT * FROM trade_history WHERE {_IN_RANGE}"

TRADES_IN_TIME_ORDER = f"""
SELECT record_id, original_time, trade_id, row_number() OVER (ORDER BY {HISTORY_ORDER}) AS seq_no
FROM trade_history WHERE original_time IS NOT NULL"""

DISPLAYED_TRADES = f"""
SELECT record_id, trade_id, price, quantity, symbol, side, is_block_trade, reduce_position_indicator,
    {ISO_TIMESTAMP} AS timestamp, {IS_BUY} AS is_buy, prediction
FROM trade_history"""

EXPORTED_DISPLAY_ROWS = DISPLAYED_TRADES

TRADE_TIMES = f"""
SELECT record_id, make_timestamptz(original_time * 1000) AS event_time, {TRADE_DATE} AS trade_date
FROM trade_history"""

ISO_TIMESTAMPS = f"SELECT record_id, {ISO_TIMESTAMP} AS timestamp FROM trade_history"

BUY_FLAGS = f"SELECT record_id, side, {IS_BUY} AS is_buy FROM trade_history"

PREDICTED_CLASSES = (
    "SELECT record_id, coalesce(prediction, 0) AS prediction FROM trade_history"
)

REENCODED_TRADES = "SELECT * EXCLUDE (index_name, prediction) FROM trade_history"
