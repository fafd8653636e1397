"""DuckDB SQL batch equivalents of the streaming queries, giving the expected results after all input is processed."""

from ticklane.plans.shared_sql import (
    EXAMPLE_SCORER,
    FEED_TRADES,
    FINITE_FEATURES,
    IS_BUY,
    LOG_ORDER,
    LOG_TRADES,
    HAS_SYMBOL_AND_TIME,
    HAS_VALID_PRICE,
    HAS_VALID_PRICE_AND_QUANTITY,
    TRADE_DATE,
    bucket,
    json_kind,
)

STREAM_DEDUPE_TRADES = f"""WITH {LOG_TRADES}
SELECT symbol, trade_id, message_id, original_time, price, quantity
FROM log_trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY logged_at, message_id) = 1"""

STREAM_MINUTE_BARS = f"""WITH {LOG_TRADES}
SELECT symbol, {bucket(60000)} AS bucket_ms, first(price ORDER BY {LOG_ORDER}) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY {LOG_ORDER}) AS close_price, sum(quantity) AS volume,
    count(*) AS trade_count
FROM log_trades WHERE {HAS_VALID_PRICE_AND_QUANTITY} GROUP BY ALL"""

STREAM_LATEST_PRICE = f"""WITH {LOG_TRADES}
SELECT symbol, message_id, original_time, price, side, count(*) OVER (PARTITION BY symbol) AS trade_count
FROM log_trades WHERE {HAS_VALID_PRICE} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {LOG_ORDER}) = trade_count"""

STREAM_SLIDING_SIDE_IMBALANCE = f"""WITH {LOG_TRADES}
SELECT symbol, {bucket(60000)} - back * 60000 AS window_start_ms, count(*) FILTER (side = 'Buy') AS buy_count,
    count(*) FILTER (side = 'Sell') AS sell_count, 100 * buy_count / count(*) AS buy_pct
FROM (SELECT *, unnest(range(5)) AS back FROM log_trades)
WHERE {HAS_SYMBOL_AND_TIME} AND side IN ('Buy', 'Sell') GROUP BY symbol, window_start_ms"""

STREAM_TOP_SYMBOLS = f"""WITH {LOG_TRADES},
counts AS (SELECT {bucket(3600000)} AS bucket_ms, symbol, count(*) AS n FROM log_trades WHERE {HAS_SYMBOL_AND_TIME} GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bucket_ms ORDER BY n DESC, symbol) AS place FROM counts)
SELECT bucket_ms, place::INT AS activity_rank, symbol, false AS is_other, n AS trade_count FROM ranked WHERE place <= 5
UNION ALL SELECT bucket_ms, 6, 'Other', true, sum(n)::BIGINT FROM ranked WHERE place > 5 GROUP BY bucket_ms"""

STREAM_CLOSED_BUCKETS = f"""WITH {LOG_TRADES}
SELECT symbol, {bucket(300000)} AS bucket_ms, count(*) AS trade_count
FROM log_trades WHERE {HAS_SYMBOL_AND_TIME} AND logged_ms - original_time <= 600000 GROUP BY ALL"""

STREAM_TRADE_BURSTS = f"""WITH {LOG_TRADES},
marked AS (
    SELECT symbol, original_time, price * quantity AS worth,
        coalesce(original_time - lag(original_time) OVER (PARTITION BY symbol ORDER BY original_time) > 30000, true)
            AS opens
    FROM log_trades WHERE {HAS_VALID_PRICE_AND_QUANTITY}
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY symbol ORDER BY original_time) AS burst_no FROM marked)
SELECT symbol, min(original_time) AS start_ms, max(original_time) AS end_ms, count(*) AS trade_count,
    sum(worth) AS turnover
FROM numbered GROUP BY symbol, burst_no"""

STREAM_PRICE_ALERTS = f"""WITH {LOG_TRADES},
live AS (
    SELECT * FROM log_trades WHERE {HAS_VALID_PRICE}
    QUALIFY original_time = max(original_time) OVER (PARTITION BY symbol ORDER BY logged_at, message_id)
)
SELECT message_id, symbol, original_time, price,
    lag(price) OVER (PARTITION BY symbol ORDER BY logged_at, message_id) AS previous_price,
    100 * (price / previous_price - 1) AS change_pct
FROM live QUALIFY abs(price / previous_price - 1) > 0.02"""

STREAM_LABEL_TRADES = f"""WITH {LOG_TRADES}
SELECT message_id, symbol, price, quantity, {IS_BUY} AS is_buy,
    (lead(price) OVER (PARTITION BY symbol ORDER BY {LOG_ORDER}) > price)::INT AS target
FROM log_trades WHERE {HAS_SYMBOL_AND_TIME} AND {FINITE_FEATURES} QUALIFY target IS NOT NULL"""

STREAM_DELIVERY_LATENCY = f"""WITH {FEED_TRADES}, {LOG_TRADES}
SELECT frame_id, pos, message_id, symbol, trade_id, logged_ms - epoch_us(received_at) // 1000 AS latency_ms
FROM feed_trades JOIN log_trades USING (symbol, trade_id) WHERE abs(latency_ms) <= 600000"""

DELIVERED_MESSAGES = """
SELECT message_id, log_shard, log_offset, octet_length(payload)::INT AS payload_bytes FROM trade_log"""

PAYLOAD_SHAPE_SUMMARY = f"""WITH {LOG_TRADES}
SELECT coalesce({json_kind("try(json_type(text))")}, 'unreadable') AS json_kind,
    array_to_string(list_sort(list_distinct(json_keys(doc))), ',') AS key_list, count(*) AS message_count
FROM log_objects GROUP BY ALL"""

STORED_RECORDS = f"""WITH {LOG_TRADES}
SELECT message_id, trade_id, original_time, price, quantity, symbol, side, is_block_trade,
    reduce_position_indicator, {TRADE_DATE} AS trade_date
FROM log_trades"""

LATE_RECORDS = f"""WITH {LOG_TRADES}
SELECT {TRADE_DATE} AS trade_date, count(*) AS record_count,
    count(*) FILTER ({bucket(86400000, "logged_ms")} > original_time) AS late_count
FROM log_trades GROUP BY ALL"""

STREAM_SCORE_TO_SINK = f"""WITH {LOG_TRADES}
SELECT message_id, trade_id, symbol, original_time, price, quantity, {IS_BUY} AS is_buy, {EXAMPLE_SCORER}
FROM log_trades"""
