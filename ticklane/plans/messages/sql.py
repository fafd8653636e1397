"""DuckDB reference SQL for the trade log queries."""

from ticklane.plans.shared_sql import (
    LOG_TRADES,
    HAS_VALID_PRICE_AND_QUANTITY,
    bucket,
    json_kind,
)

QUARANTINE_TRADE_MESSAGES = f"""WITH {LOG_TRADES}
SELECT message_id,
    CASE WHEN doc IS NULL THEN 'unreadable'
        WHEN coalesce(trade_id, '') = '' THEN 'bad_id'
        WHEN coalesce(symbol, '') = '' THEN 'bad_symbol'
        WHEN original_time IS NULL THEN 'bad_time'
        WHEN (isfinite(price) AND price > 0) IS NOT TRUE THEN 'bad_price'
        WHEN (isfinite(quantity) AND quantity > 0) IS NOT TRUE THEN 'bad_quantity'
        WHEN side IN ('Buy', 'Sell') THEN 'ok'
        ELSE 'bad_side' END AS outcome
FROM log_trades"""

MESSAGE_KEY_PROFILE = f"""WITH {LOG_TRADES},
fields AS (
    SELECT logged_at, field.key AS key_name, {json_kind("field.type")} AS json_kind
    FROM log_objects, json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY message_id, field.key ORDER BY field.id DESC) = 1
)
SELECT key_name, json_kind, count(*) AS message_count, min(logged_at) AS first_logged,
    max(logged_at) AS last_logged, key_name IN ('i', 'T', 'p', 'v', 'S', 's', 'BT', 'RPI') AS is_known
FROM fields GROUP BY key_name, json_kind"""

INGEST_LAG_REPORT = f"""WITH {LOG_TRADES},
arrivals AS (
    SELECT {bucket(3600000, "logged_ms")} AS bucket_ms, logged_ms - original_time AS lag_ms,
        original_time < max(original_time) OVER (
            PARTITION BY log_shard ORDER BY log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_overtaken
    FROM log_trades WHERE original_time IS NOT NULL
)
SELECT bucket_ms, count(*) AS message_count, count(*) FILTER (is_overtaken) AS out_of_order_count,
    list(lag_ms ORDER BY lag_ms)[(50 * count(*) + 99) // 100] AS p50_lag_ms,
    list(lag_ms ORDER BY lag_ms)[(99 * count(*) + 99) // 100] AS p99_lag_ms, max(lag_ms) AS max_lag_ms
FROM arrivals GROUP BY bucket_ms"""

REFRESH_HOURLY_ROLLUP = f"""WITH {LOG_TRADES}
SELECT symbol, {bucket(3600000)} AS bucket_ms, count(*) AS trade_count, sum(quantity) AS volume,
    sum(price * quantity) AS turnover, min(price) AS low_price, max(price) AS high_price,
    count(DISTINCT {bucket(86400000, "logged_ms")})::INT AS load_count
FROM log_trades WHERE {HAS_VALID_PRICE_AND_QUANTITY} GROUP BY ALL"""

MESSAGE_TEXTS = "SELECT message_id, try(decode(payload)) AS text FROM trade_log"

UNREAD_FIELDS = f"""WITH {LOG_TRADES}
SELECT message_id, doc IS NOT NULL AS is_readable,
    concat_ws(',', if(trade_id IS NULL, 'trade_id', NULL), if(original_time IS NULL, 'original_time', NULL),
        if(price IS NULL, 'price', NULL), if(quantity IS NULL, 'quantity', NULL),
        if(symbol IS NULL, 'symbol', NULL), if(side IS NULL, 'side', NULL),
        if(is_block_trade IS NULL, 'is_block_trade', NULL),
        if(reduce_position_indicator IS NULL, 'reduce_position_indicator', NULL)) AS null_fields
FROM log_trades"""

TYPED_TRADES = f"""WITH {LOG_TRADES}
SELECT message_id, trade_id, original_time, price, quantity, symbol, side, is_block_trade, reduce_position_indicator
FROM log_trades"""

TRADE_AMOUNTS = f"WITH {LOG_TRADES} SELECT message_id, price, quantity FROM log_trades"
