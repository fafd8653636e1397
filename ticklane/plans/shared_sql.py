"""DuckDB SQL fragments shared by each package's ``sql`` module."""

HISTORY_ORDER = "original_time, trade_id NULLS FIRST, record_id"
LOG_ORDER = "original_time, trade_id NULLS FIRST, message_id"

IS_BUY = "(side IS NOT DISTINCT FROM 'Buy')::INT::DOUBLE"
FINITE_FEATURES = "coalesce(isfinite(price) AND isfinite(quantity), false)"
HAS_SYMBOL_AND_TIME = "symbol IS NOT NULL AND original_time IS NOT NULL"
HAS_VALID_PRICE = f"{HAS_SYMBOL_AND_TIME} AND isfinite(price) AND price > 0"
HAS_VALID_PRICE_AND_QUANTITY = (
    f"{HAS_VALID_PRICE} AND isfinite(quantity) AND quantity > 0"
)


def bucket(width: int | str, time_expr: str = "original_time") -> str:
    return f"({time_expr} - ({time_expr} % {width} + {width}) % {width})"


TRADE_DATE = f"(DATE '1970-01-01' + ({bucket(86400000)} // 86400000)::INT)"
ISO_TIMESTAMP = (
    f"strftime(make_timestamp({bucket(1000)} * 1000), '%Y-%m-%dT%H:%M:%S.000Z')"
)


def json_object(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def json_kind(json_type: str) -> str:
    return f"""CASE WHEN {json_type} = 'VARCHAR' THEN 'string'
        WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower({json_type}) END"""


def trade_fields(doc: str) -> str:
    return f"""
        {doc} ->> 'i' AS trade_id,
        CASE WHEN json_type({doc}, '$.T') IN ('BIGINT', 'UBIGINT')
            THEN try_cast({doc} ->> 'T' AS BIGINT) END AS original_time,
        try_cast({doc} ->> 'p' AS DOUBLE) AS price,
        try_cast({doc} ->> 'v' AS DOUBLE) AS quantity,
        {doc} ->> 's' AS symbol,
        {doc} ->> 'S' AS side,
        CASE WHEN json_type({doc}, '$.BT') = 'BOOLEAN' THEN ({doc} ->> 'BT') = 'true' END AS is_block_trade,
        CASE WHEN json_type({doc}, '$.RPI') = 'BOOLEAN'
            THEN ({doc} ->> 'RPI') = 'true' END AS reduce_position_indicator"""


LOG_TRADES = f"""
log_texts AS (SELECT *, epoch_us(logged_at) // 1000 AS logged_ms, try(decode(payload)) AS text FROM trade_log),
log_objects AS MATERIALIZED (SELECT *, {json_object("text")} AS doc FROM log_texts),
log_trades AS MATERIALIZED (SELECT *, {trade_fields("doc")} FROM log_objects)"""

FRAMES = f"""
frame_objects AS MATERIALIZED (SELECT *, {json_object("body")} AS doc FROM feed_frames),
frames AS MATERIALIZED (
    SELECT frame_id, connection_id, received_at, doc IS NOT NULL AS is_readable, doc ->> 'topic' AS topic,
        CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data[*]') END AS data
    FROM frame_objects
)"""

FEED_TRADES = f"""{FRAMES},
elements AS (
    SELECT * EXCLUDE (data), (generate_subscripts(data, 1) - 1)::INT AS pos, unnest(data) AS message FROM frames
),
feed_trades AS MATERIALIZED (SELECT *, {trade_fields("message")} FROM elements)"""

SUBSCRIBED = """EXISTS (
    SELECT 1 FROM (SELECT connection_id AS owner, unnest(symbols) AS subscribed FROM feed_connections)
    WHERE owner = connection_id AND ends_with(topic, subscribed))"""

UNIVERSES = f"""
reply_objects AS MATERIALIZED (SELECT response_id, fetched_at, {json_object("body")} AS doc FROM catalog_responses),
replies AS (
    SELECT response_id, fetched_at, doc IS NOT NULL AS is_readable, doc ->> 'retMsg' AS ret_msg,
        CASE WHEN json_type(doc, '$.retCode') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'retCode' AS BIGINT) END AS ret_code,
        coalesce(json_extract(doc, '$.result.list[*]'), []) AS entries
    FROM reply_objects
),
good_replies AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY fetched_at, response_id) AS reply_no FROM replies WHERE ret_code = 0
),
instruments AS MATERIALIZED (
    SELECT response_id, fetched_at, reply_no, pos, entry ->> 'symbol' AS symbol,
        entry ->> 'quoteCoin' AS quote_coin, entry ->> 'status' AS trading_status,
        CASE WHEN isfinite(try_cast(entry ->> 'volume24h' AS DOUBLE))
            THEN try_cast(entry ->> 'volume24h' AS DOUBLE) ELSE 0 END AS volume_24h
    FROM (
        SELECT response_id, fetched_at, reply_no,
            (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS entry
        FROM good_replies
    )
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY response_id ORDER BY volume_24h DESC, pos))::INT AS volume_rank
    FROM instruments WHERE symbol IS NOT NULL AND quote_coin = 'USDT' AND trading_status = 'Trading'
),
members AS (
    SELECT response_id, reply_no, symbol, min(volume_rank) AS volume_rank
    FROM ranked WHERE volume_rank <= 100 GROUP BY ALL
)"""

EXAMPLE_SCORER = f"""
    CASE WHEN NOT {FINITE_FEATURES} THEN 'invalid' WHEN quantity > 100000 THEN 'failed'
        WHEN price < 0.001 THEN 'no_answer' ELSE 'scored' END AS outcome,
    (outcome = 'scored' AND is_buy = 1 AND price * quantity > 500)::INT AS prediction"""
