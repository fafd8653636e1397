"""DuckDB reference SQL for the feed queries."""

from ticklane.plans.shared_sql import (
    FEED_TRADES,
    FRAMES,
    LOG_TRADES,
    HAS_SYMBOL_AND_TIME,
    SUBSCRIBED,
    bucket,
)

_TRADE_COLUMNS = "trade_id, original_time, price, quantity, symbol, side, is_block_trade, reduce_position_indicator"

_MATCHED_CTE = f"""{FRAMES},
matched AS (
    SELECT frames.*, symbols,
        coalesce(len([s FOR s IN symbols IF topic = 'publicTrade.' || s]) > 0, false) AS is_exact,
        coalesce(len([s FOR s IN symbols IF ends_with(topic, s)]) > 0, false) AS is_suffix
    FROM frames LEFT JOIN feed_connections USING (connection_id)
)"""

FEED_FRAME_AUDIT = f"""WITH {_MATCHED_CTE}
SELECT connection_id,
    CASE WHEN symbols IS NULL THEN 'unknown_connection' WHEN NOT is_readable THEN 'unreadable'
        WHEN topic IS NULL THEN 'no_topic' WHEN is_exact THEN 'exact' WHEN is_suffix THEN 'suffix_only'
        ELSE 'unsubscribed' END AS outcome,
    count(*) AS frame_count, count(DISTINCT frame_id) AS distinct_frames,
    sum(coalesce(len(data), 0))::BIGINT AS trade_count
FROM matched GROUP BY ALL"""

RECONCILE_FEED_AND_LOG = f"""WITH {FEED_TRADES}, {LOG_TRADES},
received AS (SELECT DISTINCT symbol, trade_id, original_time, true AS in_feed FROM feed_trades),
logged AS (SELECT DISTINCT symbol, trade_id, original_time, true AS in_log FROM log_trades)
SELECT symbol, {bucket(3600000)} AS bucket_ms, count(*) FILTER (in_feed AND in_log) AS in_both,
    count(*) FILTER (in_log IS NULL) AS feed_only, count(*) FILTER (in_feed IS NULL) AS log_only
FROM received FULL JOIN logged USING (symbol, trade_id, original_time)
WHERE {HAS_SYMBOL_AND_TIME} AND trade_id IS NOT NULL GROUP BY ALL"""

DECODED_FRAMES = f"""WITH {FRAMES}
SELECT frame_id, connection_id, is_readable, topic, coalesce(len(data), 0)::INT AS trade_count FROM frames"""

TRAFFIC_BY_TOPIC = f"""
SELECT coalesce(topic, '') AS topic, count(*) AS frame_count, sum(trade_count)::BIGINT AS trade_count
FROM ({DECODED_FRAMES}) GROUP BY 1"""

TOPIC_MATCHES = (
    f"WITH {_MATCHED_CTE} SELECT frame_id, topic, is_exact, is_suffix FROM matched"
)

SUBSCRIBED_FRAMES = f"SELECT * FROM ({DECODED_FRAMES}) WHERE {SUBSCRIBED}"

FRAME_TRADES = (
    f"WITH {FEED_TRADES} SELECT frame_id, pos, {_TRADE_COLUMNS} FROM feed_trades"
)

PUBLISHED_TRADES = (
    f"WITH {FEED_TRADES} SELECT {_TRADE_COLUMNS} FROM feed_trades WHERE {SUBSCRIBED}"
)

SUBSCRIPTION_COVERAGE = f"""WITH {FRAMES},
subscriptions AS (SELECT *, unnest(list_distinct(symbols)) AS symbol FROM feed_connections),
received AS (SELECT DISTINCT frame_id, connection_id, received_at, topic, len(data) AS trades FROM frames)
SELECT s.connection_id, symbol,
    coalesce(sum(trades) FILTER (r.connection_id = s.connection_id), 0)::BIGINT AS trade_count,
    coalesce(sum(trades) FILTER (r.connection_id <> s.connection_id), 0)::BIGINT AS elsewhere_count,
    CASE WHEN trade_count > 0 THEN 'active' WHEN elsewhere_count > 0 THEN 'dead' ELSE 'quiet' END AS outcome
FROM subscriptions s LEFT JOIN received r
    ON topic = 'publicTrade.' || symbol AND received_at >= opened_at AND received_at < coalesce(closed_at, 'infinity')
GROUP BY s.connection_id, symbol"""
