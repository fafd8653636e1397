"""DuckDB reference SQL for the dashboard queries. Approximations are tested against their error bounds instead."""

from ticklane.plans.shared_sql import (
    HAS_SYMBOL_AND_TIME,
    HAS_VALID_PRICE_AND_QUANTITY,
    TRADE_DATE,
    bucket,
)

_DATED = "(SELECT * FROM trade_history WHERE original_time IS NOT NULL)"

_AUTO_WIDTH = """(
    SELECT coalesce(min(secs), 31536000)::BIGINT * 1000
    FROM unnest([1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000]) AS widths(secs)
    WHERE secs::BIGINT * 1000 * 50 >= (SELECT max(original_time) - min(original_time) FROM trade_history))"""


def _bucketed_sql(width: int | str) -> str:
    return f"""
    dated AS (SELECT *, {bucket("width_ms")} AS bucket_ms FROM (SELECT *, {width} AS width_ms FROM {_DATED})),
    axis AS (SELECT unnest(generate_series(min(bucket_ms), max(bucket_ms), min(width_ms))) AS bucket_ms FROM dated)"""


def _top_and_other_sql(
    key: str, metric: str, top_n: int, predicate: str = "true"
) -> str:
    """Build a subquery that adds ``series`` to the ``dated`` rows: the key if it is in the top N, else "Other"."""
    from_clause = f"FROM dated WHERE {key} IS NOT NULL AND {predicate}"
    top_keys = f"SELECT {key} {from_clause} GROUP BY {key} ORDER BY {metric} DESC, {key} LIMIT {top_n}"
    flagged = f"SELECT *, {key} NOT IN ({top_keys}) AS is_other {from_clause}"
    return f"(SELECT *, if(is_other, 'Other', {key}) AS series FROM ({flagged}))"


def _time_series_sql(
    key: str, metric: str, alias: str, top_n: int, predicate: str = "true"
) -> str:
    return f"""WITH {_bucketed_sql(_AUTO_WIDTH)},
    cells AS (SELECT series, is_other, bucket_ms, {metric} AS {alias}
        FROM {_top_and_other_sql(key, metric, top_n, predicate)} GROUP BY ALL),
    grid AS (SELECT * FROM (SELECT DISTINCT series, is_other FROM cells), axis)
    SELECT series AS {key}, is_other, bucket_ms, {alias} FROM grid LEFT JOIN cells USING (series, is_other, bucket_ms)"""


PRICE_BY_SYMBOL = _time_series_sql(
    "symbol", "median(price)", "median_price", 3, "isfinite(price)"
)

PRICE_BY_SIDE = _time_series_sql(
    "side", "median(price)", "median_price", 3, "isfinite(price)"
)

ACTIVITY_HEATMAP = _time_series_sql("symbol", "count(*)", "trade_count", 5)

SIDE_SHARE = f"""WITH dated AS {_DATED}
SELECT series AS side, is_other, count(*) AS trade_count, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM {_top_and_other_sql("side", "count(*)", 5)} GROUP BY series, is_other"""

MOST_ACTIVE_SYMBOLS = f"""WITH dated AS {_DATED}
SELECT series AS symbol, is_other,
    (row_number() OVER (ORDER BY is_other, count(*) DESC, series))::INT AS activity_rank, count(*) AS trade_count
FROM {_top_and_other_sql("symbol", "count(*)", 5)} GROUP BY series, is_other"""

QUANTITY_BY_PREDICTION = f"""
SELECT prediction, median(quantity) FILTER (isfinite(quantity)) AS median_quantity
FROM (VALUES (0), (1)) AS classes(prediction) LEFT JOIN {_DATED} USING (prediction) GROUP BY prediction"""

PRICE_BY_PREDICTION = f"""WITH {_bucketed_sql(_AUTO_WIDTH)},
grid AS (SELECT bucket_ms, unnest([0, 1]) AS prediction FROM axis)
SELECT bucket_ms, prediction, median(price) FILTER (isfinite(price)) AS median_price
FROM grid LEFT JOIN dated USING (bucket_ms, prediction) GROUP BY ALL"""

DASHBOARD_REFRESH = f"""WITH {_bucketed_sql(3600000)}
SELECT 1 AS panel, series, is_other, bucket_ms, median(price) AS metric
FROM {_top_and_other_sql("symbol", "median(price)", 3, "isfinite(price)")} GROUP BY ALL
UNION ALL SELECT 2, series, is_other, bucket_ms, median(price)
FROM {_top_and_other_sql("side", "median(price)", 3, "isfinite(price)")} GROUP BY ALL
UNION ALL SELECT 3, side, is_other, 0, pct FROM ({SIDE_SHARE})
UNION ALL SELECT 4, symbol, is_other, 0, trade_count FROM ({MOST_ACTIVE_SYMBOLS})
UNION ALL SELECT 5, prediction::VARCHAR, false, 0, median(quantity)
FROM dated WHERE prediction IS NOT NULL AND isfinite(quantity) GROUP BY prediction
UNION ALL SELECT 6, prediction::VARCHAR, false, bucket_ms, median(price)
FROM dated WHERE prediction IS NOT NULL AND isfinite(price) GROUP BY prediction, bucket_ms
UNION ALL SELECT 7, series, is_other, bucket_ms, count(*) FROM {_top_and_other_sql("symbol", "count(*)", 5)} GROUP BY ALL"""

HOUR_OF_DAY_ACTIVITY = f"""
WITH trades AS (SELECT symbol, hour(make_timestamp(original_time * 1000)) AS traded FROM trade_history WHERE {HAS_SYMBOL_AND_TIME}),
counts AS (
    SELECT symbol, hour_of_day::INT AS hour_of_day, count(*) FILTER (traded = hour_of_day) AS trade_count,
        count(*) AS total
    FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM trades) GROUP BY ALL
)
SELECT symbol, hour_of_day, trade_count, 100 * trade_count / total AS pct,
    row_number() OVER (PARTITION BY symbol ORDER BY trade_count DESC, hour_of_day) = 1 AS is_peak
FROM counts"""

MINUTE_PRICE_BY_SIDE = f"""
SELECT symbol, {bucket(60000)} AS bucket_ms,
    count(*) FILTER (side = 'Buy') AS buy_count, count(*) FILTER (side = 'Sell') AS sell_count,
    median(price) FILTER (side = 'Buy') AS median_buy_price, median(price) FILTER (side = 'Sell') AS median_sell_price
FROM trade_history WHERE {HAS_SYMBOL_AND_TIME} AND isfinite(price) AND side IN ('Buy', 'Sell') GROUP BY ALL"""

PRICE_HISTOGRAM_BY_SYMBOL = f"""
WITH ranged AS (
    SELECT symbol, price, quantity, min(price) OVER (PARTITION BY symbol) AS lo,
        max(price) OVER (PARTITION BY symbol) AS hi
    FROM trade_history WHERE {HAS_VALID_PRICE_AND_QUANTITY}
),
binned AS (
    SELECT symbol, quantity, if(hi = lo, 0, least(19, floor((price - lo) / (hi - lo) * 20)))::INT AS bin_no FROM ranged
),
bins AS (
    SELECT symbol, lo, hi, unnest(range(if(hi = lo, 1, 20)))::INT AS bin_no
    FROM (SELECT DISTINCT symbol, lo, hi FROM ranged)
)
SELECT symbol, bin_no, lo + bin_no * (hi - lo) / 20 AS bin_start, count(quantity) AS trade_count,
    coalesce(sum(quantity), 0) AS volume
FROM bins LEFT JOIN binned USING (symbol, bin_no) GROUP BY ALL"""

APPROX_ACTIVE_SYMBOLS = f"""
WITH counts AS (SELECT {TRADE_DATE} AS trade_date, symbol, count(*) AS n FROM trade_history WHERE {HAS_SYMBOL_AND_TIME} GROUP BY ALL)
SELECT trade_date, (row_number() OVER (PARTITION BY trade_date ORDER BY n DESC, symbol))::INT AS activity_rank,
    symbol, n AS estimated_count, (sum(n) OVER (PARTITION BY trade_date))::BIGINT AS day_count
FROM counts QUALIFY activity_rank <= 5"""

TRADES_PER_INDEX = (
    f"SELECT index_name, count(*) AS trade_count FROM {_DATED} GROUP BY ALL"
)

TRADES_PER_SYMBOL = f"SELECT symbol, count(*) AS trade_count FROM trade_history WHERE {HAS_SYMBOL_AND_TIME} GROUP BY ALL"

MEDIAN_PRICE_PER_SYMBOL = f"""
SELECT symbol, median(price) AS median_price FROM trade_history WHERE {HAS_SYMBOL_AND_TIME} AND isfinite(price) GROUP BY ALL"""

HIGHEST_PRICED_SYMBOLS = f"""
SELECT *, (row_number() OVER (ORDER BY median_price DESC, symbol))::INT AS term_rank
FROM ({MEDIAN_PRICE_PER_SYMBOL}) QUALIFY term_rank <= 3"""

HIGHEST_PRICED_AND_OTHER = f"""WITH dated AS {_DATED}
SELECT series AS symbol, is_other, median(price) AS median_price
FROM {_top_and_other_sql("symbol", "median(price)", 3, "isfinite(price)")} GROUP BY series, is_other"""

TRADES_PER_HOUR = f"SELECT {bucket(3600000)} AS bucket_ms, count(*) AS trade_count FROM {_DATED} GROUP BY ALL"

TRADES_PER_AUTO_BUCKET = f"""WITH {_bucketed_sql(_AUTO_WIDTH)}
SELECT bucket_ms, count(*) AS trade_count, width_ms FROM dated GROUP BY ALL"""

SIDE_ACTIVITY_WITH_GAPS = f"""WITH {_bucketed_sql(600000)},
grid AS (SELECT * FROM (SELECT DISTINCT side FROM dated WHERE side IS NOT NULL), axis)
SELECT side, bucket_ms, nullif(count(record_id), 0) AS trade_count
FROM grid LEFT JOIN dated USING (side, bucket_ms) GROUP BY ALL"""

PREDICTION_HISTOGRAM = f"""
SELECT prediction::DOUBLE AS bar_start, count(*) AS trade_count
FROM {_DATED} WHERE prediction IS NOT NULL GROUP BY ALL"""

PREDICTION_SHARE = f"""
SELECT prediction, count(*) AS trade_count, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM {_DATED} WHERE prediction IS NOT NULL GROUP BY prediction"""

SIDES_OF_ACTIVE_SYMBOLS = f"""WITH dated AS {_DATED}
SELECT series AS symbol, is_other, side, count(*) AS trade_count
FROM {_top_and_other_sql("symbol", "count(*)", 5, "side IS NOT NULL")} GROUP BY series, is_other, side"""
