"""DuckDB reference SQL for the learning queries. Models and random splits are covered by property tests instead."""

from ticklane.plans.shared_sql import (
    EXAMPLE_SCORER,
    FINITE_FEATURES,
    HISTORY_ORDER,
    IS_BUY,
    HAS_SYMBOL_AND_TIME,
    HAS_VALID_PRICE,
    TRADE_DATE,
    json_object,
)

_TRAINING_LINES_CTE = """
fields AS (
    SELECT *, string_split(csv_line, ',') AS parts, try_cast(parts[1] AS DOUBLE) AS price,
        try_cast(parts[2] AS DOUBLE) AS quantity, try_cast(parts[3] AS DOUBLE) AS is_buy,
        try_cast(parts[4] AS DOUBLE) AS class
    FROM training_lines
),
judged AS (
    SELECT *,
        CASE WHEN coalesce(csv_line, '') = '' THEN 'blank' WHEN csv_line = 'price,quantity,is_buy,target' THEN 'header'
            WHEN len(parts) != 4 THEN 'bad_shape'
            WHEN (isfinite(price) AND isfinite(quantity) AND isfinite(is_buy)) IS NOT TRUE THEN 'bad_feature'
            WHEN class IN (0, 1) THEN 'ok' ELSE 'bad_target' END AS outcome
    FROM fields
),
examples AS (
    SELECT line_id, price, quantity, is_buy, try_cast(class AS INT) AS target FROM judged WHERE outcome = 'ok'
)"""

_LABELS_BY_SYMBOL_CTE = f"""
labelled AS (
    SELECT *, {IS_BUY} AS is_buy, row_number() OVER in_order AS seq_no, lead(price) OVER in_order AS next_price,
        (next_price > price)::INT AS target
    FROM trade_history WHERE {HAS_SYMBOL_AND_TIME} AND {FINITE_FEATURES}
    WINDOW in_order AS (PARTITION BY symbol ORDER BY {HISTORY_ORDER}) QUALIFY next_price IS NOT NULL
)"""

_LABELS_ACROSS_SYMBOLS_CTE = f"""
followed AS (
    SELECT *, {IS_BUY} AS is_buy, lead(price) OVER (ORDER BY {HISTORY_ORDER}) AS next_price,
        (next_price > price)::INT AS target
    FROM trade_history WHERE original_time IS NOT NULL AND {FINITE_FEATURES}
)"""

BUILD_TRAINING_SET = f"""WITH {_LABELS_ACROSS_SYMBOLS_CTE}
SELECT record_id, price, quantity, is_buy, target FROM followed WHERE next_price IS NOT NULL"""

LABEL_DIRECTION_BY_SYMBOL = f"""WITH {_LABELS_BY_SYMBOL_CTE}
SELECT record_id, symbol, seq_no, price, quantity, is_buy, next_price, target FROM labelled"""

IMPORT_TRAINING_CSV = f"""WITH {_TRAINING_LINES_CTE}
SELECT line_id, file_name, outcome, examples.* EXCLUDE (line_id) FROM judged LEFT JOIN examples USING (line_id)"""

FEATURE_DRIFT = f"""WITH {_TRAINING_LINES_CTE},
trained AS (
    SELECT unnest(['price', 'quantity', 'is_buy']) AS feature, unnest([price, quantity, is_buy]) AS x FROM examples
),
live AS (
    SELECT {TRADE_DATE} AS trade_date, unnest(['price', 'quantity', 'is_buy']) AS feature,
        unnest([price, quantity, {IS_BUY}]) AS x
    FROM trade_history WHERE original_time IS NOT NULL AND {FINITE_FEATURES}
),
deciles AS (
    SELECT feature, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM trained GROUP BY feature)
),
expected AS (
    SELECT feature, bin_no, greatest(avg((len([c FOR c IN cuts IF c < x]) = bin_no)::INT), 0.0001) AS e
    FROM trained JOIN deciles USING (feature), range(10) AS bins(bin_no) GROUP BY feature, bin_no
),
actual AS (
    SELECT trade_date, feature, bin_no, count(*) AS row_count,
        greatest(avg((len([c FOR c IN cuts IF c < x]) = bin_no)::INT), 0.0001) AS a
    FROM live JOIN deciles USING (feature), range(10) AS bins(bin_no) GROUP BY trade_date, feature, bin_no
)
SELECT trade_date, feature, row_count, sum((a - e) * ln(a / e)) AS psi
FROM actual JOIN expected USING (feature, bin_no) GROUP BY ALL"""

STORED_PREDICTION_ACCURACY = f"""WITH {_LABELS_BY_SYMBOL_CTE}
SELECT symbol, {TRADE_DATE} AS trade_date,
    count(*) FILTER (prediction = 1 AND target = 1) AS true_up,
    count(*) FILTER (prediction = 1 AND target = 0) AS false_up,
    count(*) FILTER (prediction = 0 AND target = 0) AS true_down,
    count(*) FILTER (prediction = 0 AND target = 1) AS false_down, avg((prediction = target)::INT) AS accuracy
FROM labelled WHERE prediction IN (0, 1) GROUP BY ALL"""

FORWARD_RETURN_BY_PREDICTION = f"""
WITH trades AS (
    SELECT *, row_number() OVER (ORDER BY {HISTORY_ORDER}) AS place FROM trade_history WHERE {HAS_VALID_PRICE}
),
judged AS (
    SELECT *, arg_max(price, place) OVER (
        PARTITION BY symbol ORDER BY original_time RANGE BETWEEN CURRENT ROW AND 60000 FOLLOWING) AS later_price
    FROM trades
)
SELECT symbol, prediction, count(*) AS trade_count, count(*) FILTER (later_price > price) AS up_count,
    count(*) FILTER (later_price < price) AS down_count, avg(later_price / price) AS mean_price_ratio
FROM judged WHERE prediction IN (0, 1) GROUP BY ALL"""

SCORE_WITH_FALLBACK = (
    f"SELECT record_id, {IS_BUY} AS is_buy, {EXAMPLE_SCORER} FROM trade_history"
)

SCORER_OUTCOMES = f"SELECT outcome, prediction, count(*) AS trade_count FROM ({SCORE_WITH_FALLBACK}) GROUP BY ALL"

VALIDATED_REQUESTS = f"""
WITH bodies AS MATERIALIZED (SELECT request_id, {json_object("body")} AS doc FROM score_requests),
given AS (
    SELECT request_id, try_cast(doc ->> 'price' AS DOUBLE) AS p, try_cast(doc ->> 'quantity' AS DOUBLE) AS q,
        try_cast(doc ->> 'is_buy' AS DOUBLE) AS b
    FROM bodies
)
SELECT request_id, coalesce(isfinite(p) AND isfinite(q) AND isfinite(b), false) AS is_valid,
    if(is_valid, p, NULL) AS price, if(is_valid, q, NULL) AS quantity, if(is_valid, b, NULL) AS is_buy
FROM given"""

SCORER_ANSWERS = f"SELECT request_id, {EXAMPLE_SCORER} FROM ({VALIDATED_REQUESTS})"

NEXT_PRICES = f"WITH {_LABELS_ACROSS_SYMBOLS_CTE} SELECT record_id, price, next_price FROM followed"

DIRECTION_LABELS = f"""WITH {_LABELS_ACROSS_SYMBOLS_CTE}
SELECT record_id, price, next_price, target FROM followed WHERE next_price IS NOT NULL"""

LABELLED_PER_SYMBOL = f"""WITH {_LABELS_BY_SYMBOL_CTE}
SELECT symbol, count(*) AS labelled_count, sum(target)::BIGINT AS up_count FROM labelled GROUP BY symbol"""

WRITTEN_TRAINING_CSV = (
    f"WITH {_LABELS_BY_SYMBOL_CTE} SELECT price, quantity, is_buy, target FROM labelled"
)

TRAINING_EXAMPLES = f"WITH {_TRAINING_LINES_CTE} SELECT * FROM examples"

FEATURE_VECTORS = f"""WITH {_TRAINING_LINES_CTE}
SELECT line_id, price AS slot_0, quantity AS slot_1, is_buy AS slot_2, target FROM examples"""
