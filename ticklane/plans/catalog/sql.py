"""DuckDB reference SQL for the catalog queries."""

from ticklane.plans.shared_sql import HAS_SYMBOL_AND_TIME, UNIVERSES

SELECT_SYMBOL_UNIVERSE = f"""WITH {UNIVERSES}
SELECT response_id, volume_rank, symbol, volume_24h, ((volume_rank - 1) // 10)::INT AS batch_id,
    'publicTrade.' || symbol AS topic
FROM ranked WHERE volume_rank <= 100"""

UNIVERSE_CHANGES = f"""WITH {UNIVERSES}
SELECT response_id, symbol, 'entered' AS movement, volume_rank
FROM members AS newer
WHERE NOT EXISTS (FROM members WHERE reply_no = newer.reply_no - 1 AND symbol = newer.symbol)
UNION ALL
SELECT reply.response_id, symbol, 'left', volume_rank
FROM members AS older JOIN good_replies AS reply ON reply.reply_no = older.reply_no + 1
WHERE NOT EXISTS (FROM members WHERE reply_no = older.reply_no + 1 AND symbol = older.symbol)"""

TRADES_IN_UNIVERSE = f"""WITH {UNIVERSES},
in_force AS (
    SELECT record_id, symbol,
        (SELECT arg_max(response_id, reply_no) FROM good_replies
         WHERE epoch_us(fetched_at) <= original_time::HUGEINT * 1000) AS response_id
    FROM trade_history WHERE {HAS_SYMBOL_AND_TIME}
)
SELECT record_id, symbol, response_id, volume_rank, volume_rank IS NOT NULL AS in_universe
FROM in_force LEFT JOIN members USING (response_id, symbol)"""

UPSERT_INSTRUMENT_TABLE = f"""WITH {UNIVERSES}
SELECT symbol, quote_coin, trading_status, volume_24h, min(fetched_at) OVER (PARTITION BY symbol) AS first_seen,
    fetched_at AS last_seen, reply_no = (SELECT max(reply_no) FROM good_replies) AS is_listed
FROM instruments WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY reply_no DESC, pos) = 1"""

DECODED_REPLIES = f"""WITH {UNIVERSES}
SELECT response_id, fetched_at, is_readable, ret_code, ret_msg, len(entries)::INT AS entry_count FROM replies"""

SUCCESSFUL_REPLIES = f"""WITH {UNIVERSES}
SELECT response_id, fetched_at, len(entries)::INT AS entry_count FROM good_replies"""

LISTED_INSTRUMENTS = f"""WITH {UNIVERSES}
SELECT response_id, pos, symbol, quote_coin, trading_status, volume_24h FROM instruments"""

TRADABLE_INSTRUMENTS = (
    f"WITH {UNIVERSES} SELECT response_id, pos, symbol, volume_24h FROM ranked"
)

INSTRUMENTS_BY_VOLUME = f"WITH {UNIVERSES} SELECT response_id, pos, symbol, volume_24h, volume_rank FROM ranked"

TOP_SYMBOLS = f"SELECT response_id, volume_rank, symbol FROM ({SELECT_SYMBOL_UNIVERSE})"

SUBSCRIPTION_BATCHES = f"""
SELECT response_id, batch_id, 'subscribe' AS op, string_agg(topic, ',' ORDER BY volume_rank) AS args
FROM ({SELECT_SYMBOL_UNIVERSE}) GROUP BY response_id, batch_id"""

SUBSCRIBED_TOPICS = f"SELECT DISTINCT symbol, topic FROM ({SELECT_SYMBOL_UNIVERSE})"
