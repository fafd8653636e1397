"""Explicit schemas for the stored tables. No job infers a schema from data."""

CATALOG_RESPONSES = "response_id bigint, fetched_at timestamp, body string"

FEED_CONNECTIONS = "connection_id bigint, opened_at timestamp, closed_at timestamp, symbols array<string>"

FEED_FRAMES = (
    "frame_id bigint, connection_id bigint, received_at timestamp, body string"
)

TRADE_LOG = "message_id bigint, log_shard int, log_offset bigint, logged_at timestamp, payload binary"

TRADE_HISTORY = (
    "record_id bigint, index_name string, trade_id string, original_time bigint, price double, "
    "quantity double, symbol string, side string, is_block_trade boolean, "
    "reduce_position_indicator boolean, prediction int"
)

TRAINING_LINES = "line_id bigint, file_name string, csv_line string"

TRAINING_CSV = "price double, quantity double, is_buy double, target int"

SCORE_REQUESTS = "request_id bigint, received_at timestamp, body string"

# The direction model's input features, in the order used by the feature vector and the training CSV.
FEATURES = ("price", "quantity", "is_buy")
TRAINING_COLUMNS = (*FEATURES, "target")

# Sort keys for trades. The last column is a unique tiebreaker, so results never depend on physical row order.
HISTORY_ORDER = ("original_time", "trade_id", "record_id")
LOG_ORDER = ("original_time", "trade_id", "message_id")
ARRIVAL_ORDER = ("logged_at", "message_id")
