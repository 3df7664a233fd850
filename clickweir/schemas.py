"""Domain constants and input table schemas."""

from datetime import timedelta

TOPIC = "clickstream"
TEST_ACCOUNT = 1

# The actions that producers are expected to send, in funnel order.
ACTIONS = ("view", "add_to_cart", "purchase")
VIEW, ADD_TO_CART, PURCHASE = ACTIONS

WINDOW = timedelta(minutes=10)
SLIDE = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=30)
PURCHASE_TIMEOUT = timedelta(minutes=30)

MESSAGE_ID = ("partition_no", "msg_offset")
EVENT_COLUMNS = ("user_id", "product_id", "action", "event_timestamp")
COUNT_KEY = ("user_id", "product_id", "action", "window_start")


def event_schema(id_type: str = "int") -> str:
    """Return the click event schema. IDs are 32-bit on the topic and 64-bit in the archive."""
    return f"user_id {id_type}, product_id {id_type}, action string, event_timestamp timestamp_ntz"


def count_schema(id_type: str = "int") -> str:
    """Return the result table schema: an event count per user, product, action and window."""
    return (
        f"user_id {id_type}, product_id {id_type}, product_name string, action string, "
        "window_start timestamp_ntz, window_end timestamp_ntz, count bigint"
    )


EVENT_WITH_OFFSET_SCHEMA = f"partition_no int, msg_offset bigint, {event_schema()}"

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_no int, msg_offset bigint, "
    "broker_ts timestamp_ntz, timestamp_type int"
)

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "event_log": f"record_id bigint, {event_schema('bigint')}, received_at timestamp_ntz",
    "products": "product_id bigint, product_name string",
    "window_counts": count_schema("bigint"),
    "count_updates": f"batch_id bigint, {count_schema('bigint')}",
    "checkpoint_files": "file_path string, file_text string, modified_at timestamp_ntz",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"
    ),
}
