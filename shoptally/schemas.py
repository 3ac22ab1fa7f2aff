"""Constants and schemas shared by producers, jobs and downstream consumers."""

# Topics.
EVENTS_TOPIC = "user-events"
ACTIVITY_TOPIC = "user-activity"
RESULTS_TOPIC = "aggregated-results"
INPUT_TOPICS = (EVENTS_TOPIC, ACTIVITY_TOPIC)

# Metric names and their reporting window duration.
EVENT_TYPE_COUNT = "event_type_count"
USER_TOTAL_SPEND = "user_total_spend"
WINDOW_SECONDS = 10

# Sentinel values for a missing key and a malformed message.
UNKNOWN = "unknown"
PARSE_ERROR = "parse_error"

# Event and activity types emitted by producers.
EVENT_TYPES = ("login", "logout", "page_view")
PRODUCT_ACTIVITY_TYPES = ("purchase", "add_to_cart", "remove_from_cart")
ACTIVITY_TYPES = ("click", "search", *PRODUCT_ACTIVITY_TYPES)

# Columns that identify a message within its topic, and sort keys for messages and archived records.
POSITION_COLUMNS = ("partition_id", "msg_offset")
MESSAGE_ORDER = ("arrived_at", *POSITION_COLUMNS)
RECORD_ORDER = ("arrived_at", "record_id")
EVENT_TIME_ORDER = ("event_time", "record_id")
METRIC_KEY = ("metric", "metric_key")

POSITION_SCHEMA = "partition_id BIGINT, msg_offset BIGINT"
MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, msg_key STRING, msg_value STRING, arrived_at TIMESTAMP"
)
WINDOW_RESULT_SCHEMA = (
    "metric STRING, metric_key STRING, metric_value DOUBLE, updated_at TIMESTAMP"
)

EVENT_FIELDS = """
    event_id STRING, event_type STRING, user_id STRING, ts_text STRING, session_id STRING,
    metadata STRUCT<ip: STRING, user_agent: STRING, page: STRING>
"""
ACTIVITY_FIELDS = """
    activity_id STRING, activity_type STRING, user_id STRING, ts_text STRING,
    details STRUCT<element: STRING, page: STRING, query: STRING, results_count: INT,
                   product: STRING, price: DOUBLE, quantity: INT>
"""

# Archive table schemas, keyed by table name.
ARCHIVE_TABLES = {
    "events_topic": MESSAGE_SCHEMA,
    "activity_topic": MESSAGE_SCHEMA,
    "events_history": f"record_id BIGINT, {EVENT_FIELDS}, arrived_at TIMESTAMP",
    "activity_history": f"record_id BIGINT, {ACTIVITY_FIELDS}, arrived_at TIMESTAMP",
    "offset_commits": """
        group_id STRING, topic STRING, partition_id BIGINT, next_offset BIGINT,
        committed_at TIMESTAMP
    """,
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE,
        props STRING
    """,
}
