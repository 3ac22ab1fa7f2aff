"""Data quality reports that validate and profile producer messages and measure their impact on metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shoptally.functions import json_values, money, times
from shoptally.functions.messages import message_key
from shoptally.operators import history, parsing
from shoptally.operators.quantiles import exact_quantiles
from shoptally.schemas import (
    ACTIVITY_TOPIC,
    ACTIVITY_TYPES,
    EVENT_TYPES,
    EVENTS_TOPIC,
    INPUT_TOPICS,
    PRODUCT_ACTIVITY_TYPES,
)
from shoptally.sources import archive

# Inclusive ranges of the values that producers are expected to send.
PRICE_RANGE = (9.99, 999.99)
QUANTITY_RANGE = (1, 5)
RESULTS_RANGE = (0, 50)

Rules = dict[str, tuple[Column, Column]]


def event_rules() -> Rules:
    """Return the validation rules for typed event messages as name -> (precondition, constraint)."""
    is_view = col("event_type").eqNullSafe("page_view")
    return {
        **_common_rules("event_type", EVENT_TYPES),
        "page_only_on_views": (lit(True), isnotnull("metadata.page") == is_view),
    }


def activity_rules() -> Rules:
    """Return the validation rules for typed activity messages as name -> (precondition, constraint)."""
    activity_type = col("activity_type")
    details = col("details")
    has_product = activity_type.isin(*PRODUCT_ACTIVITY_TYPES)
    return {
        **_common_rules("activity_type", ACTIVITY_TYPES),
        "price_range": (has_product, details.price.between(*PRICE_RANGE)),
        "quantity_range": (has_product, details.quantity.between(*QUANTITY_RANGE)),
        "results_range": (
            activity_type == "search",
            details.results_count.between(*RESULTS_RANGE),
        ),
    }


def _common_rules(type_column: str, known_types: tuple[str, ...]) -> Rules:
    return {
        "key_is_user": (lit(True), col("msg_key").eqNullSafe(message_key())),
        "known_type": (lit(True), col(type_column).isin(*known_types)),
    }


def check_rules(messages: DataFrame, topic: str, rules: Rules) -> DataFrame:
    """Count checked messages and violations per rule in one pass. A null constraint result is a violation."""
    rule_counts = (
        struct(
            lit(name).alias("rule_name"),
            count_if(precondition).alias("checked"),
            count_if(precondition & ~constraint.eqNullSafe(True)).alias("violations"),
        )
        for name, (precondition, constraint) in rules.items()
    )
    summary = messages.filter("readable").agg(array(*rule_counts).alias("tallies"))
    return summary.select(lit(topic).alias("topic"), inline("tallies"))


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per topic, field and JSON type, up to two levels deep."""
    spark = messages.sparkSession
    payload = json_values.parse_value(col("msg_value"))
    top_level = spark.sql(
        """
        SELECT topic, arrived_at, key, value
        FROM {payloads}, LATERAL variant_explode(payload)
        WHERE key IS NOT NULL
        """,
        payloads=messages.select("topic", "arrived_at", payload.alias("payload")),
    )
    # Emit each object twice: once as a field, and once as a parent whose nested fields are exploded.
    null_parent = array(lit(None).cast("string"))
    parent_names = when(
        json_values.is_object(col("value")), array_append(null_parent, col("key"))
    )
    fields = spark.sql(
        """
        SELECT topic, arrived_at, parent_name,
               coalesce(inside.key, top.key) AS field_name, coalesce(inside.value, top.value) AS value
        FROM {top_level} AS top,
             LATERAL variant_explode_outer(IF(parent_name IS NOT NULL, top.value, NULL)) AS inside
        WHERE parent_name IS NULL OR inside.key IS NOT NULL
        """,
        top_level=top_level.withColumn(
            "parent_name", explode(parent_names.otherwise(null_parent))
        ),
    )
    return fields.groupBy(
        "topic",
        "parent_name",
        "field_name",
        json_values.json_kind(col("value")).alias("json_kind"),
    ).agg(
        count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Find duplicate event ids and classify each as a retry, a collision of unrelated events or a mix."""
    payloads = events.select(
        "event_id", "user_id", "event_type", "ts_text", "session_id", "metadata.*"
    )
    duplicate_type = (
        when(col("payloads") == 1, "retry")
        .when(col("payloads") == col("records"), "collision")
        .otherwise("mixed")
    )
    return (
        payloads.filter("event_id IS NOT NULL")
        .groupBy(*payloads.columns)
        .count()
        .groupBy("event_id")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("payloads"),
            count_distinct("user_id").alias("users"),
        )
        .filter("records >= 2")
        .withColumn("verdict", duplicate_type)
    )


def reconcile_dialects(activity: DataFrame) -> DataFrame:
    """Compute each user's spend in both dialects and count the purchases that explain the difference."""
    messages = activity.filter(parsing.may_be_of_type("purchase"))
    return (
        parsing.decode(
            messages, "user_id", "activity_type", details=parsing.PRODUCT_DETAILS_SCHEMA
        )
        .filter("activity_type = 'purchase'")
        .select(
            parsing.or_unknown("user_id").alias("user_id"),
            parsing.running_amount(*parsing.running_price_and_quantity()).alias(
                "running"
            ),
            parsing.declared_amount().alias("windowed"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("purchases"),
            money.total_value("running").alias("running_total"),
            money.total_value("windowed").alias("windowed_total"),
            count_if(isnotnull("running") & isnull("windowed")).alias("running_only"),
            count_if(isnull("running") & isnull("windowed")).alias("unusable"),
        )
    )


def profile_delays(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from event time to arrival, per table and arrival date."""
    delay = col("delay")
    delays = history.with_event_time(history.all_records(events, activity)).select(
        "source_name",
        times.utc_date("arrived_at").alias("arrival_date"),
        times.micros_between("event_time", "arrived_at").alias("delay"),
    )
    return exact_quantiles(
        delays,
        ["source_name", "arrival_date"],
        "delay",
        {"p50_us": 50, "p95_us": 95, "p99_us": 99},
        records=lit(True),
        untimed=delay.isNull(),
        ahead=delay < 0,
        over_10s=delay > 10 * times.MICROS_PER_SECOND,
    )


def message_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages in each topic violate each validation rule."""
    events = parsing.parse_typed_events(
        archive.read_balanced_messages(spark, data_dir, EVENTS_TOPIC)
    )
    activity = parsing.parse_typed_activity(
        archive.read_balanced_messages(spark, data_dir, ACTIVITY_TOPIC)
    )
    return check_rules(events, EVENTS_TOPIC, event_rules()).union(
        check_rules(activity, ACTIVITY_TOPIC, activity_rules())
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every payload field with its JSON types and first/last seen times, to detect schema drift."""
    return profile_json_fields(
        archive.read_balanced_messages(spark, data_dir, *INPUT_TOPICS)
    )


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event ids, which should be reviewed before deduplicating by id."""
    return find_duplicate_event_ids(archive.events(spark, data_dir))


def dialect_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each user's spend between the running and windowed jobs."""
    return reconcile_dialects(
        archive.read_balanced_messages(spark, data_dir, ACTIVITY_TOPIC)
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delay percentiles, for tuning the allowed lateness of windows."""
    return profile_delays(*archive.read_history_tables(spark, data_dir))
