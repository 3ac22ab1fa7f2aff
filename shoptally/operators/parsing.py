"""Parse raw messages into rows, for both batch and streaming jobs.

There are two parsing dialects, which intentionally behave differently:

* The *running* dialect (`parse_events`, `parse_activity`) never drops a message. Missing fields
  get defaults and a malformed message becomes a `parse_error` row.
* The *declared* dialect (`parse_declared_*`) reads a topic as a SQL table. Malformed messages are
  dropped, and a field that is missing or of the wrong type is null.

All functions keep their input columns; Spark prunes those that a job does not use.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from shoptally.functions import json_values, money, times
from shoptally.functions.evaluation import with_pushdown_barrier
from shoptally.functions.json_values import as_integer, as_number
from shoptally.schemas import ACTIVITY_TOPIC, PARSE_ERROR, UNKNOWN

# Maximum accepted clock skew between a producer's timestamp and the arrival time.
CLOCK_TOLERANCE_SECONDS = 10 * times.MINUTE

EVENT_TEXT_FIELDS = ("event_id", "event_type", "user_id", "timestamp", "session_id")
ACTIVITY_TEXT_FIELDS = ("activity_id", "activity_type", "user_id", "timestamp")

# Initial read schemas for nested objects: numbers stay VARIANT until their type has been validated.
_METADATA_SCHEMA = "ip STRING, user_agent STRING, page STRING"
PRODUCT_DETAILS_SCHEMA = "product STRING, price VARIANT, quantity VARIANT"
_ALL_DETAILS_SCHEMA = f"element STRING, page STRING, query STRING, results_count VARIANT, {PRODUCT_DETAILS_SCHEMA}"


def decode(messages: DataFrame, *text_fields: str, **objects: str) -> DataFrame:
    """Add top-level fields of `msg_value` as columns, plus `readable` (true if it is a single JSON object).

    `text_fields` become strings. Each entry in `objects` becomes a struct with the given schema, or null
    if the value is not an object; `has_<name>` indicates whether the field is present.
    """
    nested_text_fields = re.findall(r"(\w+) STRING", ", ".join(objects.values()))
    json_text = json_values.quote_numbers(
        col("msg_value"), [*text_fields, *nested_text_fields]
    )
    field_types = dict.fromkeys(text_fields, "STRING") | dict.fromkeys(
        objects, "VARIANT"
    )
    payload = col("payload")
    columns = {
        "readable": payload.isNotNull(),
        **{name: payload[name] for name in text_fields},
    }
    for name, schema in objects.items():
        columns[name] = json_values.extract_fields(payload[name], schema)
        columns[f"has_{name}"] = payload[name].isNotNull()
    parsed = messages.withColumn(
        "payload", json_values.parse_object(json_text, field_types)
    )
    return parsed.withColumns(columns).drop("payload")


def or_unknown(key: Column | str) -> Column:
    return coalesce(key, lit(UNKNOWN))


def may_be_of_type(*types: str) -> Column:
    """Return a prefilter that is false only if no JSON string in `msg_value` can equal one of `types`.

    A substring search is far cheaper than parsing. Unicode escapes are the only other way to encode
    letters, so messages containing one always pass.
    """
    payload = col("msg_value")
    may_match = payload.contains("\\u")
    for name in types:
        may_match = payload.contains(name) | may_match
    return may_match


def may_contribute_to_metrics() -> Column:
    """Return a prefilter that is false only for activity messages that cannot be purchases."""
    return (col("topic") != ACTIVITY_TOPIC) | may_be_of_type("purchase")


def nullify_payloads_except(messages: DataFrame, *types: str) -> DataFrame:
    """Null out payloads that cannot match `types`, keeping every row so it still advances the job's clock."""
    return messages.withColumn(
        "msg_value", when(may_be_of_type(*types), col("msg_value"))
    )


def with_event_type(messages: DataFrame, *other_fields: str) -> DataFrame:
    """Running dialect: add the `event_type` under which a message is counted."""
    event_type = when(col("readable"), or_unknown("event_type")).otherwise(PARSE_ERROR)
    return decode(messages, "event_type", *other_fields).withColumn(
        "event_type", event_type
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """Running dialect: add non-null `user_id`, `event_type` and `ts_text` columns."""
    return with_event_type(messages, "user_id", "timestamp").withColumns(
        {
            "user_id": or_unknown("user_id"),
            "ts_text": coalesce("timestamp", times.format_iso_timestamp("arrived_at")),
        }
    )


def parse_activity(messages: DataFrame) -> DataFrame:
    """Running dialect: add non-null `user_id`, `activity_type` and `amount` columns.

    Only purchases have a non-zero amount. A purchase whose amount cannot be computed becomes a
    `parse_error`.
    """
    is_purchase = col("activity_type") == "purchase"
    price, quantity = (
        when(is_purchase, column) for column in running_price_and_quantity()
    )
    amount = when(
        is_purchase, running_amount(col("_price"), col("_quantity"))
    ).otherwise(money.from_units(0))
    is_valid = col("readable") & col("amount").isNotNull()
    return (
        decode(messages, "user_id", "activity_type", details=PRODUCT_DETAILS_SCHEMA)
        # Compute these once: the amount reuses them, and Spark does not share subexpressions across CASE branches.
        .withColumns({"_price": price, "_quantity": quantity})
        .withColumn("amount", with_pushdown_barrier(amount))
        .withColumns(
            {
                "user_id": or_unknown(when(is_valid, col("user_id"))),
                "activity_type": when(is_valid, or_unknown("activity_type")).otherwise(
                    PARSE_ERROR
                ),
                "amount": coalesce("amount", money.from_units(0)),
            }
        )
        .drop("details", "_price", "_quantity")
    )


def parse_purchases(messages: DataFrame) -> DataFrame:
    """Running dialect: parse activity messages and keep only purchases."""
    return parse_activity(messages.filter(may_be_of_type("purchase"))).filter(
        "activity_type = 'purchase'"
    )


def running_price_and_quantity() -> tuple[Column, Column]:
    """Return price and quantity from decoded `details`. Missing values get defaults; non-numeric ones are null."""
    details = col("details")
    price = when(details.price.isNull(), 0).otherwise(as_number(details.price))
    quantity = when(details.quantity.isNull(), 1).otherwise(as_number(details.quantity))
    return price, quantity


def running_amount(price: Column, quantity: Column) -> Column:
    """Multiply the columns from `running_price_and_quantity`.

    The result is null if either is null, or if `details` is present but not an object.
    """
    has_valid_types = (
        (isnotnull("details") | ~col("has_details"))
        & price.isNotNull()
        & quantity.isNotNull()
    )
    return when(has_valid_types, money.amount_with_defaults(price, quantity))


def declared_amount() -> Column:
    """Compute the amount from decoded `details`; null unless price is numeric and quantity is an integer."""
    return money.amount(
        as_number(col("details.price")), as_integer(col("details.quantity"))
    )


def parse_typed_events(messages: DataFrame) -> DataFrame:
    """Add all event fields, `event_time` and `readable`, keeping every message."""
    return with_event_time(
        decode(messages, *EVENT_TEXT_FIELDS, metadata=_METADATA_SCHEMA)
    )


def parse_typed_activity(messages: DataFrame) -> DataFrame:
    """Add all activity fields, `event_time` and `readable`, keeping every message."""
    activity = with_event_time(
        decode(messages, *ACTIVITY_TEXT_FIELDS, details=_ALL_DETAILS_SCHEMA)
    )
    results_count = as_integer(col("details.results_count"))
    return activity.withColumn(
        "details", _typed_details().withField("results_count", results_count)
    )


def parse_declared_events(messages: DataFrame) -> DataFrame:
    """Declared dialect: add the top-level event fields, `proc_time` and `event_time`."""
    events = with_event_time(decode(messages, *EVENT_TEXT_FIELDS).filter("readable"))
    return events.withColumn("proc_time", col("arrived_at"))


def parse_declared_activity(messages: DataFrame) -> DataFrame:
    """Declared dialect: add the activity fields, `amount`, `proc_time` and `event_time`."""
    activity = with_event_time(
        decode(messages, *ACTIVITY_TEXT_FIELDS, details=PRODUCT_DETAILS_SCHEMA).filter(
            "readable"
        )
    )
    return activity.withColumns(
        {
            "details": _typed_details(),
            "amount": declared_amount(),
            "proc_time": col("arrived_at"),
        }
    )


def parse_declared_purchases(messages: DataFrame) -> DataFrame:
    """Declared dialect: parse activity messages and keep only purchases with a non-null `amount`."""
    return (
        parse_declared_activity(messages.filter(may_be_of_type("purchase")))
        .filter("activity_type = 'purchase'")
        .withColumn("amount", with_pushdown_barrier(col("amount")))
        .filter("amount IS NOT NULL")
    )


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add `event_time`, null unless the message's `timestamp` is valid."""
    return decoded.withColumn("event_time", times.event_time(col("timestamp")))


def has_user_and_plausible_time() -> Column:
    """Return a predicate for rows with a user ID and an event time within the clock skew tolerance.

    This bounds how far out of order events can be, so a stream can finalize results and evict state.
    """
    clock_skew = F.abs(times.micros_between("arrived_at", "event_time"))
    return isnotnull("user_id") & (
        clock_skew <= CLOCK_TOLERANCE_SECONDS * times.MICROS_PER_SECOND
    )


def filter_user_and_plausible_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", with_pushdown_barrier(col("event_time"))).filter(
        has_user_and_plausible_time()
    )


def _typed_details() -> Column:
    details = col("details")
    with_typed_price = details.withField("price", as_number(details.price))
    return with_typed_price.withField("quantity", as_integer(details.quantity))
