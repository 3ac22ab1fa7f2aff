"""Common filters and projections over the typed history tables, shared by reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shoptally.functions import money, times
from shoptally.functions.evaluation import with_pushdown_barrier


def with_event_time(records: DataFrame) -> DataFrame:
    """Add `event_time`, which is null where the producer's timestamp string is invalid."""
    return records.withColumn(
        "event_time", with_pushdown_barrier(times.event_time(col("ts_text")))
    )


def filter_timeline_records(records: DataFrame) -> DataFrame:
    """Add `event_time` and keep the records that have both a user ID and a valid event time."""
    return with_event_time(records).filter(
        "user_id IS NOT NULL AND event_time IS NOT NULL"
    )


def arrived_between(start: datetime | None, end: datetime | None) -> Column:
    """Return a predicate for `start <= arrived_at < end`. None leaves that side unbounded."""
    arrived_at = col("arrived_at")
    return (arrived_at >= start if start else lit(True)) & (
        arrived_at < end if end else lit(True)
    )


def event_date_or_arrival_date() -> Column:
    """Return the UTC date of a record's event time, falling back to its arrival time."""
    return times.utc_date(coalesce(times.event_time(col("ts_text")), "arrived_at"))


def page_views(events: DataFrame) -> DataFrame:
    """Return the page views with a non-null page, added as a top-level `page` column."""
    views = events.filter("event_type = 'page_view' AND metadata.page IS NOT NULL")
    return views.withColumn("page", col("metadata.page"))


def purchases(activity: DataFrame, defaults: bool = False) -> DataFrame:
    """Return purchases with `product` and `amount` added. With `defaults`, `amount` is never null."""
    amount_fn = money.amount_with_defaults if defaults else money.amount
    return activity.filter("activity_type = 'purchase'").withColumns(
        {
            "product": col("details.product"),
            "amount": amount_fn(col("details.price"), col("details.quantity")),
        }
    )


def all_records(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Union both tables, tagging rows with `source_name` and filling missing columns with null."""
    return events.withColumn("source_name", lit("events")).unionByName(
        activity.withColumn("source_name", lit("activity")), allowMissingColumns=True
    )
