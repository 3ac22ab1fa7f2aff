"""Running totals computed in batch, per archived record and as a gap-filled time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_seconds,
)

from shoptally.functions import money, times
from shoptally.operators import history, ordered, parsing
from shoptally.schemas import EVENT_TYPES, EVENTS_TOPIC, RECORD_ORDER, WINDOW_SECONDS
from shoptally.sources import archive
from shoptally.storage import materialize


def running_counts(events: DataFrame) -> DataFrame:
    """Return each record with the running count of its event type, in arrival order."""
    keyed_events = events.withColumn("event_type", parsing.or_unknown("event_type"))
    counts = ordered.with_running_aggregates(
        keyed_events, ["event_type"], RECORD_ORDER, running_count=ordered.count()
    )
    return counts.select("record_id", "event_type", "running_count")


def running_spend(activity: DataFrame) -> DataFrame:
    """Return each purchase with its user's cumulative spend, in arrival order."""
    purchases = history.purchases(activity, defaults=True).withColumn(
        "user_id", parsing.or_unknown("user_id")
    )
    totals = ordered.with_running_aggregates(
        purchases, ["user_id"], RECORD_ORDER, running_spend=ordered.spend("amount")
    )
    amount_columns = (
        money.value(name).alias(name) for name in ("amount", "running_spend")
    )
    return totals.select("record_id", "user_id", *amount_columns)


def dense_window_counts(messages: DataFrame) -> DataFrame:
    """Return each known event type's count and running count for every window from first message to last."""
    window_index = times.window_index("arrived_at", WINDOW_SECONDS).alias("window")
    sparse_counts = materialize(
        parsing.decode(messages, "event_type")
        .groupBy(window_index)
        .agg(
            *(
                count_if(col("event_type") == event_type).alias(event_type)
                for event_type in EVENT_TYPES
            )
        )
    )
    start_index, end_index = sparse_counts.agg(
        F.min("window"), F.max("window") + 1
    ).first()
    windows = messages.sparkSession.range(start_index or 0, end_index or 0).toDF(
        "window"
    )
    dense_counts = ordered.with_running_aggregates(
        windows.join(sparse_counts, "window", "left").fillna(0),
        [],
        ["window"],
        **{
            f"{event_type}_so_far": ordered.total(event_type)
            for event_type in EVENT_TYPES
        },
    )
    count_structs = (
        struct(
            lit(event_type).alias("event_type"),
            col(event_type).alias("events"),
            col(f"{event_type}_so_far").alias("running_count"),
        )
        for event_type in EVENT_TYPES
    )
    window_end = timestamp_seconds((col("window") + 1) * WINDOW_SECONDS)
    return dense_counts.select(
        window_end.alias("window_end"), inline(array(*count_structs))
    )


def running_event_type_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count per event type after every archived event."""
    return running_counts(archive.events(spark, data_dir))


def running_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running spend per user after every archived purchase."""
    return running_spend(archive.activity(spark, data_dir))


def dense_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled 10-second counts for the event topic, so charts show outages as zeros."""
    return dense_window_counts(
        archive.read_balanced_messages(spark, data_dir, EVENTS_TOPIC)
    )
