"""Metric impact of delivery issues: duplicates, late arrivals and keys that span multiple partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shoptally.functions import money, times
from shoptally.functions.evaluation import with_pushdown_barrier
from shoptally.operators import history, metrics, parsing
from shoptally.schemas import INPUT_TOPICS, METRIC_KEY, RECORD_ORDER, WINDOW_SECONDS
from shoptally.sources import archive

LATENESS_CHOICES_SECONDS = (
    0,
    1,
    5,
    10,
    30,
    times.MINUTE,
    10 * times.MINUTE,
    times.HOUR,
)


def compute_duplicate_overcount(events: DataFrame, activity: DataFrame) -> DataFrame:
    """For each key with duplicate payloads, return its all-time value and the excess due to duplicates."""

    def count_deliveries(records: DataFrame, struct_column: str) -> DataFrame:
        payloads = records.select("*", f"{struct_column}.*").drop(
            struct_column, *RECORD_ORDER
        )
        return payloads.groupBy(*payloads.columns).agg(count("*").alias("deliveries"))

    purchases = history.purchases(activity, defaults=True).drop("product")
    contributions = metrics.build_contributions(
        count_deliveries(events, "metadata"),
        count_deliveries(purchases, "details"),
        "deliveries",
    )
    deliveries = col("deliveries")
    return (
        contributions.withColumn("metric_key", parsing.or_unknown("metric_key"))
        .groupBy(*METRIC_KEY)
        .agg(
            F.sum(deliveries).alias("records"),
            F.sum(deliveries - 1).alias("repeats"),
            money.total_value(money.multiply(_contribution_value(), deliveries)).alias(
                "metric_value"
            ),
            money.total_value(
                money.multiply(_contribution_value(), deliveries - 1)
            ).alias("excess_value"),
        )
        .filter("repeats > 0")
    )


def compute_lateness_losses(
    events: DataFrame,
    activity: DataFrame,
    lateness_thresholds: Sequence[int] = LATENESS_CHOICES_SECONDS,
) -> DataFrame:
    """Compute how much of each metric event-time windows would drop at each allowed lateness, in seconds.

    The inputs are raw messages. Those without a valid event time have no window and are excluded.
    """
    contributions = metrics.build_contributions(
        parsing.parse_declared_events(events),
        parsing.parse_declared_purchases(activity),
        "event_time",
        "arrived_at",
    )
    lateness_micros = times.micros_between(
        times.window_end("event_time", WINDOW_SECONDS), "arrived_at"
    )

    def aggregate_loss(allowed_seconds: int) -> Column:
        is_dropped = col("overdue") >= allowed_seconds * times.MICROS_PER_SECOND
        return struct(
            lit(allowed_seconds).alias("allowed_seconds"),
            count_if(is_dropped).alias("missed_records"),
            (count_if(is_dropped) / count("*")).alias("missed_share"),
            money.total_value(
                when(is_dropped, _contribution_value()).otherwise(money.from_units(0))
            ).alias("missed_value"),
        )

    return (
        contributions.withColumn("overdue", with_pushdown_barrier(lateness_micros))
        .filter("overdue IS NOT NULL")
        .groupBy("metric")
        .agg(array(*map(aggregate_loss, lateness_thresholds)).alias("losses"))
        .select("metric", inline("losses"))
    )


def compute_key_partition_spread(messages: DataFrame) -> DataFrame:
    """Per topic and key, count its `partitions` and the messages outside its most frequent partition.

    Message ordering for a key is only guaranteed within a single partition.
    """
    return (
        messages.filter("msg_key IS NOT NULL")
        .groupBy("topic", "msg_key", "partition_id")
        .count()
        .groupBy("topic", "msg_key")
        .agg(
            count("*").alias("partitions"),
            F.sum("count").alias("messages"),
            (F.sum("count") - F.max("count")).alias("stray_messages"),
        )
    )


def _contribution_value() -> Column:
    """Return the value a contribution adds to its metric. Events have no amount and count as 1."""
    return coalesce("amount", money.from_units(1))


def retry_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate deliveries inflate each event type's count and each user's spend."""
    return compute_duplicate_overcount(*archive.read_history_tables(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and spend that event-time windows would drop at each allowed lateness."""
    return compute_lateness_losses(
        *(
            archive.read_balanced_messages(spark, data_dir, topic)
            for topic in INPUT_TOPICS
        )
    )


def key_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, count keys spanning multiple partitions and messages outside their key's main partition."""
    key_spread = compute_key_partition_spread(
        archive.messages(spark, data_dir, *INPUT_TOPICS)
    )
    return key_spread.groupBy("topic").agg(
        count("*").alias("distinct_keys"),
        count_if(col("partitions") > 1).alias("scattered_keys"),
        F.sum("messages").alias("keyed_messages"),
        F.sum("stray_messages").alias("stray_messages"),
    )
