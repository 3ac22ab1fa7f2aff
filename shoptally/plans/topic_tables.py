"""Archived topics as tables, parsed with either the streaming job's rules or the declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions import money
from shoptally.operators import parsing
from shoptally.schemas import ACTIVITY_TOPIC, EVENTS_TOPIC, POSITION_COLUMNS
from shoptally.sources import archive


def parse_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every event message as the streaming job does, applying defaults and flagging parse errors."""
    events_df = parsing.parse_events(
        archive.read_balanced_messages(spark, data_dir, EVENTS_TOPIC)
    )
    return events_df.select(*POSITION_COLUMNS, "user_id", "event_type", "ts_text")


def parse_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every activity message into user, type and purchase amount, as the streaming job does."""
    activity_df = parsing.parse_activity(
        archive.read_balanced_messages(spark, data_dir, ACTIVITY_TOPIC)
    )
    return activity_df.select(
        *POSITION_COLUMNS,
        "user_id",
        "activity_type",
        money.value("amount").alias("amount")
    )


def declared_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the parseable event messages as the `user_events` temp view and return them."""
    events_df = parsing.parse_declared_events(
        archive.read_balanced_messages(spark, data_dir, EVENTS_TOPIC)
    )
    events_df.select(
        *POSITION_COLUMNS, *parsing.EVENT_TEXT_FIELDS, "proc_time", "event_time"
    ).createOrReplaceTempView("user_events")
    return spark.table("user_events")


def declared_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the parseable activity messages as the `user_activity` temp view and return them flattened."""
    activity_df = parsing.parse_declared_activity(
        archive.read_balanced_messages(spark, data_dir, ACTIVITY_TOPIC)
    )
    base_columns = (*POSITION_COLUMNS, *parsing.ACTIVITY_TEXT_FIELDS)
    activity_df.select(*base_columns, "details", "proc_time").createOrReplaceTempView(
        "user_activity"
    )
    return spark.table("user_activity").select(*base_columns, "details.*", "proc_time")
