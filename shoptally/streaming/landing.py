"""Ingest the raw topics into typed landing tables and quarantine invalid messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from shoptally.functions import times
from shoptally.operators import parsing
from shoptally.schemas import (
    ACTIVITY_FIELDS,
    ACTIVITY_TOPIC,
    EVENT_FIELDS,
    EVENTS_TOPIC,
    INPUT_TOPICS,
    POSITION_SCHEMA,
)
from shoptally.sinks.tables import AppendTable
from shoptally.sources.replay import replay_topics
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder, cached, create_work_folder
from shoptally.streaming.batches import foreach_batch

_MESSAGE_METADATA_SCHEMA = (
    f"topic STRING, {POSITION_SCHEMA}, arrived_at TIMESTAMP, arrival_hour TIMESTAMP"
)


class LandingZone:
    """The two typed tables and the quarantine table under `folder`, all partitioned by arrival hour."""

    def __init__(self, folder: Folder):
        def make_table(name: str, fields: str) -> AppendTable:
            return AppendTable(
                folder / name,
                f"{_MESSAGE_METADATA_SCHEMA}, {fields}",
                divided_by="arrival_hour",
            )

        self.events = make_table("events", f"{EVENT_FIELDS}, event_time TIMESTAMP")
        self.activity = make_table(
            "activity", f"{ACTIVITY_FIELDS}, event_time TIMESTAMP"
        )
        self.quarantine = make_table(
            "quarantine", "msg_key STRING, msg_value STRING, reason STRING"
        )

    def run(self, source: StreamSource, state: Folder) -> None:
        """Write every message from both topics exactly once, even across restarts."""
        is_amount_missing = (
            col("details.price").isNull() | col("details.quantity").isNull()
        )
        is_invalid_purchase = (col("activity_type") == "purchase") & is_amount_missing
        events_df = parsing.parse_typed_events(source.read(EVENTS_TOPIC)).withColumn(
            "reason", _quarantine_reason("event_type")
        )
        activity_df = parsing.parse_typed_activity(
            source.read(ACTIVITY_TOPIC)
        ).withColumn(
            "reason",
            _quarantine_reason("activity_type").when(is_invalid_purchase, "bad_amount"),
        )
        source.run(
            self._writer(events_df, self.events, EVENTS_TOPIC, state),
            self._writer(activity_df, self.activity, ACTIVITY_TOPIC, state),
        )

    def outcomes(self) -> DataFrame:
        """Count the stored messages by topic, arrival hour and outcome."""
        group_cols = ("topic", "arrival_hour")
        landed_df = (
            self.events.read()
            .select(*group_cols)
            .union(self.activity.read().select(*group_cols))
        )
        return (
            landed_df.withColumn("outcome", lit("landed"))
            .union(self.quarantine.read().select(*group_cols, "reason"))
            .groupBy(*group_cols, "outcome")
            .agg(count("*").alias("messages"))
        )

    def _writer(
        self, messages_df: DataFrame, table: AppendTable, topic: str, state: Folder
    ) -> DataStreamWriter:
        is_rejected = col("reason").isNotNull()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                table.append(batch_df.filter(~is_rejected), batch_id)
                self.quarantine.append(
                    batch_df.filter(is_rejected), f"{topic}-{batch_id}"
                )

        output_df = messages_df.withColumnRenamed("timestamp", "ts_text").withColumns(
            {
                "arrival_hour": times.window_start("arrived_at", times.HOUR),
                "msg_value": when(is_rejected, col("msg_value")),
            }
        )
        return foreach_batch(output_df, state / topic, write_batch)


def _quarantine_reason(type_col: str) -> Column:
    """Return the first validation failure for a message from either topic, or null if there is none."""

    def is_null_or_empty(col_name: str) -> Column:
        return coalesce(col_name, lit("")) == ""

    return (
        when(~col("readable"), "malformed")
        .when(is_null_or_empty("user_id"), "no_user")
        .when(is_null_or_empty(type_col), "no_type")
        .when(col("event_time").isNull(), "bad_time")
    )


def run_landing(source: StreamSource, folder: Folder) -> LandingZone:
    """Ingest the source's topics into a landing zone under `folder`."""
    zone = LandingZone(folder / "zone")
    zone.run(source, folder)
    return zone


def land_topics_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics and return hourly counts of landed messages and of quarantined messages by reason."""
    with replay_topics(spark, data_dir, *INPUT_TOPICS, by=None) as source:
        return run_landing(source, create_work_folder(spark, "landing")).outcomes()
