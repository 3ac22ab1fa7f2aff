"""Event-time processing for messages with late, future or missing producer timestamps."""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when, window

from shoptally.functions import times
from shoptally.operators import ordered, parsing
from shoptally.schemas import (
    ACTIVITY_TOPIC,
    EVENTS_TOPIC,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    WINDOW_SECONDS,
)
from shoptally.sinks.tables import AppendTable
from shoptally.sources.replay import replay_topics
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder, cached, create_work_folder
from shoptally.streaming.batches import (
    StatefulBatch,
    foreach_batch,
    foreach_batch_with_state,
)

logger = logging.getLogger(__name__)

ALLOWED_LATENESS_SECONDS = 30
ALLOWED_LEAD_SECONDS = 60

ROUTED_SCHEMA = f"{MESSAGE_SCHEMA}, user_id STRING, event_time TIMESTAMP, progress TIMESTAMP, route STRING"


def run_event_time_counts(
    source: StreamSource, folder: Folder
) -> tuple[AppendTable, Counter]:
    """Count events per type in event-time windows. Also return the late, early and untimed counts.

    Lateness is measured against each message's arrival time, so the result does not depend on batch
    boundaries, and a single future timestamp cannot advance the watermark past valid events. Rejected
    messages are counted in their arrival-time window, and those counts are written to the `left-out` table.
    """
    window_close_time = times.add_seconds(
        times.window_end("event_time", WINDOW_SECONDS), ALLOWED_LATENESS_SECONDS
    )
    rejection_reason = (
        when(isnull("event_time"), "untimed")
        .when(col("arrived_at") >= window_close_time, "late")
        .when(_exceeds_allowed_lead(), "early")
    )
    classified_events = (
        _with_event_time(source.read(EVENTS_TOPIC), "event_type")
        .withColumn("fault", rejection_reason)
        .withColumn("event_time", expr("IF(fault IS NULL, event_time, arrived_at)"))
    )
    counts = (
        source.watermarked(
            classified_events,
            "event_time",
            ALLOWED_LATENESS_SECONDS + ALLOWED_LEAD_SECONDS,
        )
        .groupBy(
            window("event_time", f"{WINDOW_SECONDS} seconds"),
            parsing.or_unknown("event_type").alias("event_type"),
            "fault",
        )
        .agg(count("*").alias("events"))
        .select(col("window.end").alias("window_end"), "event_type", "events", "fault")
    )
    output = AppendTable(folder / "output", counts.drop("fault").schema)
    rejected_table = AppendTable(folder / "left-out", counts.schema)

    def write_batch(closed_windows: DataFrame, batch_id: int) -> None:
        with cached(closed_windows):
            output.append(closed_windows.filter("fault IS NULL"), batch_id)
            rejected_table.append(closed_windows.filter("fault IS NOT NULL"), batch_id)

    source.run(
        foreach_batch(
            counts,
            folder,
            write_batch,
            arrivals=source.unordered_arrivals(EVENTS_TOPIC),
        )
    )
    rejected_counts = Counter(
        dict(rejected_table.read().groupBy("fault").sum("events").collect())
    )
    logger.info(
        "messages left out of the event-time windows: %s", dict(rejected_counts)
    )
    return output, rejected_counts


def run_routing(
    source: StreamSource, folder: Folder, topic: str = ACTIVITY_TOPIC
) -> AppendTable:
    """Write each message to the `route=timely`, `route=late` or `route=untimed` output partition.

    `progress` is the maximum plausible event time at a lower offset in the same topic partition. A message
    is late if it trails `progress` by more than the allowed lateness. State holds one row per topic partition.
    """
    messages = _with_event_time(source.read(topic), "user_id").withColumn(
        "event_time", when(~_exceeds_allowed_lead(), col("event_time"))
    )
    route = (
        when(isnull("event_time"), "untimed")
        .when(
            times.add_seconds("event_time", ALLOWED_LATENESS_SECONDS) < col("progress"),
            "late",
        )
        .otherwise("timely")
    )
    routed_table = AppendTable(
        folder / "routes", ROUTED_SCHEMA, divided_by="route", few_divisions=True
    )

    def process_batch(batch: StatefulBatch) -> DataFrame:
        progress = ordered.running_max("event_time", exclusive=True)
        progress_df = ordered.with_running_aggregates(
            batch.rows, ["partition_id"], ["msg_offset"], progress=progress
        )
        routed_table.append(
            progress_df.filter("msg_offset IS NOT NULL").withColumn("route", route),
            batch.number,
        )
        return batch.rows.groupBy("partition_id").agg(
            F.max("event_time").alias("event_time")
        )

    source.run(
        foreach_batch_with_state(
            messages, folder, process_batch, "partition_id BIGINT, event_time TIMESTAMP"
        )
    )
    return routed_table


def _with_event_time(messages: DataFrame, field: str) -> DataFrame:
    return parsing.with_event_time(parsing.decode(messages, field, "timestamp")).drop(
        "timestamp", "readable"
    )


def _exceeds_allowed_lead() -> Column:
    return col("event_time") > times.add_seconds("arrived_at", ALLOWED_LEAD_SECONDS)


def event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type in 10-second event-time windows, excluding late and future-dated events."""
    with replay_topics(spark, data_dir, EVENTS_TOPIC) as source:
        counts_table, _ = run_event_time_counts(
            source, create_work_folder(spark, "event-time-counts")
        )
    return counts_table.read()


def late_message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity messages more than 30 seconds behind their partition's running maximum event time."""
    with replay_topics(spark, data_dir, ACTIVITY_TOPIC, by="msg_offset") as source:
        routed_table = run_routing(source, create_work_folder(spark, "routing"))
    return (
        routed_table.read()
        .filter("route = 'late'")
        .select(*POSITION_COLUMNS, "user_id", "event_time", "progress")
    )
