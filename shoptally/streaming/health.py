"""Topic health alerts for high malformed-message rates and traffic spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, window
from pyspark.sql.streaming import DataStreamWriter

from shoptally.functions import times
from shoptally.operators import parsing
from shoptally.schemas import EVENTS_TOPIC, INPUT_TOPICS
from shoptally.sinks.topics import Sink
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder
from shoptally.streaming.batches import (
    StatefulBatch,
    TableJob,
    foreach_batch,
    foreach_batch_with_state,
)

# Alert when a window has at least this many messages and more than this percentage is malformed.
ALERT_MIN_MESSAGES = 20
ALERT_MALFORMED_PERCENT = 5

# A minute is a spike if it has at least this many events and exceeds SPIKE_FACTOR times the baseline.
SPIKE_MIN_EVENTS = 5
SPIKE_FACTOR = 3
BASELINE_MINUTES = 30

_MINUTE_COUNTS_SCHEMA = "event_type STRING, minute_start TIMESTAMP, events BIGINT"


def malformed_rates_writer(
    source: StreamSource, state: Folder, output: Sink, length: str = "5 minutes"
) -> DataStreamWriter:
    """Report the rate of malformed messages per topic and window; other jobs skip them silently."""
    total = col("messages")
    malformed = col("malformed")
    should_alert = (total >= ALERT_MIN_MESSAGES) & (
        malformed * 100 > total * ALERT_MALFORMED_PERCENT
    )
    rates_df = (
        parsing.decode(source.read_by_arrival(*INPUT_TOPICS))
        .groupBy("topic", window("arrived_at", length))
        .agg(
            count("*").alias("messages"), count_if(~col("readable")).alias("malformed")
        )
        .select(
            "topic",
            col("window.end").alias("window_end"),
            total,
            malformed,
            (malformed / total).alias("malformed_share"),
            should_alert.alias("alert"),
        )
    )
    return foreach_batch(
        rates_df,
        state,
        output.append,
        arrivals=source.unordered_arrivals(*INPUT_TOPICS),
    )


def spikes_writer(
    source: StreamSource, state: Folder, output: Sink
) -> DataStreamWriter:
    """Detect spikes by comparing each closed minute's count per event type with its trailing average.

    Recent counts are carried over between batches. The very first minute's counts are also retained
    to determine when a full baseline is available.
    """
    minute = times.window_index("minute_start", times.MINUTE)
    baseline_window = (
        Window.partitionBy("event_type")
        .orderBy(minute)
        .rangeBetween(-BASELINE_MINUTES, -1)
    )
    event_count = col("events")
    baseline_sum = col("earlier")

    def process_batch(batch: StatefulBatch) -> DataFrame:
        first_minute = batch.rows.agg(F.min(minute)).first()[0]
        spikes_df = (
            batch.rows.withColumn(
                "earlier", coalesce(F.sum(event_count).over(baseline_window), lit(0))
            )
            .filter(col("is_new") & (minute >= first_minute + BASELINE_MINUTES))
            .filter(
                (event_count >= SPIKE_MIN_EVENTS)
                & (event_count * BASELINE_MINUTES > baseline_sum * SPIKE_FACTOR)
            )
            .select(
                "event_type",
                "minute_start",
                event_count,
                (baseline_sum / BASELINE_MINUTES).alias("baseline"),
            )
        )
        output.append(spikes_df, batch.number)
        retention_cutoff = times.add_seconds(
            batch.clock, -BASELINE_MINUTES * times.MINUTE
        )
        return batch.rows.filter(
            (col("minute_start") > retention_cutoff) | (minute == first_minute)
        )

    counts_df = (
        parsing.with_event_type(source.read_by_arrival(EVENTS_TOPIC))
        .groupBy(window("arrived_at", "1 minute"), "event_type")
        .agg(count("*").alias("events"))
        .selectExpr(
            "event_type", "window.start AS minute_start", "events", "true AS is_new"
        )
    )
    arrivals_df = source.unordered_arrivals(EVENTS_TOPIC)
    return foreach_batch_with_state(
        counts_df,
        state,
        process_batch,
        _MINUTE_COUNTS_SCHEMA,
        clock="minute_start",
        arrivals=arrivals_df,
    )


MALFORMED_RATES_JOB = TableJob(
    "malformed-rates",
    INPUT_TOPICS,
    malformed_rates_writer,
    """
    topic STRING, window_end TIMESTAMP, messages BIGINT, malformed BIGINT, malformed_share DOUBLE,
    alert BOOLEAN
    """,
)
SPIKES_JOB = TableJob(
    "spikes", [EVENTS_TOPIC], spikes_writer, f"{_MINUTE_COUNTS_SCHEMA}, baseline DOUBLE"
)


def malformed_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed-message rate per topic and five-minute window, with an alert above 5%."""
    return MALFORMED_RATES_JOB.replay(spark, data_dir)


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which an event type's count exceeds three times its trailing 30-minute average."""
    return SPIKES_JOB.replay(spark, data_dir)
