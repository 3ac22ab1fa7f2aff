"""Serving tables: the current value of every key, kept up to date by upserts.

Spark's state store holds the aggregates, and each micro-batch emits only the updated keys. Updates
contain absolute values rather than deltas, so applying a batch is idempotent.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct

from shoptally.operators import metrics, parsing
from shoptally.schemas import ACTIVITY_TOPIC, EVENTS_TOPIC, METRIC_KEY, POSITION_COLUMNS
from shoptally.sinks.tables import AppendTable, KeyedTable
from shoptally.sources import archive
from shoptally.sources.replay import replay_topics
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder, materialize, create_work_folder
from shoptally.streaming.batches import foreach_batch, replay_for_metrics

# Replay time at which the job is stopped to test checkpoint recovery.
RESTART_DRILL_STOP_TIME = datetime(2025, 4, 7, 6, tzinfo=UTC)


def save_bootstrap_totals(
    events: DataFrame, activity: DataFrame, folder: Folder
) -> AppendTable:
    """Compute and save historical totals for both metrics, unless they already exist in `folder`."""
    table = AppendTable(folder, metrics.TOTALS_SCHEMA)
    if table.is_empty():
        table.append(
            metrics.totals(metrics.build_history_contributions(events, activity)),
            "history",
        )
    return table


def run_current_metrics(
    source: StreamSource, folder: Folder, start_from: AppendTable | None = None
) -> KeyedTable:
    """Maintain a table of all-time counts per event type and spend per user.

    Bootstrap totals are loaded into state with the first batch to avoid per-batch lookups.
    """
    events = source.read(EVENTS_TOPIC)
    activity = source.read(ACTIVITY_TOPIC)
    partial_totals = metrics.to_partial_totals(
        metrics.message_contributions(events, activity, "arrived_at")
    )
    if start_from:
        partial_totals = partial_totals.unionByName(
            start_from.stream(), allowMissingColumns=True
        )
    totals = metrics.merge_totals(
        partial_totals, F.max("arrived_at").alias("updated_at")
    )
    updates = totals.select(
        *METRIC_KEY, "records", metrics.metric_value(), "updated_at"
    )
    return _run_serving_job(source, updates, folder, METRIC_KEY)


def run_presence(source: StreamSource, folder: Folder) -> KeyedTable:
    """Maintain a table of each user's latest login or logout, regardless of arrival order.

    Event time is capped at arrival time so that a future timestamp cannot block later updates.
    """
    event_types = ("login", "logout")
    events = parsing.parse_declared_events(
        source.read(EVENTS_TOPIC).filter(parsing.may_be_of_type(*event_types))
    )
    status_change = struct(
        least("event_time", "arrived_at").alias("changed_at"),
        *POSITION_COLUMNS,
        (col("event_type") == "login").alias("logged_in"),
        "session_id",
    )
    updates = (
        events.filter(col("user_id").isNotNull() & col("event_type").isin(*event_types))
        .groupBy("user_id")
        .agg(F.max(status_change).alias("latest"))
        .select("user_id", "latest.logged_in", "latest.changed_at", "latest.session_id")
    )
    return _run_serving_job(source, updates, folder, ["user_id"])


def _run_serving_job(
    source: StreamSource, updates: DataFrame, folder: Folder, keys: Sequence[str]
) -> KeyedTable:
    table = KeyedTable(folder / "table", updates.schema, keys)
    source.run(foreach_batch(updates, folder, table.upsert, mode="update"))
    return table


def current_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics and return the serving table of both running metrics."""
    with replay_for_metrics(spark, data_dir, min_steps=3, by=None) as source:
        return run_current_metrics(
            source, create_work_folder(spark, "current-metrics")
        ).read()


def running_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the job, returning each key's value at the stop and after the resumed run."""
    work_folder = create_work_folder(spark, "restart")
    with replay_for_metrics(
        spark, data_dir, pauses=[RESTART_DRILL_STOP_TIME]
    ) as source:
        stopped_df = run_current_metrics(source, work_folder).read()
        snapshot = materialize(
            stopped_df.select(
                *METRIC_KEY, stopped_df.metric_value.alias("value_at_stop")
            ),
            work_folder,
        )
        # The second run recovers solely from the state persisted in the work folder.
        resumed_df = run_current_metrics(source, work_folder).read()
    joined_df = resumed_df.join(snapshot, list(METRIC_KEY), "left")
    return joined_df.select(*METRIC_KEY, "value_at_stop", "metric_value")


def history_bootstrap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time metrics, bootstrapped from historical totals and updated from the topics."""
    work_folder = create_work_folder(spark, "bootstrap")
    bootstrap_table = save_bootstrap_totals(
        *archive.read_history_tables(spark, data_dir), work_folder / "starting-values"
    )
    with replay_for_metrics(spark, data_dir, by=None) as source:
        serving_table = run_current_metrics(
            source, work_folder, start_from=bootstrap_table
        )
    historical_totals = bootstrap_table.read().select(
        *METRIC_KEY, metrics.metric_value().alias("history_value")
    )
    return (
        serving_table.read()
        .join(historical_totals, list(METRIC_KEY), "left")
        .select(*METRIC_KEY, "history_value", "metric_value")
        .fillna({"history_value": 0.0})
    )


def user_presence_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events topic into the presence table and return each user's login status."""
    with replay_topics(spark, data_dir, EVENTS_TOPIC, by=None) as source:
        return run_presence(source, create_work_folder(spark, "presence")).read()
