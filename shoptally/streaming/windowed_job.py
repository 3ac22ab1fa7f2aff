"""Compute both metrics in 10-second tumbling processing-time windows using Spark SQL.

Processing time is the source's `arrived_at`. Broker timestamps make the windows deterministic across replays.
A `WallClockSource` uses the job's wall-clock time instead, so no message can be late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptally.functions.messages import windowed_result_message
from shoptally.operators import parsing
from shoptally.operators.results import parse_results
from shoptally.schemas import (
    ACTIVITY_TOPIC,
    EVENT_TYPE_COUNT,
    EVENTS_TOPIC,
    METRIC_KEY,
    RESULTS_TOPIC,
    USER_TOTAL_SPEND,
    WINDOW_SECONDS,
)
from shoptally.sinks.tables import AppendTable
from shoptally.sinks.topics import Sink, folder_topic
from shoptally.sources.stream import StreamSource
from shoptally.sources.wall_clock import WallClockSource
from shoptally.storage import Folder, create_work_folder
from shoptally.streaming.batches import foreach_batch, replay_for_metrics

_TOPIC_BY_METRIC = {EVENT_TYPE_COUNT: EVENTS_TOPIC, USER_TOTAL_SPEND: ACTIVITY_TOPIC}
SQL_BY_METRIC = {
    EVENT_TYPE_COUNT: """
        SELECT :metric AS metric, event_type AS metric_key,
               double(count(*)) AS metric_value, window.end AS updated_at
        FROM {user_events}
        GROUP BY window(proc_time, :length), event_type
    """,
    USER_TOTAL_SPEND: """
        SELECT :metric AS metric, user_id AS metric_key,
               double(sum(amount.exact)) + sum(amount.rest) AS metric_value, window.end AS updated_at
        FROM {user_activity}
        WHERE activity_type = 'purchase'
        GROUP BY window(proc_time, :length), user_id
    """,
}


def run_windowed_job(
    source: StreamSource,
    state: Folder,
    results: Sink,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Run both streaming queries and await termination. Each window's rows are emitted once, when it closes.

    The queries run independently, so an idle topic does not delay the other topic's windows. Open windows
    are checkpointed under `state` and survive a restart. Each metric also has a `late_messages_table` there.
    """
    activity = source.read_by_arrival(ACTIVITY_TOPIC).filter(
        parsing.may_be_of_type("purchase")
    )
    tables = {
        "user_events": parsing.parse_declared_events(
            source.read_by_arrival(EVENTS_TOPIC)
        ),
        "user_activity": parsing.parse_declared_activity(activity),
    }

    def build_writer(metric: str, statement: str) -> DataStreamWriter:
        parameters = {"metric": metric, "length": f"{window_seconds} seconds"}
        windowed_df = source.spark.sql(statement, parameters, **tables)
        messages = windowed_df.select(windowed_result_message().alias("msg_value"))
        return foreach_batch(
            messages,
            state / metric,
            lambda batch_df, batch_id: results.append(batch_df, f"{metric}-{batch_id}"),
            arrivals=source.unordered_arrivals(_TOPIC_BY_METRIC[metric]),
        )

    source.run(
        *(
            build_writer(metric, statement)
            for metric, statement in SQL_BY_METRIC.items()
        )
    )


def _read_window_results(results: AppendTable) -> DataFrame:
    return parse_results(results.read()).select(
        *METRIC_KEY, "metric_value", "updated_at"
    )


def windowed_metrics_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the windowed job and return event counts per type and spend per user for each 10-second window."""
    work_folder = create_work_folder(spark, "windowed")
    results = folder_topic(work_folder / RESULTS_TOPIC)
    with replay_for_metrics(spark, data_dir) as source:
        run_windowed_job(source, work_folder, results)
    return _read_window_results(results)


def wall_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the windowed job on wall-clock time, so the last window closes even while the topics are idle."""
    work_folder = create_work_folder(spark, "wall-clock")
    results = folder_topic(work_folder / RESULTS_TOPIC)
    with replay_for_metrics(spark, data_dir, by=None) as replay_source:
        run_windowed_job(WallClockSource(replay_source), work_folder, results)
    return _read_window_results(results)
