"""Registry of deployed streaming jobs. Each job takes a source and a dedicated folder.

The folder holds the job's checkpoint, state and tables. A job restarted with the same folder
resumes where it stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptally.learning.intent import run_intent
from shoptally.sinks.console import ConsoleLog
from shoptally.sinks.tables import AppendTable
from shoptally.sinks.topics import Sink
from shoptally.sources.stream import StreamSource
from shoptally.sources.wall_clock import WallClockSource
from shoptally.storage import Folder
from shoptally.streaming import (
    dashboards,
    health,
    landing,
    lateness,
    retries,
    serving,
    spending,
    visits,
)
from shoptally.streaming.running_job import FIGURES_SCHEMA, LOG_LINES, run_running_job
from shoptally.streaming.windowed_job import run_windowed_job

_TABLE_JOBS = (
    dashboards.SLIDING_COUNTS,
    dashboards.ACTIVE_USERS,
    dashboards.SPEND_ROLLUP,
    dashboards.LEADERBOARD,
    health.MALFORMED_RATES_JOB,
    health.SPIKES_JOB,
    retries.DROP_RETRIES_JOB,
    spending.VELOCITY_ALERTS_JOB,
    visits.VISITS_JOB,
    visits.VIEWS_BEFORE_PURCHASE_JOB,
    visits.ABANDONED_CARTS_JOB,
)


def _run_running_metrics(
    source: StreamSource, folder: Folder, results: Sink | None = None
) -> None:
    metrics_table = AppendTable(folder / "figures", FIGURES_SCHEMA)
    run_running_job(source, folder, ConsoleLog(*LOG_LINES), results, metrics_table)


def _run_wall_clock_windows(
    source: StreamSource, folder: Folder, results: Sink
) -> None:
    run_windowed_job(WallClockSource(source), folder, results)


def _run_all_time_metrics(
    source: StreamSource, folder: Folder, events: DataFrame, activity: DataFrame
) -> None:
    bootstrap_totals = serving.save_bootstrap_totals(
        events, activity, folder / "starting-values"
    )
    serving.run_current_metrics(source, folder, start_from=bootstrap_totals)


def _run_above_history(
    source: StreamSource, folder: Folder, _: DataFrame, activity: DataFrame
) -> None:
    spending.run_purchase_history_comparison(source, folder, activity)


# Jobs that write only to their folder and the console.
STORING_JOBS: dict[str, Callable[[StreamSource, Folder], object]] = {
    "running": _run_running_metrics,
    "landing": landing.run_landing,
    "current-metrics": serving.run_current_metrics,
    "presence": serving.run_presence,
    "event-time-counts": lateness.run_event_time_counts,
    "late-routing": lateness.run_routing,
    "expiring-spend": spending.run_expiring_spend,
    **{job.name: job.run for job in _TABLE_JOBS},
}

# Jobs that also publish to the results topic.
PUBLISHING_JOBS: dict[str, Callable[[StreamSource, Folder, Sink], None]] = {
    "running-results": _run_running_metrics,
    "windowed": _run_wall_clock_windows,
    "windowed-by-broker-time": run_windowed_job,
}

# Jobs that keep all their state in Spark's checkpoint, so frequent micro-batches do not accumulate files.
TABLELESS_JOBS = ("windowed",)

# Jobs that also take the event and activity history to bootstrap their first run.
HISTORY_JOBS: dict[
    str, Callable[[StreamSource, Folder, DataFrame, DataFrame], object]
] = {
    "all-time-metrics": _run_all_time_metrics,
    "above-history": _run_above_history,
    "purchase-intent": run_intent,
}
