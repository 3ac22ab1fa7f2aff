"""Tests for long-running jobs, using a directory of synthetic records in the Kafka connector's schema."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptally import live
from shoptally.operators.results import parse_results
from shoptally.schemas import ACTIVITY_TOPIC, EVENT_TYPE_COUNT, EVENTS_TOPIC
from shoptally.sinks.topics import folder_topic
from shoptally.sources.kafka import KafkaSource
from shoptally.sources.wall_clock import WallClockSource
from shoptally.streaming import visits
from shoptally.streaming.batches import late_messages_table
from shoptally.streaming.windowed_job import run_windowed_job
from tests.archives import format_timestamp
from tests.compare import assert_same_rows, collect_rows

RECORD_SCHEMA = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
LOGIN_PAYLOAD = {"event_type": "login"}
PURCHASE_PAYLOAD = {
    "user_id": "ann",
    "activity_type": "purchase",
    "details": {"price": 2.5, "quantity": 2},
}


@dataclass
class FileBackedBroker(KafkaSource):
    sent: int = 0

    def records(self, *topics):
        records = self.spark.readStream.schema(RECORD_SCHEMA).json(
            self.bootstrap_servers
        )
        return records.filter(col("topic").isin(*topics)).withColumn(
            "timestampType", lit(0)
        )

    def send(self, topic, payload, epoch_seconds=0):
        record = {
            "topic": topic,
            "value": json.dumps(payload),
            "offset": self.sent,
            "timestamp": epoch_seconds,
        }
        staging_path = Path(self.bootstrap_servers, "_record")
        staging_path.write_text(json.dumps({**record, "partition": 0}))
        staging_path.rename(staging_path.with_name(f"{self.sent}.json"))
        self.sent += 1


@contextmanager
def running(spark, job, *arguments):
    """Run `job` in a background thread and yield its future. Stop all active queries on exit."""
    with ThreadPoolExecutor() as executor:
        future = executor.submit(job, *arguments)
        try:
            yield future
        finally:
            for query in spark.streams.active:
                query.stop()


def test_wall_clock_windows_are_emitted_without_new_messages(
    spark, tmp_path_factory, folder
):
    broker = FileBackedBroker(spark, str(tmp_path_factory.mktemp("broker")))
    results = folder_topic(folder / "results")
    with running(
        spark, run_windowed_job, WallClockSource(broker, 1), folder, results, 1
    ) as future:
        broker.send(EVENTS_TOPIC, LOGIN_PAYLOAD)
        broker.send(ACTIVITY_TOPIC, PURCHASE_PAYLOAD)
        deadline = time.monotonic() + 120
        while (
            results.read().count() < 2
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        assert not future.done(), future.exception()
    windows = parse_results(results.read()).select("metric_key", "metric_value")
    assert_same_rows(windows, [("login", 1.0), ("ann", 5.0)])


def test_window_waits_for_slightly_lagging_partitions(spark, tmp_path_factory, folder):
    broker = FileBackedBroker(
        spark, str(tmp_path_factory.mktemp("broker")), stop_when_caught_up=True
    )
    results = folder_topic(folder / "results")
    for timestamps, expected in [((1, 14), []), ((9, 15), [(2.0,)])]:
        for timestamp in timestamps:
            broker.send(EVENTS_TOPIC, LOGIN_PAYLOAD, timestamp)
        run_windowed_job(broker, folder, results)
        assert (
            collect_rows(parse_results(results.read()).select("metric_value"))
            == expected
        )


@pytest.fixture
def broker(spark, tmp_path_factory):
    return FileBackedBroker(
        spark, str(tmp_path_factory.mktemp("broker")), stop_when_caught_up=True
    )


def with_timestamp(payload, epoch_seconds):
    return {
        **payload,
        "timestamp": format_timestamp(datetime.fromtimestamp(epoch_seconds, UTC)),
    }


def test_broker_time_windows_count_each_message_or_record_it_as_late(broker, folder):
    results = folder_topic(folder / "results")
    for timestamps in [(1, 3600), (2, 3, 4, 5), (7200,)]:
        for timestamp in timestamps:
            broker.send(EVENTS_TOPIC, LOGIN_PAYLOAD, timestamp)
        run_windowed_job(broker, folder, results)
    assert collect_rows(parse_results(results.read()).select("metric_value")) == [
        (1.0,),
        (1.0,),
    ]
    assert_same_rows(
        late_messages_table(folder / EVENT_TYPE_COUNT).read().select("msg_offset"),
        zip(range(2, 6)),
    )


@pytest.mark.parametrize("job", ["windowed", "windowed-by-broker-time"])
def test_producer_clock_skew_does_not_close_windows_early(broker, folder, job):
    results, broker.disorder_seconds = folder_topic(folder / "results"), 0

    def send_and_count(*clock_skews):
        for skew in clock_skews:
            broker.send(EVENTS_TOPIC, LOGIN_PAYLOAD, int(time.time()) + 1 + skew)
        live.PUBLISHING_JOBS[job](broker, folder, results)
        return parse_results(results.read()).agg(F.sum("metric_value")).first()[0]

    send_and_count(3600)
    if (event_count := send_and_count(0, 0, 0, 0)) != 5:
        time.sleep(11 - time.time() % 10)
        event_count = send_and_count(0)
    assert event_count == 5


@pytest.mark.parametrize(
    "job",
    [
        "active-users",
        "event-time-counts",
        "leaderboard",
        "malformed-rates",
        "spend-rollup",
        "spikes",
        "visits",
    ],
)
def test_other_windowed_jobs_record_late_messages(broker, folder, job):
    for timestamp in (90_000, 1):
        broker.send(EVENTS_TOPIC, with_timestamp(LOGIN_PAYLOAD, timestamp), timestamp)
        broker.send(
            ACTIVITY_TOPIC, with_timestamp(PURCHASE_PAYLOAD, timestamp), timestamp
        )
        live.STORING_JOBS[job](broker, folder)
    assert {
        offset
        for (offset,) in collect_rows(
            late_messages_table(folder).read().select("msg_offset")
        )
    } in ({2}, {3}, {2, 3})


@pytest.mark.parametrize("is_idle", [False, True])
@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (visits.ABANDONED_CARTS_JOB, "add_to_cart"),
        (visits.VIEWS_BEFORE_PURCHASE_JOB, "purchase"),
    ],
)
def test_signals_are_emitted_without_new_messages_of_same_type(
    broker, folder, job, kind, is_idle
):
    payload = {"user_id": "ann", "activity_type": kind, "details": {"product": "tent"}}
    broker.send(ACTIVITY_TOPIC, with_timestamp(payload, 0), 0)
    assert job.run(broker, folder).count() == 0
    if not is_idle:
        broker.send(ACTIVITY_TOPIC, {"activity_type": "click"}, 5 * 3600)
    assert collect_rows(job.run(broker, folder).select("user_id")) == [("ann",)]
