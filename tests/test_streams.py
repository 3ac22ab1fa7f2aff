"""Tests for output timing, state eviction and failure recovery in streaming jobs."""

import json
import time
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, unix_seconds

from shoptally.catalog import expected_sql, with_shared_ctes
from shoptally.operators.results import parse_results
from shoptally.schemas import ACTIVITY_TOPIC, EVENTS_TOPIC, INPUT_TOPICS, METRIC_KEY
from shoptally.session import settings
from shoptally.sinks.tables import AppendTable, KeyedTable
from shoptally.sinks.topics import folder_topic
from shoptally.sources import archive
from shoptally.sources.replay import DirectReplay, replay_rows, replay_topics
from shoptally.sources.wall_clock import WallClockSource
from shoptally.streaming import (
    landing,
    lateness,
    retries,
    serving,
    spending,
    visits,
    windowed_job,
)
from shoptally.streaming.batches import carryover_table, foreach_batch
from shoptally.streaming.keyed_reduce import KeyedReduce
from tests.archives import SALE_START, format_timestamp, topic, write_archive
from tests.compare import assert_matches_sql, assert_same_rows, create_df, collect_rows

RUNNING_VALUES_SQL = """
    SELECT metric, metric_key,
           round(sum(amount) OVER (PARTITION BY metric, metric_key
                                   ORDER BY arrived_at, partition_id, msg_offset), 2)::DOUBLE AS metric_value
    FROM message_contributions
"""


class FailOnceSink:
    """A sink that delegates to `write` and fails after writing the second batch, before Spark commits it."""

    def __init__(self, write):
        self.write, self.calls = write, 0

    def append(self, *args):
        counts = self.write(*args)
        self.calls += 1
        if self.calls == 2:
            raise OSError("connection lost")
        return counts


def after(seconds):
    return SALE_START + timedelta(seconds=seconds)


def make_event(event_type, **fields):
    return {"user_id": "ann", "event_type": event_type, **fields}


def activity(activity_type, product="tent", **fields):
    details = {"product": product, "price": 249.99, "quantity": 1}
    return {
        "user_id": "ann",
        "activity_type": activity_type,
        "details": details,
        **fields,
    }


@pytest.mark.parametrize(
    ("job", "stated_by"),
    [
        (visits.ABANDONED_CARTS_JOB, visits.abandoned_carts),
        (visits.VISITS_JOB, visits.stream_user_sessions),
    ],
)
def test_pending_state_is_recovered_after_post_write_failure(
    spark, archives, folder, job, stated_by
):
    output = AppendTable(folder / "output", job.schema)
    flaky_sink = FailOnceSink(output.append)
    with replay_topics(spark, archives["odd"], *job.topics, min_steps=3) as source:
        with pytest.raises(StreamingQueryException, match="connection lost"):
            source.run(job.writer(source, folder, flaky_sink))
        source.run(job.writer(source, folder, flaky_sink))
    assert_matches_sql(output.read(), expected_sql(stated_by), archives["odd"])


def test_serving_table_recovers_from_failure_after_upsert(
    spark, archives, folder, monkeypatch
):
    flaky_sink = FailOnceSink(KeyedTable.upsert)
    monkeypatch.setattr(KeyedTable, "upsert", lambda *args: flaky_sink.append(*args))
    with replay_topics(spark, archives["odd"], *INPUT_TOPICS, min_steps=3) as source:
        with pytest.raises(StreamingQueryException, match="connection lost"):
            serving.run_current_metrics(source, folder)
        table = serving.run_current_metrics(source, folder)
    assert_matches_sql(
        table.read(), expected_sql(serving.current_metrics_upsert), archives["odd"]
    )


def test_landing_writes_no_duplicates_after_failure(
    spark, archives, folder, monkeypatch
):
    flaky_sink = FailOnceSink(AppendTable.append)
    monkeypatch.setattr(AppendTable, "append", lambda *args: flaky_sink.append(*args))
    with replay_topics(spark, archives["odd"], *INPUT_TOPICS, min_steps=3) as source:
        with pytest.raises(StreamingQueryException, match="connection lost"):
            landing.run_landing(source, folder)
        landing_zone = landing.run_landing(source, folder)
    assert_matches_sql(
        landing_zone.outcomes(),
        expected_sql(landing.land_topics_with_quarantine),
        archives["odd"],
    )


def test_each_batch_emits_only_updated_totals(spark, tmp_path, folder):
    purchases = [(0, "ann"), (1, "bob"), (100, "ann"), (9000, "ann")]
    messages = topic(
        *(
            (arrival_time, activity("purchase", user_id=user))
            for arrival_time, user in purchases
        )
    )
    data_dir = write_archive(tmp_path, activity_topic=messages)
    with replay_topics(
        spark, data_dir, ACTIVITY_TOPIC, pauses=[after(50), after(5000)]
    ) as source:
        for _ in range(3):
            changes, _ = spending.run_expiring_spend(source, folder)
    assert_same_rows(
        changes.read().select("user_id", "purchases"),
        [("ann", 1), ("bob", 1), ("ann", 2), ("ann", 1)],
    )


def test_window_is_emitted_once_on_close_and_stays_open_across_restart(
    spark, tmp_path, folder
):
    logins = topic(
        (0, make_event("login")),
        (10, make_event("login")),
        (19.999, make_event("login")),
    )
    activities = topic(
        (9.999, activity("purchase")),
        (12, activity("click")),
        (16, activity("purchase")),
    )
    data_dir = write_archive(tmp_path, events_topic=logins, activity_topic=activities)
    results = folder_topic(folder / "results")

    def collect_published():
        return sorted(
            tuple(json.loads(text).values()) for (text,) in collect_rows(results.read())
        )

    first_window = [
        ("event_type_count", "login", 1.0, "2025-04-07 04:30:10Z"),
        ("user_total_spend", "ann", 249.99, "2025-04-07 04:30:10Z"),
    ]
    second_window = [
        ("event_type_count", "login", 2.0, "2025-04-07 04:30:20Z"),
        ("user_total_spend", "ann", 249.99, "2025-04-07 04:30:20Z"),
    ]
    with replay_topics(spark, data_dir, *INPUT_TOPICS, pauses=[after(15)]) as source:
        windowed_job.run_windowed_job(source, folder, results)
        assert collect_published() == first_window
        windowed_job.run_windowed_job(source, folder, results)
        assert collect_published() == sorted(first_window + second_window)


def test_wall_clock_windows_close_while_topics_are_idle(spark, archives, folder):
    results = folder_topic(folder / "results")
    start = time.time()
    with replay_topics(spark, archives["odd"], *INPUT_TOPICS) as replay:
        windowed_job.run_windowed_job(
            WallClockSource(replay, window_seconds=2), folder, results, window_seconds=2
        )
    windows = parse_results(results.read())
    window_ends = [
        end for (end,) in collect_rows(windows.select(unix_seconds("updated_at")))
    ]
    assert all(start < end <= time.time() and end % 2 == 0 for end in window_ends)

    totals_sql = """
        SELECT metric, metric_key, sum(amount)::DOUBLE AS total FROM declared_contributions GROUP BY ALL
    """
    totals = windows.groupBy(*METRIC_KEY).agg(F.sum("metric_value").alias("total"))
    assert_matches_sql(totals, with_shared_ctes(totals_sql), archives["odd"])


def test_restart_without_new_input_is_noop(spark, archives, folder):
    with replay_topics(spark, archives["odd"], *INPUT_TOPICS) as source:
        initial_rows = collect_rows(serving.run_current_metrics(source, folder).read())
        initial_batches = (folder / "table").names()
        assert_same_rows(
            serving.run_current_metrics(source, folder).read(), initial_rows
        )
    assert (folder / "table").names() == initial_batches


def test_small_ordered_replay_runs_multiple_batches_in_one_query(
    spark, archives, folder
):
    batches = AppendTable(
        folder / "batches", "batch_id INT, arrived_at TIMESTAMP, msg_value STRING"
    )

    def write_batch(df, batch_id):
        batches.append(df.withColumn("batch_id", lit(batch_id)), batch_id)

    is_purchase = col("msg_value").contains("purchase")
    with replay_topics(
        spark, archives["small"], ACTIVITY_TOPIC, needs_payload=is_purchase
    ) as source:
        assert (
            len(
                source.run(
                    foreach_batch(source.read(ACTIVITY_TOPIC), folder, write_batch)
                )
            )
            == 1
        )
    time_ranges = (
        batches.read().groupBy("batch_id").agg(F.min("arrived_at"), F.max("arrived_at"))
    )
    first_batch, second_batch = sorted(collect_rows(time_ranges))
    assert first_batch[2] < second_batch[1]
    assert (
        batches.read().count()
        == archive.messages(spark, archives["small"], ACTIVITY_TOPIC).count()
    )
    assert batches.read().filter(~is_purchase).isEmpty()


def test_unordered_replay_reads_source_files_directly(
    spark, archives, tmp_path, folder
):
    events = archive.table(spark, archives["odd"], "events_topic")
    events.repartition(3).write.parquet(str(tmp_path / "events_topic.parquet"))
    with replay_topics(
        spark, str(tmp_path), EVENTS_TOPIC, min_steps=3, by=None
    ) as source:
        assert isinstance(source, DirectReplay)
        table = serving.run_presence(source, folder)
    assert len(table.folder.names()) == 3
    assert_matches_sql(
        table.read(), expected_sql(serving.user_presence_state), archives["odd"]
    )


def test_keyed_reduce_emits_updated_keys_per_batch(spark, folder):
    rows = [
        ("a", "x", after(0)),
        (None, "p", after(1)),
        ("a", "y", after(2)),
        ("a", "z", after(9)),
    ]
    letters = create_df(spark, rows, "name STRING, letter STRING, arrived_at TIMESTAMP")
    changes = AppendTable(folder / "changes", "key STRING, value STRING")
    with replay_rows(letters, min_steps=1, pauses=[after(5)]) as source:
        for _ in range(2):
            stream = source.read()
            reducer = KeyedReduce(
                stream, folder, stream.name, stream.letter, ["arrived_at"], concat
            )
            source.run(reducer.writer(changes))
    assert_same_rows(changes.read(), [("a", "xy"), (None, "p"), ("a", "xyz")])
    assert_same_rows(reducer.table.read(), [("a", "xyz"), (None, "p")])


def test_late_early_and_untimed_events_are_reported(spark, tmp_path, folder):
    sent_by_arrival = {99.999: 60, 100: 69, 101: 161, 102: 162.001}
    events = [
        (arrival, make_event("login", timestamp=format_timestamp(after(sent))))
        for arrival, sent in sent_by_arrival.items()
    ]
    data_dir = write_archive(
        tmp_path, events_topic=topic(*events, (103, "{}"), (104, None))
    )
    progress_limit = settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}
    )
    with progress_limit, replay_topics(
        spark, data_dir, EVENTS_TOPIC, min_steps=6
    ) as source:
        counts, dropped_counts = lateness.run_event_time_counts(source, folder)
    assert dropped_counts == Counter(late=1, early=1, untimed=2)
    assert collect_rows(counts.read().select("events")) == [(1,), (1,)]


def test_each_message_is_routed_exactly_once(spark, archives, folder):
    with replay_topics(spark, archives["odd"], ACTIVITY_TOPIC) as source:
        routed = lateness.run_routing(source, folder).read()
    assert_same_rows(
        routed.select("route").distinct(), [("timely",), ("late",), ("untimed",)]
    )
    messages = routed.select("partition_id", "msg_offset", "msg_key", "msg_value")
    assert_matches_sql(
        messages, "SELECT * EXCLUDE arrived_at FROM activity_topic", archives["odd"]
    )


def test_abandoned_cart_is_emitted_only_after_allowed_lateness(spark, tmp_path, folder):
    messages = topic(
        (0, activity("add_to_cart")),
        (0, activity("add_to_cart", "lamp")),
        (2399, activity("remove_from_cart", "oar")),
        (2400, activity("purchase", timestamp=format_timestamp(after(1800)))),
        (4000, activity("add_to_cart", "oar")),
    )
    signals = AppendTable(folder / "signals", visits.ABANDONED_CARTS_JOB.schema)
    data_dir = write_archive(tmp_path, activity_topic=messages)
    with replay_topics(
        spark, data_dir, ACTIVITY_TOPIC, pauses=[after(2400), after(5000)]
    ) as source:
        for emitted, pending in [
            ([], ["tent", "lamp", "oar"]),
            (["lamp"], ["oar"]),
            (["lamp", "oar"], []),
        ]:
            source.run(visits.abandoned_carts_writer(source, folder, signals))
            assert_same_rows(signals.read().select("product"), zip(emitted))
            assert_same_rows(
                carryover_table(folder, "product STRING").read(), zip(pending)
            )


def test_expired_deduplication_state_is_evicted(spark, tmp_path, folder):
    messages = topic((0, "a"), (1, "b"), (600, "a"), (1200, "a"), (1801, "a"))
    data_dir = write_archive(tmp_path, activity_topic=messages)
    with replay_topics(spark, data_dir, ACTIVITY_TOPIC, min_steps=2) as source:
        deduplicated = retries.DROP_RETRIES_JOB.run(source, folder)
    assert_same_rows(
        deduplicated.select("msg_offset", "msg_value"), [(0, "a"), (1, "b"), (4, "a")]
    )
    assert carryover_table(folder, "digest BINARY").read().count() == 1
