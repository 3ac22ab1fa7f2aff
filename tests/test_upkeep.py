"""Tests for backlog catch-up, receipts, dead-letter recovery and user erasure. All data is synthetic."""

import json
from datetime import timedelta

import pytest

from shoptally import cli
from shoptally.catalog import expected_sql
from shoptally.operators.results import get_latest_results
from shoptally.plans.dead_letters import DeadLetterStore
from shoptally.plans.erasure import RetainedHistory, dormant_user_erasure
from shoptally.schemas import ACTIVITY_TOPIC, EVENTS_TOPIC, INPUT_TOPICS
from shoptally.sinks.tables import SnapshotTable
from shoptally.sinks.topics import folder_topic
from shoptally.sources import archive
from shoptally.streaming.catch_up import CatchUpSettings, catch_up, progress_table
from tests.archives import HISTORY_START, topic, write_archive
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

LOGIN_JSON = '{"user_id": 1.50, "event_type": "login", "note": "}{"}'
REPAIR_CASES = {
    f" {json.dumps(f' {LOGIN_JSON}')}\n": ("quoted", [LOGIN_JSON]),
    f'[1, {LOGIN_JSON} ,[{{}}], "{{}}", {LOGIN_JSON}]': (
        "array",
        [LOGIN_JSON, LOGIN_JSON],
    ),
    f"{LOGIN_JSON}\n{LOGIN_JSON} 7 {LOGIN_JSON}": ("leading", [LOGIN_JSON, LOGIN_JSON]),
    f"{LOGIN_JSON},{LOGIN_JSON}": ("leading", [LOGIN_JSON]),
    **dict.fromkeys(
        [
            None,
            "",
            "[]",
            LOGIN_JSON[:-1],
            f"[{LOGIN_JSON}] x",
            json.dumps(LOGIN_JSON * 2),
            '{"a": NaN} x',
            "{'a': 1}",
            "[" * 9_999,
        ],
        ("none", []),
    ),
}


@pytest.fixture
def backlog(tmp_path):
    logins = [
        {**message, "partition_id": 0} for message in topic(*((0, LOGIN_JSON),) * 5)
    ]
    return write_archive(tmp_path, events_topic=logins)


def test_catch_up_accumulates_totals_and_sets_query_names(spark, backlog, folder):
    results = folder_topic(folder / "results")
    settings = CatchUpSettings("drill", parallelism=3, batch_bound=2)
    queries = catch_up(
        archive.messages(spark, backlog, *INPUT_TOPICS), folder, results, settings
    )
    assert [query.lastProgress.name for query in queries] == [
        "drill/UserEventsSource",
        "drill/UserActivitySource",
    ]
    assert collect_rows(
        get_latest_results(results.read()).select(
            "metric_key", "updates", "metric_value"
        )
    ) == [("login", 3, 5)]


def test_catch_up_cli_logs_batch_progress(spark, backlog, folder):
    cli_args = "--job-name drill --group-prefix lab --batch-bound 3 --parallelism 2 --option mergeSchema=false"
    cli.main(
        ["catch-up", "--data", backlog, "--folder", folder.path, *cli_args.split()]
    )
    progress = (
        progress_table(folder)
        .read()
        .select("job_name", "group_id", "batch_no", "messages", "backlog")
    )
    assert_same_rows(
        progress,
        [
            ("drill", "lab-user-events-consumer", *batch)
            for batch in [(1, 3, 2), (2, 2, 0)]
        ],
    )


def test_dead_letter_recovery_is_idempotent_and_extracts_only_intact_records(
    spark, tmp_path, folder
):
    records = topic(*((0, text) for text in [*REPAIR_CASES, LOGIN_JSON]))
    data_dir = write_archive(tmp_path, events_topic=records, activity_topic=records[:1])
    dead_letters = DeadLetterStore(folder)
    messages = archive.messages(spark, data_dir, *INPUT_TOPICS)
    dead_letters.recover(messages.filter("msg_offset % 2 = 0"))
    dead_letters.recover(messages)

    expected = [(ACTIVITY_TOPIC, 0, 1, "quoted", "1.50", None, LOGIN_JSON)]
    for offset, (repair, objects) in enumerate(REPAIR_CASES.values()):
        recovered_rows = [
            (index, repair, "1.50", "login", text)
            for index, text in enumerate(objects, start=1)
        ]
        expected += [
            (EVENTS_TOPIC, offset, *row)
            for row in recovered_rows or [(0, repair, None, None, None)]
        ]
    assert_same_rows(dead_letters.report().drop("partition_id"), expected)
    assert collect_rows(
        dead_letters.retries[ACTIVITY_TOPIC].read().select("msg_key")
    ) == [("1.50",)]


def test_erasure_removes_user_from_all_files_and_is_idempotent(spark, tmp_path):
    user_days = [("gone", 0), (None, 0), ("just in time", 1), ("back", 0), ("back", 11)]
    events = [
        {
            "record_id": record_id,
            "user_id": user,
            "arrived_at": HISTORY_START + timedelta(days=day),
        }
        for record_id, (user, day) in enumerate(user_days)
    ]
    history = RetainedHistory(
        *archive.read_history_tables(
            spark, write_archive(tmp_path, events_history=events)
        )
    )
    for _ in range(2):
        history.erase_dormant_users(timedelta(days=10))
        daily_counts = history.daily_figures().select(
            "kept_records", "erased_records", "erased_users"
        )
        assert_same_rows(daily_counts, [(2, 1, 1), (1, 0, 0), (1, 0, 0)])
    all_records = spark.read.schema("user_id STRING").parquet(
        history.folder.path, recursiveFileLookup=True
    )
    assert (
        all_records.filter("user_id = 'gone'").isEmpty()
        and all_records.filter("user_id = 'back'").count() == 2
    )


@pytest.mark.parametrize("failing", ["events", "activity"])
def test_erasure_resumes_after_partial_failure_without_double_counting(
    spark, archives, monkeypatch, failing
):
    history = RetainedHistory(*archive.read_history_tables(spark, archives["small"]))
    original_replace = SnapshotTable.replace

    def replace_or_fail(table, *args, **kwargs):
        if table.folder.path.endswith(failing):
            raise OSError("the storage is away")
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "replace", replace_or_fail)
        history.erase_dormant_users(timedelta(days=21))
    history.erase_dormant_users(timedelta(days=21))
    assert_matches_sql(
        history.daily_figures(), expected_sql(dormant_user_erasure), archives["small"]
    )
