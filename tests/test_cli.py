"""Tests for the CLI, with Kafka replaced by a replay source and a file-backed topic."""

import pytest

from shoptally import catalog, cli
from shoptally.operators.results import get_latest_results
from shoptally.schemas import INPUT_TOPICS
from shoptally.session import settings
from shoptally.sinks.tables import KeyedTable
from shoptally.sinks.topics import folder_topic
from shoptally.sources.replay import replay_topics
from tests.archives import HISTORY_START, topic, write_archive
from tests.compare import assert_matches_sql, assert_same_rows


def test_list_prints_one_line_per_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.jobs()
    )


def test_run_writes_output_and_refuses_to_overwrite(spark, archives, folder):
    command = [
        "run",
        "flat_events_totals",
        "--data",
        archives["small"],
        "--output",
        folder.path,
    ]
    cli.main(command)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    expected = catalog.expected_sql(catalog.jobs()["flat_events_totals"])
    assert_matches_sql(spark.read.parquet(folder.path), expected, archives["small"])


@pytest.fixture
def live(spark, tmp_path, folder, monkeypatch):
    """Yield a function that runs a live job on two purchases by a user with one identical historical purchase."""
    purchase = {
        "user_id": "user_3",
        "activity_type": "purchase",
        "details": {"price": 249.99, "quantity": 1},
    }
    history = [{**purchase, "record_id": 1, "arrived_at": HISTORY_START}]
    messages = topic((0, purchase), (1, purchase))
    data_dir = write_archive(
        tmp_path, activity_topic=messages, activity_history=history
    )
    options = [
        "--brokers",
        "broker.invalid:9092",
        "--folder",
        folder.path,
        "--data",
        data_dir,
    ]
    with replay_topics(spark, data_dir, *INPUT_TOPICS) as source:
        monkeypatch.setattr(cli, "KafkaSource", lambda *_, **__: source)
        monkeypatch.setattr(
            cli, "KafkaTopic", lambda *_: folder_topic(folder / "results")
        )
        yield lambda job: cli.main(["live", job, *options])


def test_live_running_results_are_published_to_results_topic(live, folder):
    live("running-results")
    latest_df = get_latest_results(folder_topic(folder / "results").read())
    assert_same_rows(
        latest_df.select("metric_key", "updates", "metric_value"),
        [("user_3", 2, 499.98)],
    )


def test_live_all_time_metrics_backfill_history_only_once(live, folder):
    for _ in range(2):
        live("all-time-metrics")
    metrics_df = KeyedTable(
        folder / "table", "metric_key STRING, metric_value DOUBLE", ["metric_key"]
    ).read()
    assert_same_rows(
        metrics_df.select("metric_key", "metric_value"), [("user_3", 749.97)]
    )


def test_live_options_are_passed_to_kafka_connector(spark, folder, monkeypatch):
    captured_args = []
    monkeypatch.setitem(
        cli.PUBLISHING_JOBS, "windowed", lambda *args: captured_args.extend(args)
    )
    options = "--group-prefix shop --batch-messages 500 --parallelism 3 --option kafka.client.id=a=b".split()
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        cli.main(
            [
                "live",
                "windowed",
                "--brokers",
                "broker.invalid:9092",
                "--folder",
                folder.path,
                *options,
            ]
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"

    source, _, results_topic = captured_args
    expected = {
        "groupIdPrefix": "shop-user-events-consumer",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "3",
    }
    assert (
        source.reader_options("user-events").items()
        >= {**expected, "kafka.client.id": "a=b"}.items()
    )
    assert results_topic.writer_options()["kafka.client.id"] == "a=b"
