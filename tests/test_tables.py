"""Check that table writes are idempotent and atomic, and that tables delete only data they wrote."""

import hashlib
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from shoptally.plans import loads, offsets
from shoptally.schemas import INPUT_TOPICS
from shoptally.session import settings
from shoptally.sinks.tables import (
    AppendTable,
    DatePartitionedTable,
    KeyedTable,
    SnapshotTable,
)
from shoptally.sources import archive
from shoptally.storage import SHARED_FOLDER_SETTING, materialize, scratch_folder
from tests.archives import HISTORY_START, write_archive
from tests.compare import assert_same_rows, create_df, collect_rows

KEY_VALUE_SCHEMA = "key STRING, value INT"


def make_key_value_df(spark, *rows):
    return create_df(spark, rows, KEY_VALUE_SCHEMA)


def test_redelivered_batch_is_appended_once(spark, folder):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    assert collect_rows(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(make_key_value_df(spark, ("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_failed_write_exposes_no_rows_and_can_be_retried(spark, folder):
    table = AppendTable(folder, "id BIGINT")
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("lost")).otherwise(1).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, 0)
    assert collect_rows(table.read()) == []
    table.append(spark.range(8), 0)
    assert table.read().count() == 8


def test_upserts_preserve_other_keys_across_merges_and_skip_duplicate_batches(
    spark, folder
):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], merge_every=2)
    batches = [
        [("a", 0), (None, 0)],
        [("b", 1)],
        [("a", 2)],
        [(None, None)],
        [("c", 4)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(make_key_value_df(spark, *rows), batch_id)
        table.upsert(make_key_value_df(spark, ("repeat", 9)), batch_id)
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 4), (None, None)])

    with table.added_to(
        make_key_value_df(spark, ("c", 4), ("a", 7)), before=4
    ) as retried:
        assert_same_rows(retried, [("c", 4), ("a", 7), ("a", 2)])


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], merge_every=3)
    table.upsert(
        spark.range(1_000_000).selectExpr(
            "sha1(string(id)) AS key", "int(id) AS value"
        ),
        0,
    )
    for batch_id in range(1, 8):
        table.upsert(make_key_value_df(spark, ("new", batch_id)), batch_id)
    row_counts = sorted(
        spark.read.parquet((folder / name).path).count()
        for name in folder.names("batch=")
    )
    assert row_counts == [1, 1, 1, 1_000_001]

    keys = [hashlib.sha1(str(row_id).encode()).hexdigest() for row_id in (5, 999_999)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matches = table.lookup(
            make_key_value_df(spark, *((key, None) for key in [*keys, "new"]))
        )
        assert sorted(row.value for row in matches.collect()) == [5, 7, 999_999]
    scan = matches._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.nodeName().startswith("Scan parquet")
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_snapshot_retains_previous_version_and_versions_from_earlier_runs(
    spark, folder, caplog
):
    caplog.set_level("INFO", "shoptally")
    SnapshotTable(folder, KEY_VALUE_SCHEMA).replace(
        make_key_value_df(spark, ("earlier run", 0))
    )
    table = SnapshotTable(folder, KEY_VALUE_SCHEMA)
    for version in (1, 2, 3):
        table.replace(make_key_value_df(spark, ("a", version)))
    assert collect_rows(table.read()) == [("a", 3)]
    assert collect_rows(table.read(before=3)) == [("a", 2)]
    assert collect_rows(table.read(before=2)) == [("earlier run", 0)]
    assert caplog.messages == [
        f"superseded and safe to delete: {folder.path}/batch=000000000000"
    ]


def test_load_replaces_only_affected_date_partitions(spark, folder):
    schema, (monday, tuesday) = "value INT, day DATE", (
        date(2025, 3, 3),
        date(2025, 3, 4),
    )
    table = DatePartitionedTable(folder, schema, "day")
    table.replace_dates(
        create_df(spark, [(1, monday), (2, tuesday), (3, tuesday)], schema), "first"
    )
    table.replace_dates(create_df(spark, [(4, tuesday)], schema), "second")
    assert_same_rows(table.read(), [(1, monday), (4, tuesday)])
    table.replace_dates(create_df(spark, [(5, tuesday)], schema), "third")
    assert_same_rows(
        DatePartitionedTable(folder, schema, "day").read(), [(1, monday), (5, tuesday)]
    )
    assert_same_rows(
        spark.read.parquet(folder.path).select("value"), [(1,), (4,), (5,)]
    )


def test_late_record_updates_its_partition_and_reload_is_idempotent(
    spark, folder, tmp_path
):
    def make_login(record_id, event_time):
        arrived_at = HISTORY_START.replace(day=3 + record_id)
        return {
            "record_id": record_id,
            "event_type": "login",
            "ts_text": event_time,
            "arrived_at": arrived_at,
        }

    records = [
        make_login(0, None),
        make_login(1, None),
        make_login(2, "2025-03-03T23:59:59"),
    ]
    events, activity = archive.read_history_tables(
        spark, write_archive(tmp_path, events_history=records)
    )
    table = loads.daily_table(folder)
    loads.load_daily_metrics(events.filter("record_id < 2"), activity, table, "first")
    unaffected_partition = table.date_folders()["2025-03-04"].path
    for _ in range(2):
        loads.load_daily_metrics(
            events.filter("record_id = 2"), activity, table, "second"
        )

    daily_metrics = table.read().select("metric_date", "records", "late_records")
    assert_same_rows(
        daily_metrics, [(date(2025, 3, 3), 2, 1), (date(2025, 3, 4), 1, 0)]
    )
    assert table.date_folders()["2025-03-04"].path == unaffected_partition


def test_backfill_counts_skipped_lines_and_preserves_other_partitions(spark, folder):
    def write_dump(name, *lines):
        Path((folder / name).create().path, "lines.json").write_text(
            "\n".join(lines), encoding="utf-8"
        )
        return folder / name

    def make_login(day_and_time):
        return f'{{"event_type": "login", "timestamp": "2025-04-{day_and_time}"}}'

    table = loads.window_table(folder / "table")
    empty_dump = write_dump("nothing")
    # The last three lines are intentionally invalid.
    first_dump = write_dump(
        "first",
        make_login("06T23:59:59"),
        make_login("07T00:00:00"),
        make_login("31T00:00:00"),
        "{",
        "{}",
    )
    assert loads.backfill_windows(first_dump, empty_dump, table) == 3
    second_dump = write_dump(
        "second", make_login("07T09:00:00"), make_login("07T09:00:09")
    )
    assert loads.backfill_windows(second_dump, write_dump("broken", "{"), table) == 1
    assert loads.backfill_windows(folder / "broken", empty_dump, table) == 1
    windows = table.read().select("window_date", "metric_value")
    assert_same_rows(windows, [(date(2025, 4, 6), 1.0), (date(2025, 4, 7), 2.0)])


def test_compaction_keeps_records_intact_and_is_idempotent(spark, archives, folder):
    activity = archive.activity(spark, archives["odd"])
    table = loads.compacted_table(folder)
    for _ in range(2):
        table.replace(loads.deduplicate_activity(activity))
    deduplicated = table.read().select(*activity.columns)
    assert (
        deduplicated.count()
        < activity.count()
        == table.read().agg(F.sum("copies")).first()[0]
    )
    assert deduplicated.exceptAll(activity).isEmpty()
    assert loads.deduplicate_activity(deduplicated).count() == deduplicated.count()


def test_take_over_commits_offsets_and_leaves_no_backlog(spark, archives, folder):
    commits = archive.table(spark, archives["odd"], "offset_commits")
    messages = archive.messages(spark, archives["odd"], *INPUT_TOPICS)
    new_commits = AppendTable(folder / "commits", commits.schema)
    first_output, second_output = (
        AppendTable(folder / name, offsets.GROUP_METRICS_SCHEMA)
        for name in ("first", "second")
    )
    offsets.take_over(commits, messages, first_output, new_commits, "first")
    assert (
        new_commits.read().count()
        == offsets.get_unread_offset_ranges(commits, messages).count()
    )
    offsets.take_over(
        commits.union(new_commits.read()),
        messages,
        second_output,
        new_commits,
        "second",
    )
    assert not first_output.read().isEmpty() and second_output.read().isEmpty()


def test_scratch_folder_is_under_shared_folder_and_removed_on_exit(spark):
    with scratch_folder(spark, "test") as scratch:
        assert scratch.path.startswith(spark.conf.get(SHARED_FOLDER_SETTING))
        assert materialize(spark.range(3), scratch).count() == 3
        assert scratch.exists()
    assert not scratch.exists()
