"""Jobs that maintain stored tables: daily metrics, backfilled windows and the compacted archive."""

import itertools
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from shoptally.functions import money, times
from shoptally.operators import history, metrics, parsing
from shoptally.schemas import (
    ARCHIVE_TABLES,
    METRIC_KEY,
    RECORD_ORDER,
    WINDOW_RESULT_SCHEMA,
    WINDOW_SECONDS,
)
from shoptally.sinks.tables import DatePartitionedTable, SnapshotTable
from shoptally.sources import archive
from shoptally.sources.json_lines import read_json_lines
from shoptally.storage import Folder, cached, create_work_folder

logger = logging.getLogger(__name__)

# Arrival-time cutoffs that split the history into incremental loads.
LOAD_BOUNDARIES = (datetime(2025, 3, 17, tzinfo=UTC), datetime(2025, 3, 31, tzinfo=UTC))


def daily_table(folder: Folder) -> DatePartitionedTable:
    schema = f"""
        metric_date DATE, metric STRING, metric_key STRING,
        records BIGINT, spend {money.MONEY_TYPE}, late_records BIGINT
    """
    return DatePartitionedTable(folder, schema, "metric_date")


def load_daily_metrics(
    events: DataFrame, activity: DataFrame, table: DatePartitionedTable, load_id: str
) -> None:
    """Merge an increment of the history into the daily metrics by event date.

    Only the affected date partitions are read and rewritten. An already applied `load_id` is skipped.
    """
    if load_id in table.loads():
        return
    contributions = metrics.build_history_contributions(
        events,
        activity,
        history.event_date_or_arrival_date().alias("metric_date"),
        "arrived_at",
    )
    is_late = times.utc_date("arrived_at") > col("metric_date")
    with cached(
        metrics.totals(contributions, "metric_date", late_records=count_if(is_late))
    ) as increment:
        # Safe to collect: one row per calendar day, regardless of data volume.
        affected_dates = (
            increment.select(col("metric_date").cast("string")).distinct().collect()
        )
        count_aggs = (F.sum(name).alias(name) for name in ("records", "late_records"))
        merged = (
            increment.unionByName(
                table.read(dates=[date for (date,) in affected_dates])
            )
            .groupBy("metric_date", *METRIC_KEY)
            .agg(*count_aggs, money.total("spend").alias("spend"))
        )
        table.replace_dates(merged, load_id)


def window_table(folder: Folder) -> DatePartitionedTable:
    return DatePartitionedTable(
        folder, f"{WINDOW_RESULT_SCHEMA}, window_date DATE", "window_date"
    )


def backfill_windows(
    event_dump: Folder, activity_dump: Folder, table: DatePartitionedTable
) -> int:
    """Recompute both metrics in 10-second event-time windows from topic dumps.

    Overwrites the date partitions of `table` that the dumps cover. Returns the number of lines
    skipped for being malformed or having no valid event time.
    """
    events = _parse_dump_with_event_time(event_dump, "event_type")
    activity = _parse_dump_with_event_time(
        activity_dump,
        "user_id",
        "activity_type",
        details=parsing.PRODUCT_DETAILS_SCHEMA,
    )
    # Keep lines without an event time so the same aggregation counts them, under a null window end.
    purchases = activity.filter("activity_type = 'purchase' OR event_time IS NULL")
    purchases = purchases.withColumn("amount", parsing.declared_amount())
    contributions = metrics.build_contributions(events, purchases, "event_time")
    window_end = times.window_end("event_time", WINDOW_SECONDS).alias("updated_at")
    # Partition by event date, since the window end may fall on the next midnight.
    window_date = times.utc_date("event_time").alias("window_date")
    with cached(metrics.totals(contributions, window_end, window_date)) as totals:
        valid_windows = totals.filter("updated_at IS NOT NULL")
        table.replace_dates(
            valid_windows.select("*", metrics.metric_value()), "backfill"
        )
        skipped_count = (
            totals.filter("updated_at IS NULL").agg(F.sum("records")).first()[0] or 0
        )
    logger.info("backfill skipped %d lines", skipped_count)
    return skipped_count


def _parse_dump_with_event_time(
    dump: Folder, *text_fields: str, **object_schemas: str
) -> DataFrame:
    lines = read_json_lines(dump)
    return parsing.with_event_time(
        parsing.decode(lines, "timestamp", *text_fields, **object_schemas)
    )


def compacted_table(folder: Folder) -> SnapshotTable:
    extra_columns = "copies BIGINT, last_arrived_at TIMESTAMP, arrival_date DATE"
    return SnapshotTable(
        folder, f"{ARCHIVE_TABLES['activity_history']}, {extra_columns}", "arrival_date"
    )


def deduplicate_activity(activity: DataFrame) -> DataFrame:
    """Keep the earliest record per payload, with its number of `copies` and latest arrival time.

    Uses an aggregate instead of a window: partial aggregation reduces duplicates to one row per task.
    """
    header_columns = ("activity_id", "activity_type", "user_id", "ts_text")
    detail_fields = activity.schema["details"].dataType.names
    sort_key = struct(*RECORD_ORDER, "has_details")
    return (
        activity.select(
            *header_columns,
            "details.*",
            isnotnull("details").alias("has_details"),
            *RECORD_ORDER,
        )
        .groupBy(*header_columns, *detail_fields)
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("copies"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .select(
            "first.record_id",
            *header_columns,
            when(col("first.has_details"), struct(*detail_fields)).alias("details"),
            "first.arrived_at",
            "copies",
            "last_arrived_at",
            times.utc_date("first.arrived_at").alias("arrival_date"),
        )
    )


def daily_metrics_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both daily metrics from three incremental loads, merging late records into earlier days."""
    table = daily_table(create_work_folder(spark, "daily-metrics"))
    events, activity = archive.read_history_tables(spark, data_dir)
    for load_index, (start, end) in enumerate(
        itertools.pairwise([None, *LOAD_BOUNDARIES, None])
    ):
        arrival_filter = history.arrived_between(start, end)
        load_daily_metrics(
            events.filter(arrival_filter),
            activity.filter(arrival_filter),
            table,
            f"load{load_index}",
        )
    return table.read().select(
        "metric_date", *METRIC_KEY, metrics.metric_value(), "late_records"
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the activity history and return the retained records."""
    table = compacted_table(create_work_folder(spark, "compacted"))
    table.replace(deduplicate_activity(archive.activity(spark, data_dir)))
    return table.read().select("record_id", "arrival_date", "copies", "last_arrived_at")
