"""Topic offsets: resuming from consumer group commits, consumer lag and offset gaps in partitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    desc,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    row_number,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from shoptally.operators import metrics, ordered
from shoptally.operators.joins import broadcast_or_salted_join
from shoptally.schemas import (
    ACTIVITY_TOPIC,
    ARCHIVE_TABLES,
    EVENTS_TOPIC,
    INPUT_TOPICS,
    METRIC_KEY,
)
from shoptally.sinks.tables import AppendTable
from shoptally.sinks.topics import Sink
from shoptally.sources import archive
from shoptally.storage import materialize, create_work_folder

GROUP_METRICS_SCHEMA = (
    "group_id STRING, metric STRING, metric_key STRING, metric_value DOUBLE"
)

_PARTITION_COLUMNS = ["topic", "partition_id"]


def get_unread_offset_ranges(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return `start_offset` and `end_offset` for each consumer group and each partition of its topics.

    The latest commit is used even if an earlier one was higher, which means the group has rewound.
    A partition without a commit is read from its earliest offset.
    """
    partition_bounds = messages.groupBy(*_PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("earliest"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )
    latest_commits = commits.groupBy("group_id", *_PARTITION_COLUMNS).agg(
        F.max(struct("committed_at", "next_offset"))["next_offset"].alias("saved")
    )
    return (
        partition_bounds.join(
            latest_commits.select("group_id", "topic").distinct(), "topic"
        )
        .join(latest_commits, ["group_id", *_PARTITION_COLUMNS], "left")
        .select(
            "group_id",
            *_PARTITION_COLUMNS,
            coalesce("saved", "earliest").alias("start_offset"),
            "end_offset",
        )
    )


def take_over(
    commits: DataFrame,
    messages: DataFrame,
    results_sink: Sink,
    commits_sink: Sink,
    label: str,
) -> None:
    """Write both metrics for each consumer group's unread messages, and only then commit its offsets."""
    offset_ranges = materialize(get_unread_offset_ranges(commits, messages))
    min_offsets = offset_ranges.groupBy(*_PARTITION_COLUMNS).agg(
        F.min("start_offset").alias("first")
    )
    # Parse each message once for all groups, and skip messages that no group needs.
    unread = broadcast_or_salted_join(
        messages, min_offsets, _PARTITION_COLUMNS, ["msg_offset"]
    ).filter("msg_offset >= first")
    contributions = metrics.message_contributions(
        unread.filter(col("topic") == EVENTS_TOPIC),
        unread.filter(col("topic") == ACTIVITY_TOPIC),
        *_PARTITION_COLUMNS,
        "msg_offset",
    )
    group_contributions = broadcast_or_salted_join(
        contributions, offset_ranges, _PARTITION_COLUMNS, ["msg_offset"]
    ).filter("msg_offset >= start_offset")
    totals = metrics.totals(group_contributions, "group_id")
    results_sink.append(
        totals.select("group_id", *METRIC_KEY, metrics.metric_value()), label
    )

    new_commits = offset_ranges.select(
        "group_id",
        *_PARTITION_COLUMNS,
        greatest("start_offset", "end_offset").alias("next_offset"),
        current_timestamp().alias("committed_at"),
    )
    commits_sink.append(new_commits, label)


def compute_commit_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each distinct commit with its partition's end offset at the time, its lag and a `rewound` flag."""
    commits = ordered.with_running_aggregates(
        commits.distinct(),
        ["group_id", *_PARTITION_COLUMNS],
        ["committed_at", "next_offset"],
        offset_before=ordered.previous_value("next_offset"),
    )
    arrivals = messages.select(
        *_PARTITION_COLUMNS, col("arrived_at").alias("committed_at"), "msg_offset"
    )
    # Messages have a null group_id, so they sort before commits with the same timestamp.
    timeline = ordered.with_running_aggregates(
        arrivals.unionByName(materialize(commits), allowMissingColumns=True),
        _PARTITION_COLUMNS,
        ["committed_at", "group_id", "msg_offset"],
        end_offset=ordered.running_max(col("msg_offset") + 1),
    )
    return timeline.filter("group_id IS NOT NULL").selectExpr(
        "group_id",
        *_PARTITION_COLUMNS,
        "committed_at",
        "next_offset",
        "end_offset",
        "greatest(end_offset - next_offset, 0) AS offset_lag",
        "coalesce(next_offset < offset_before, false) AS rewound",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, offset range, gap count and largest gap.

    Offsets are packed into 64-bit bitmaps before the shuffle, so only one row per 64 offsets is sorted.
    """
    bitmaps = messages.groupBy(
        *_PARTITION_COLUMNS, shiftright("msg_offset", 6).alias("word")
    ).agg(
        expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("bits"),
        count("*").alias("messages"),
        F.min("msg_offset").alias("low"),
        F.max("msg_offset").alias("high"),
    )
    bitmaps = ordered.with_running_aggregates(
        materialize(bitmaps),
        _PARTITION_COLUMNS,
        ["word"],
        high_before=ordered.previous_value("high"),
    )
    bit_string = expr("IF(messages > high - low, '', btrim(bin(bits), '0'))")
    inner_gap_sizes = transform(split(bit_string, "1+"), lambda zeros: length(zeros))
    gap_sizes = concat(array(col("low") - col("high_before") - 1), inner_gap_sizes)
    return (
        bitmaps.withColumn("holes", F.filter(gap_sizes, lambda gap_size: gap_size > 0))
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("low").alias("first_offset"),
            F.max("high").alias("last_offset"),
            F.sum(size("holes")).alias("gaps"),
            coalesce(F.max(array_max("holes")), lit(0)).alias("largest_gap"),
        )
    )


def compute_key_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's null-key count and its most frequent key."""
    has_key = isnotnull("msg_key")
    # Spark applies the top-1 limit within each task before the shuffle, so no task sorts all keys of a partition.
    frequency_window = Window.partitionBy(*_PARTITION_COLUMNS, has_key).orderBy(
        desc("count"), "msg_key"
    )
    return (
        messages.groupBy(*_PARTITION_COLUMNS, "msg_key")
        .count()
        .withColumn("place", row_number().over(frequency_window))
        .filter("place = 1")
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.sum(when(has_key, 0).otherwise(col("count"))).alias("null_keys"),
            F.max("msg_key").alias("top_key"),
            F.sum(when(has_key, col("count")).otherwise(0)).alias("top_key_messages"),
        )
    )


def resume_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both metrics per consumer group over exactly the messages it has not yet consumed."""
    work_folder = create_work_folder(spark, "take-over")
    results_table = AppendTable(work_folder / "results", GROUP_METRICS_SCHEMA)
    take_over(
        archive.table(spark, data_dir, "offset_commits"),
        archive.messages(spark, data_dir, *INPUT_TOPICS),
        results_table,
        AppendTable(work_folder / "commits", ARCHIVE_TABLES["offset_commits"]),
        label="take-over",
    )
    return results_table.read()


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag at every commit and flag offset rewinds."""
    commits = archive.table(spark, data_dir, "offset_commits")
    return compute_commit_lag(commits, archive.messages(spark, data_dir, *INPUT_TOPICS))


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and key skew for every topic partition."""
    messages = archive.messages(spark, data_dir, *INPUT_TOPICS)
    return find_offset_gaps(messages).join(
        compute_key_skew(messages), _PARTITION_COLUMNS
    )
