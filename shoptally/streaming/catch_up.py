"""Process an archived backlog in bounded batches, recording progress per source and partition."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    current_timestamp,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptally.functions.messages import running_result_message
from shoptally.operators import metrics, ordered
from shoptally.schemas import ACTIVITY_TOPIC, EVENTS_TOPIC, METRIC_KEY, RESULTS_TOPIC
from shoptally.sinks.tables import AppendTable, KeyedTable
from shoptally.sinks.topics import Sink, folder_topic
from shoptally.sources import archive
from shoptally.sources.kafka import consumer_group
from shoptally.sources.replay import SteppedReplay
from shoptally.storage import Folder, cached, scratch_folder, create_work_folder
from shoptally.streaming.batches import foreach_batch

logger = logging.getLogger(__name__)

# Source names used in progress reports.
SOURCE_NAMES = {EVENTS_TOPIC: "UserEventsSource", ACTIVITY_TOPIC: "UserActivitySource"}


@dataclass(frozen=True)
class CatchUpSettings:
    """Configuration for a catch-up run.

    `batch_bound` is the maximum number of messages per partition per batch. It defaults to a quarter of
    the topic's largest partition. `parallelism` is the number of tasks that parse a batch, and `options`
    are passed to the stream reader.
    """

    job_name: str = "catch-up"
    group_prefix: str = "shop"
    parallelism: int | None = None
    batch_bound: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def progress_table(folder: Folder) -> AppendTable:
    schema = """
        job_name STRING, source_name STRING, group_id STRING, batch_no INT, partition_id BIGINT,
        first_offset BIGINT, next_offset BIGINT, messages BIGINT, backlog BIGINT, counted BIGINT
    """
    return AppendTable(folder / "progress", schema)


def catch_up(
    messages_df: DataFrame, folder: Folder, sink: Sink, settings: CatchUpSettings
) -> list[StreamingQuery]:
    """Stream the messages of both topics from their earliest offsets into the running totals.

    Each topic runs as a separate query, named after the job and the source. Every batch writes the new
    values of its updated keys to `sink` and its consumed offsets to the `progress_table` under `folder`,
    which must not contain an earlier run.
    """
    if not progress_table(folder).is_empty():
        raise FileExistsError(
            f"{folder.path} holds an earlier run, whose messages would count twice"
        )
    # Collects only one row per topic partition.
    counts = messages_df.groupBy("topic", "partition_id").count().collect()
    sizes = {
        topic: {row.partition_id: row["count"] for row in counts if row.topic == topic}
        for topic in SOURCE_NAMES
    }
    max_sizes = {
        topic: max(partition_sizes.values(), default=1)
        for topic, partition_sizes in sizes.items()
    }
    limits = {
        topic: settings.batch_bound or math.ceil(size / 4)
        for topic, size in max_sizes.items()
    }
    step_count = max(
        math.ceil(max_sizes[topic] / limit) for topic, limit in limits.items()
    )

    numbered_df = ordered.with_running_aggregates(
        messages_df, ["topic", "partition_id"], ["msg_offset"], number=ordered.count()
    )
    limit = when(col("topic") == EVENTS_TOPIC, limits[EVENTS_TOPIC]).otherwise(
        limits[ACTIVITY_TOPIC]
    )
    batched_df = numbered_df.withColumn("batch_no", ceil(col("number") / limit))
    with scratch_folder(folder.spark, "backlog") as staging:
        row_count = sum(row["count"] for row in counts)
        boundaries = range(2, step_count + 1)
        source = SteppedReplay(
            batched_df,
            row_count,
            staging,
            boundaries,
            by="batch_no",
            options=settings.options,
        )
        return source.run(
            *(
                _writer(source.read(topic), topic, sizes[topic], folder, sink, settings)
                for topic in SOURCE_NAMES
            )
        )


def _writer(
    df: DataFrame,
    topic: str,
    partition_sizes: Mapping[int, int],
    folder: Folder,
    sink: Sink,
    settings: CatchUpSettings,
) -> DataStreamWriter:
    state = folder / settings.job_name / SOURCE_NAMES[topic]
    totals_table = KeyedTable(state / "totals", metrics.TOTALS_SCHEMA, METRIC_KEY)
    metadata_cols = {
        "job_name": lit(settings.job_name),
        "source_name": lit(SOURCE_NAMES[topic]),
        "group_id": lit(consumer_group(settings.group_prefix, topic)),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{topic}-{batch_id}"
        empty_df = batch_df.limit(0)
        input_dfs = (
            (batch_df, empty_df) if topic == EVENTS_TOPIC else (empty_df, batch_df)
        )
        totals_df = metrics.totals(
            metrics.message_contributions(*input_dfs, "partition_id"), "partition_id"
        )
        with totals_table.added_to(totals_df, before=batch_id) as combined_df, cached(
            metrics.merge_totals(combined_df)
        ) as updates_df:
            timestamped_df = updates_df.withColumn("updated_at", current_timestamp())
            sink.append(
                timestamped_df.select(running_result_message().alias("msg_value")),
                label,
            )
            totals_table.upsert(updates_df, batch_id)
            progress_table(folder).append(
                _summarize_batch_progress(
                    batch_df, totals_df, partition_sizes
                ).withColumns(metadata_cols),
                label,
            )
        logger.info(
            "%s: %s has finished batch %d",
            settings.job_name,
            SOURCE_NAMES[topic],
            batch_id + 1,
        )

    return foreach_batch(
        df.repartition(settings.parallelism) if settings.parallelism else df,
        state,
        process_batch,
    )


def _summarize_batch_progress(
    batch_df: DataFrame, totals_df: DataFrame, partition_sizes: Mapping[int, int]
) -> DataFrame:
    size_map = create_map(
        *(lit(value) for pair in partition_sizes.items() for value in pair)
    ).cast("map<long, long>")
    return (
        batch_df.select("partition_id", "batch_no", "msg_offset", "number")
        .unionByName(
            totals_df.select("partition_id", "records"), allowMissingColumns=True
        )
        .groupBy("partition_id")
        .agg(
            F.max("batch_no").alias("batch_no"),
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            count("msg_offset").alias("messages"),
            (size_map[col("partition_id")] - F.max("number")).alias("backlog"),
            coalesce(F.sum("records"), lit(0)).alias("counted"),
        )
    )


def configured_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both topics in four batches each, and return the progress per batch and partition."""
    work_folder = create_work_folder(spark, "catch-up")
    backlog_df = archive.messages(spark, data_dir, *SOURCE_NAMES)
    catch_up(
        backlog_df,
        work_folder,
        folder_topic(work_folder / RESULTS_TOPIC),
        CatchUpSettings(),
    )
    return progress_table(work_folder).read()
