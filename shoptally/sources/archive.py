"""Readers for the Parquet archive, a folder with one `<table>.parquet` file or directory per table."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit

from shoptally.schemas import (
    ACTIVITY_TOPIC,
    ARCHIVE_TABLES,
    EVENTS_TOPIC,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
)
from shoptally.session import allow_duplicate_json_keys

_TOPIC_TABLES = {EVENTS_TOPIC: "events_topic", ACTIVITY_TOPIC: "activity_topic"}

# Below this threshold, task startup overhead exceeds the parsing time.
_MIN_MESSAGES_PER_TASK = 7_500


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids opening files for schema inference."""
    return spark.read.schema(ARCHIVE_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read the raw messages of `topics`, adding the topic name as a `topic` column."""
    allow_duplicate_json_keys(spark)
    topic_dfs = (
        table(spark, data_dir, _TOPIC_TABLES[topic]).withColumn("topic", lit(topic))
        for topic in topics
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def read_message_stream(
    spark: SparkSession, data_dir: str, topic: str, files_per_batch: int
) -> DataFrame:
    """Stream one topic's files with the same schema as `messages`. Order is not guaranteed."""
    allow_duplicate_json_keys(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{_TOPIC_TABLES[topic]}.parque[t]").withColumn(
        "topic", lit(topic)
    )


class TopicLayout(NamedTuple):
    """A topic's total message count, message count in its largest input split, and file count."""

    total: int = 0
    largest_split: int = 0
    files: int = 0

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition `df` if the largest input split has over twice the average messages per task.

        A Parquet row group cannot be split, and parsing a message costs far more than shuffling it.
        """
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(num_cores, self.total // _MIN_MESSAGES_PER_TASK)
        is_skewed = self.largest_split * num_tasks > 2 * self.total
        return df.repartition(num_tasks, *POSITION_COLUMNS) if is_skewed else df


def read_topic_layouts(
    spark: SparkSession, data_dir: str, *topics: str
) -> dict[str, TopicLayout]:
    """Return the layout of each topic, reading only the Parquet footers."""

    def count_rows_per_split(topic: str) -> DataFrame:
        split_key = (
            col("_metadata.file_path").alias("file"),
            "_metadata.file_block_start",
        )
        split_counts_df = (
            table(spark, data_dir, _TOPIC_TABLES[topic]).groupBy(*split_key).count()
        )
        return split_counts_df.withColumn("topic", lit(topic))

    splits_by_topic = reduce(
        DataFrame.union, map(count_rows_per_split, topics)
    ).groupBy("topic")
    topic_stats = splits_by_topic.agg(
        F.sum("count"), F.max("count"), approx_count_distinct("file")
    ).collect()
    return dict.fromkeys(topics, TopicLayout()) | {
        topic: TopicLayout(*stats) for topic, *stats in topic_stats
    }


def read_balanced_messages(
    spark: SparkSession, data_dir: str, *topics: str
) -> DataFrame:
    """Read `messages`, repartitioning any topic whose skewed input splits would leave most cores idle."""
    layouts = read_topic_layouts(spark, data_dir, *topics)
    topic_dfs = (
        layout.spread(messages(spark, data_dir, topic))
        for topic, layout in layouts.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed history of logins, logouts and page views."""
    return table(spark, data_dir, "events_history")


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed history of clicks, searches, cart changes and purchases."""
    return table(spark, data_dir, "activity_history")


def read_history_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the event and activity history tables."""
    return events(spark, data_dir), activity(spark, data_dir)
