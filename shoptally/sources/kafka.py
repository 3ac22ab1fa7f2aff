"""Streaming source for live Kafka topics. Requires Spark's `spark-sql-kafka-0-10` package."""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, least, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptally.functions.times import add_seconds
from shoptally.schemas import MESSAGE_ORDER
from shoptally.session import allow_duplicate_json_keys
from shoptally.sources.stream import StreamSource, run_concurrent_queries

MAX_MESSAGES_PER_BATCH = 10_000_000
MAX_OUT_OF_ORDER_SECONDS = 5

# The `timestampType` of a record whose timestamp was set by the broker rather than the producer.
_LOG_APPEND_TIME = 1


@dataclass
class KafkaSource(StreamSource):
    """Kafka source that starts from the earliest offset and resumes from the checkpoint after a restart.

    Each topic gets its own consumer groups, prefixed with `group_prefix`, and contributes at most
    `batch_messages` to a micro-batch. `options` are passed through to the connector. Partitions advance
    unevenly while a job catches up: raise the out-of-order tolerance, `disorder_seconds`, to cover that.
    """

    spark: SparkSession
    bootstrap_servers: str
    group_prefix: str = "shoptally"
    disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS
    trigger_seconds: int = 1
    stop_when_caught_up: bool = False
    batch_messages: int = MAX_MESSAGES_PER_BATCH
    options: dict[str, str] = field(default_factory=dict)
    _streams: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def reader_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "groupIdPrefix": consumer_group(self.group_prefix, topic),
            "maxOffsetsPerTrigger": str(self.batch_messages),
            **self.options,
        }

    def records(self, topic: str) -> DataFrame:
        """Return the raw record stream from the Kafka connector."""
        return (
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(topic))
            .load()
        )

    def read(self, *topics: str) -> DataFrame:
        """Read `topics`, reusing one stream per topic so all reads in a micro-batch see the same messages."""
        allow_duplicate_json_keys(self.spark)
        for topic in set(topics) - self._streams.keys():
            self._streams[topic] = from_kafka_records(self.records(topic))
        return reduce(DataFrame.unionByName, (self._streams[topic] for topic in topics))

    def with_passing_time(self, df: DataFrame) -> DataFrame:
        heartbeats_df = self.ticks().select(current_timestamp().alias("idle_at"))
        return df.unionByName(heartbeats_df, allowMissingColumns=True)

    def unordered_arrivals(self, *topics: str) -> DataFrame:
        overdue_at = add_seconds("arrived_at", self.disorder_seconds).alias(
            "overdue_at"
        )
        return self.read(*topics).select("topic", *MESSAGE_ORDER, overdue_at)

    def run(self, *writers: DataStreamWriter) -> list[StreamingQuery]:
        if self.stop_when_caught_up:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{self.trigger_seconds} seconds"}
        return run_concurrent_queries(
            self.spark, [writer.trigger(**trigger) for writer in writers], {}
        )


def consumer_group(prefix: str, topic: str) -> str:
    return f"{prefix}-{topic}-consumer"


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the archived topic schema, decoding keys and values as UTF-8.

    Unless a topic uses `LogAppendTime`, its timestamps come from the producers. These are capped at the
    current time so that one producer's clock skew cannot close all windows early.
    """
    timestamp = col("timestamp")
    is_log_append_time = col("timestampType") == _LOG_APPEND_TIME
    return records_df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        when(is_log_append_time, timestamp)
        .otherwise(least(timestamp, current_timestamp()))
        .alias("arrived_at"),
        "topic",
    )
