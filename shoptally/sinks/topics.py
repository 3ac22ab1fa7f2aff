"""Topic sinks backed by Kafka, or by a table when no broker is available."""

import operator
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    format_string,
    lit,
    spark_partition_id,
)

from shoptally.operators import ordered
from shoptally.schemas import MESSAGE_SCHEMA, RECORD_ORDER
from shoptally.sinks.tables import AppendTable, write_with_counts
from shoptally.storage import Folder, scratch_folder

# Producer settings: wait for acks from all replicas, retry three times, batch messages for 10 ms.
DELIVERY_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3", "kafka.linger.ms": "10"}

WRITE_ERRORS = (PySparkException, Py4JJavaError, OSError)


class Sink(Protocol):
    """Sink that fully consumes each batch it receives. A retried batch reuses the same label."""

    def append(
        self, df: DataFrame, label: int | str, *count_conditions: Column
    ) -> list[int]:
        """Write a batch and return the number of stored rows matching each of `count_conditions`."""


class PartialWriteError(OSError):
    """A write failed after some rows had been acknowledged. `counts` holds the `append` counts for those rows."""

    def __init__(self, counts: list[int]):
        super().__init__("only part of the messages were acknowledged")
        self.counts = counts


def folder_topic(folder: Folder) -> AppendTable:
    """Return a table-backed topic for unkeyed messages that stores each batch exactly once."""
    return AppendTable(folder, "msg_value STRING")


class KeyedFolderTopic(AppendTable):
    """Table-backed topic for keyed records. Like a broker, it assigns sequential offsets per partition.

    Records with a non-null `rejection_reason` are dropped.
    """

    def __init__(self, folder: Folder, rejection_reason: Column | None = None):
        super().__init__(folder, f"topic STRING, record_id BIGINT, {MESSAGE_SCHEMA}")
        self.refusal = lit(None) if rejection_reason is None else rejection_reason

    def append(
        self, df: DataFrame, label: int | str, *count_conditions: Column
    ) -> list[int]:
        """Append a batch, raising if `label` exists: unlike a streaming retry, it may hold different records."""
        if self.holds(label):
            raise FileExistsError(
                f"{self.folder.path} already holds a batch named {label}"
            )
        max_offsets = (
            {}
            if self.is_empty()
            else dict(self.read().groupBy("partition_id").max("msg_offset").collect())
        )
        offset_map = create_map(
            *(lit(value) for entry in max_offsets.items() for value in entry)
        )
        last_offset = coalesce(
            offset_map.cast("map<long, long>")[col("partition_id")], lit(-1)
        )
        accepted_df = df.filter(self.refusal.isNull())
        numbered_df = ordered.with_running_aggregates(
            accepted_df, ["partition_id"], RECORD_ORDER, number=ordered.count()
        )
        return super().append(
            numbered_df.withColumn("msg_offset", last_offset + col("number")),
            label,
            *count_conditions,
        )


@dataclass
class KafkaTopic:
    """Sink for an existing Kafka topic. Delivery is at least once: a retried batch is sent again.

    Kafka preserves order only within one producer, so each key must have one producer at a time.
    Keyed records are therefore sent in arrival order, in sequential slices of about `slice_rows`
    rows. This also bounds the number of rows a task has to sort.
    """

    bootstrap_servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    slice_rows: int = 5_000_000

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **DELIVERY_OPTIONS,
            **self.options,
        }

    def send(self, records_df: DataFrame) -> None:
        """Write records through the Kafka connector, blocking until the broker has acknowledged them all."""
        records_df.write.format("kafka").options(**self.writer_options()).save()

    def append(
        self, df: DataFrame, label: int | str, *count_conditions: Column
    ) -> list[int]:
        def send_with_counts(messages_df: DataFrame) -> list[int]:
            return write_with_counts(
                messages_df,
                count_conditions,
                lambda observed_df: self.send(to_kafka_records(observed_df)),
            )

        if "msg_key" not in df.columns:
            return send_with_counts(df)
        df = df.select(*RECORD_ORDER, "partition_id", "msg_key", "msg_value")
        spark = df.sparkSession
        counts = [0] * len(count_conditions)
        shuffle_key = coalesce("msg_key", col("record_id").cast("string"))
        with scratch_folder(spark, "slices") as staging_folder:
            sliced_df = df.repartitionByRange(
                df.count() // self.slice_rows + 1, *RECORD_ORDER
            )
            slice_id = format_string("%09d", spark_partition_id())
            sliced_df.withColumn("slice", slice_id).write.parquet(
                staging_folder.path, partitionBy="slice"
            )
            for slice_name in staging_folder.names("slice="):
                messages_df = spark.read.schema(df.schema).parquet(
                    (staging_folder / slice_name).path
                )
                try:
                    slice_counts = send_with_counts(
                        messages_df.repartition(shuffle_key).sortWithinPartitions(
                            *RECORD_ORDER
                        )
                    )
                except WRITE_ERRORS as error:
                    raise PartialWriteError(counts) from error
                counts = list(map(operator.add, counts, slice_counts))
        return counts


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka connector's write schema."""
    value = col("msg_value").cast("binary").alias("value")
    if "msg_key" not in messages_df.columns:
        return messages_df.select(value)
    key = col("msg_key").cast("binary").alias("key")
    return messages_df.select(
        key, value, col("partition_id").cast("int").alias("partition")
    )
