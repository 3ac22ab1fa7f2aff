"""Deduplicate messages redelivered by producer retries.

Message IDs are random and can collide, so duplicates are identified by their full key and value.
Unlike with `dropDuplicatesWithinWatermark`, each duplicate extends the deduplication window.
The first occurrence is emitted in the micro-batch in which it arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptally.functions import times
from shoptally.operators import ordered
from shoptally.schemas import (
    ACTIVITY_TOPIC,
    MESSAGE_ORDER,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
)
from shoptally.sinks.topics import Sink
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder
from shoptally.streaming.batches import (
    StatefulBatch,
    TableJob,
    foreach_batch_with_state,
)

RETRY_WINDOW_SECONDS = 10 * times.MINUTE


def drop_retries_writer(
    source: StreamSource, state: Folder, cleaned: Sink, topic: str = ACTIVITY_TOPIC
) -> DataStreamWriter:
    """Emit each message unchanged unless a duplicate arrived in the preceding `RETRY_WINDOW_SECONDS`.

    State holds only the digest and latest arrival time of each recent payload.
    """

    def process_batch(batch: StatefulBatch) -> DataFrame:
        occurrences = ordered.with_running_aggregates(
            batch.rows,
            ["digest"],
            MESSAGE_ORDER,
            last_copy=ordered.running_max("arrived_at", exclusive=True),
        )
        is_first = isnull("last_copy") | (_expires_at("last_copy") < col("arrived_at"))
        deduplicated_df = occurrences.filter(isnotnull("msg_offset") & is_first)
        cleaned.append(deduplicated_df.drop("digest", "last_copy"), batch.number)

        unexpired_df = batch.rows.filter(_expires_at("arrived_at") >= batch.clock)
        return unexpired_df.groupBy("digest").agg(
            F.max("arrived_at").alias("arrived_at")
        )

    messages = source.read(topic).withColumn("digest", _digest("msg_key", "msg_value"))
    return foreach_batch_with_state(
        messages,
        state,
        process_batch,
        "digest BINARY, arrived_at TIMESTAMP",
        source.disorder_seconds,
    )


def _expires_at(arrival_col: str) -> Column:
    return times.add_seconds(arrival_col, RETRY_WINDOW_SECONDS)


def _digest(*columns: str) -> Column:
    """Hash the columns with SHA-256. Length prefixes disambiguate field boundaries and null vs. empty strings."""
    lengths = (coalesce(octet_length(column), lit(-1)) for column in columns)
    return unhex(sha2(concat_ws(":", *lengths, *columns), 256))


DROP_RETRIES_JOB = TableJob(
    "drop-retries", [ACTIVITY_TOPIC], drop_retries_writer, MESSAGE_SCHEMA
)


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity messages deduplicated over a ten-minute retry window."""
    return DROP_RETRIES_JOB.replay(spark, data_dir).select(
        *POSITION_COLUMNS, "msg_key", "arrived_at"
    )
