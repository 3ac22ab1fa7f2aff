"""The source interface for streaming jobs, shared by live brokers and replayed archives."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptally.session import settings

# Applied unless the session sets its own values: keep state off-heap with changelog checkpointing,
# merge session windows within each task so that a hot user does not overload one partition, and skip
# compression for cached micro-batches, which are short-lived.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class StreamSource(ABC):
    """Streams messages as (topic, partition_id, msg_offset, msg_key, msg_value, arrived_at).

    `disorder_seconds` bounds how far `arrived_at` can lag behind that of an earlier micro-batch.
    Jobs add this delay before closing a window or evicting state. A source that cannot guarantee
    the bound implements `unordered_arrivals`.
    """

    spark: SparkSession
    disorder_seconds: int = 0
    stop_when_caught_up: bool = True

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Return a stream of `topics`, starting from the earliest offsets."""

    @abstractmethod
    def run(self, *writers: DataStreamWriter) -> list[StreamingQuery]:
        """Run the `writers` concurrently, await termination and return the finished queries."""

    def ticks(self) -> DataFrame:
        """Return a stream that triggers periodic micro-batches, even when no messages arrive."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def heartbeats(self) -> DataFrame | None:
        """Return a stream of `arrived_at` values that advances time while idle, or None if unsupported."""
        return None

    def with_heartbeats(self, df: DataFrame, time_col: str) -> DataFrame:
        """Union `df` with the heartbeats, which populate only `time_col` and are flagged `is_heartbeat`."""
        df = df.withColumn("is_heartbeat", lit(False))
        heartbeats_df = self.heartbeats()
        if heartbeats_df is None:
            return df
        heartbeats_df = heartbeats_df.select(
            col("arrived_at").alias(time_col), lit(True).alias("is_heartbeat")
        )
        return df.unionByName(heartbeats_df, allowMissingColumns=True)

    def with_passing_time(self, df: DataFrame) -> DataFrame:
        """Union `df` with rows that advance the clock of `foreach_batch_with_state` while the source is idle."""
        return self.with_heartbeats(df, "arrived_at")

    def unordered_arrivals(self, *topics: str) -> DataFrame | None:
        """Return each message's position, `arrived_at` and `overdue_at`, or None if none can arrive late."""
        return None

    def read_by_arrival(self, *topics: str) -> DataFrame:
        """Read `topics` with a watermark on `arrived_at`. Every message advances it, even one the job ignores."""
        return self.watermarked(self.read(*topics), "arrived_at")

    def watermarked(
        self, df: DataFrame, time_col: str, delay_seconds: int = 0
    ) -> DataFrame:
        """Return `df` with a watermark on `time_col` that is also advanced by heartbeats."""
        delay = f"{delay_seconds + self.disorder_seconds} seconds"
        is_message = ~col("is_heartbeat")
        # The state schema must be stable, so make these nullable in every batch, not just those with a heartbeat.
        required_cols = [field.name for field in df.schema if not field.nullable]
        nullable_cols = {
            name: when(is_message, col(name))
            for name in required_cols
            if name != time_col
        }
        return (
            self.with_heartbeats(df, time_col)
            .withWatermark(time_col, delay)
            # observe() blocks predicate pushdown, so the watermark sees every row.
            .observe("clock", count_if("is_heartbeat").alias("heartbeats"))
            .filter(is_message)
            .withColumns(nullable_cols)
            .drop("is_heartbeat")
        )


@contextmanager
def started(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    overrides: Mapping[str, str],
) -> Iterator[list[StreamingQuery]]:
    """Start one query per writer with the given config overrides, and stop them all on exit."""
    defaults = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    queries = []
    try:
        with settings(spark, {**defaults, **overrides}):
            for writer in writers:
                queries.append(writer.start())
        yield queries
    finally:
        for query in queries:
            query.stop()


def run_concurrent_queries(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    overrides: Mapping[str, str],
) -> list[StreamingQuery]:
    """Run one query per writer until all terminate. If one fails, the others are stopped."""
    with started(spark, writers, overrides) as queries:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    return queries
