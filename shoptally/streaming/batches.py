"""`foreachBatch` writers that process each micro-batch with batch DataFrame code.

Aggregates, windows and sessions use Spark's state store. Logic that depends on record order would
need a stateful Python function, which processes all rows of a key in one task. Such jobs instead
store the few rows needed by the next batch in a *carryover* table, and apply the skew-safe batch
operators to the union of the carryover and the new rows.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from shoptally.functions.times import add_seconds
from shoptally.operators.parsing import may_be_of_type, may_contribute_to_metrics
from shoptally.schemas import INPUT_TOPICS, POSITION_SCHEMA
from shoptally.sinks.tables import AppendTable, SnapshotTable
from shoptally.sinks.topics import Sink
from shoptally.sources.replay import Replay, replay_topics
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder, cached, create_work_folder

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], object]


def foreach_batch(
    df: DataFrame,
    state: Folder,
    handler: BatchHandler,
    mode: str = "append",
    arrivals: DataFrame | None = None,
) -> DataStreamWriter:
    """Build a writer that calls `handler(batch_df, batch_id)` for each micro-batch.

    The `state` folder holds the checkpoint and determines the query name. For a watermarked stream,
    pass the source's `unordered_arrivals` as `arrivals`. Messages that Spark may have dropped as late
    are then recorded in the `late_messages_table`.
    """
    if arrivals is not None:
        df = df.unionByName(
            arrivals.select(struct("*").alias("_arrival")), allowMissingColumns=True
        )
        handler = _with_late_message_tracking(handler, state)
    writer = df.writeStream.queryName("/".join(state.path.split("/")[-2:])).outputMode(
        mode
    )
    return writer.foreachBatch(handler).option(
        "checkpointLocation", (state / "checkpoint").path
    )


def late_messages_table(state: Folder) -> AppendTable:
    """Return the table of messages that arrived behind the watermark and may be missing from their windows."""
    return AppendTable(
        state / "overdue", f"topic STRING, {POSITION_SCHEMA}, arrived_at TIMESTAMP"
    )


def _with_late_message_tracking(handler: BatchHandler, state: Folder) -> BatchHandler:
    clock_table = SnapshotTable(state / "clock", "micros BIGINT")
    late_table = late_messages_table(state)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(batch_df.filter("_arrival IS NULL").drop("_arrival"), batch_id)
            arrivals_df = batch_df.filter("_arrival IS NOT NULL").select("_arrival.*")
            deadline = unix_micros("overdue_at")
            min_deadline, max_arrival = arrivals_df.agg(
                F.min(deadline), F.max(unix_micros("arrived_at"))
            ).first()
            if max_arrival is None:
                return
            prev_clock = clock_table.read(before=batch_id).first()
            if prev_clock and min_deadline <= prev_clock.micros:
                (count,) = late_table.append(
                    arrivals_df.filter(deadline <= prev_clock.micros),
                    batch_id,
                    lit(True),
                )
                logger.warning(
                    "%d messages came behind the watermark; see %s",
                    count,
                    late_table.folder.path,
                )
            if not prev_clock or max_arrival > prev_clock.micros:
                clock_table.replace(
                    batch_df.sparkSession.range(
                        max_arrival, max_arrival + 1, numPartitions=1
                    ).toDF("micros"),
                    batch_id,
                )

    return process_batch


@dataclass(frozen=True)
class StatefulBatch:
    """A micro-batch together with the rows carried over from earlier batches.

    `clock` is a lower bound on arrival times in later batches. `cache` persists a DataFrame until the
    batch completes.
    """

    number: int
    new: DataFrame
    carried: DataFrame
    clock: Column
    cache: Callable[[DataFrame], DataFrame]

    @property
    def rows(self) -> DataFrame:
        """The union of new and carryover rows. Carryover rows have nulls in columns that were not stored."""
        return self.new.unionByName(self.carried, allowMissingColumns=True)


def carryover_table(state: Folder, schema: str) -> SnapshotTable:
    return SnapshotTable(state / "carried", schema)


def foreach_batch_with_state(
    df: DataFrame,
    state: Folder,
    handler: Callable[[StatefulBatch], DataFrame],
    carryover_schema: str,
    disorder_seconds: int = 0,
    clock: str = "arrived_at",
    arrivals: DataFrame | None = None,
) -> DataStreamWriter:
    """Build a writer that calls `handler` per micro-batch to write output and return the rows to carry over.

    Carryover rows are versioned by batch ID, so a retried batch starts from the same state. The batch
    time is the maximum of column `clock`. A batch with no messages has caught up and uses `idle_at`.
    """
    table = carryover_table(state, carryover_schema)
    batch_time = coalesce(
        *(F.max(unix_micros(name)) for name in (clock, "idle_at") if name in df.columns)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:

            def cache(result_df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(result_df))

            new_df = cache(batch_df)
            latest_micros = new_df.agg(batch_time).first()[0]
            if latest_micros is not None:
                watermark = add_seconds(
                    timestamp_micros(lit(latest_micros)), -disorder_seconds
                )
                carryover_df = handler(
                    StatefulBatch(
                        batch_id, new_df, table.read(before=batch_id), watermark, cache
                    )
                )
                table.replace(carryover_df, batch_id)

    return foreach_batch(df, state, process_batch, arrivals=arrivals)


def replay_for_metrics(
    spark: SparkSession, data_dir: str, **options
) -> AbstractContextManager[Replay]:
    """Call `replay_topics` on both topics, for a job that reads only events and purchases."""
    return replay_topics(
        spark,
        data_dir,
        *INPUT_TOPICS,
        needs_payload=may_contribute_to_metrics(),
        **options,
    )


@dataclass(frozen=True)
class TableJob:
    """A streaming job over `topics` whose `writer(source, state, output)` emits rows matching `schema`.

    If `types` lists the message types the job reads, a replay skips copying the payloads of other types.
    """

    name: str
    topics: Sequence[str]
    writer: Callable[[StreamSource, Folder, Sink], DataStreamWriter]
    schema: str
    types: Sequence[str] = ()

    def run(self, source: StreamSource, folder: Folder) -> DataFrame:
        """Append to a table under `folder` until the source is exhausted, and return its contents."""
        output_table = AppendTable(folder / "output", self.schema)
        source.run(self.writer(source, folder, output_table))
        return output_table.read()

    def replay(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run the job over the archived topics in a new work folder."""
        needs_payload = may_be_of_type(*self.types) if self.types else None
        with replay_topics(
            spark, data_dir, *self.topics, needs_payload=needs_payload
        ) as source:
            return self.run(source, create_work_folder(spark, self.name))
