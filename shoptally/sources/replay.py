"""Replay archived tables as a stream to reprocess them with the live streaming jobs.

Table rows are unordered. Order-independent jobs read them in place. For all other jobs, the rows are
first staged into at least two *steps*: consecutive arrival-time ranges, each spanning many files. The
last step ends with a far-future heartbeat, which advances the watermark and closes any open windows.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from shoptally.functions.times import epoch_micros
from shoptally.session import get_cluster_parallelism
from shoptally.sources import archive
from shoptally.sources.stream import StreamSource, run_concurrent_queries, started
from shoptally.storage import OwnedFolder, scratch_folder

MIN_STEPS_SETTING = "spark.shoptally.replay.minSteps"
END_OF_INPUT = datetime(9000, 1, 1, tzinfo=UTC)

# Ensures that state is saved and restored even when replaying a small archive.
_MIN_ORDERED_STEPS = 2
_MAX_ROWS_PER_TASK = 2_000_000
_MIN_ROWS_PER_FILE = 5_000
_MIN_ROWS_PER_STATE_PARTITION = 20_000
# Above this many steps, having every task write to every step would produce too many small files.
_MAX_STEPS_WITHOUT_SHUFFLE = 8

# On a mounted file system, Hadoop's default rename spawns a process per file. That file system also
# maintains its own checksums.
_MOUNTED_FILE_SYSTEM_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class Replay(StreamSource):
    """A bounded stream with micro-batches of about `rows_per_step` rows and working files in `folder`."""

    def __init__(self, folder: OwnedFolder, rows_per_step: float):
        self.spark = folder.spark
        self._ticks = folder / "ticks"
        self._step_rows = rows_per_step

    def ticks(self) -> DataFrame:
        """Return a stream that emits one row per call to `run`."""
        return self.spark.readStream.schema("id BIGINT").parquet(
            self._ticks.create().path
        )

    def _tasks(self, min_rows_per_task: int) -> int:
        """Return the number of tasks to split a step across."""
        usable_cores = min(
            self.spark.sparkContext.defaultParallelism,
            self._step_rows / min_rows_per_task,
        )
        return math.ceil(max(1, usable_cores, self._step_rows / _MAX_ROWS_PER_TASK))

    def _tick(self) -> None:
        if self._ticks.exists():
            self.spark.range(1, numPartitions=1).write.mode("append").parquet(
                self._ticks.path
            )

    def _settings(self) -> dict[str, str]:
        return {
            "spark.sql.shuffle.partitions": str(
                self._tasks(_MIN_ROWS_PER_STATE_PARTITION)
            ),
            **(_MOUNTED_FILE_SYSTEM_SETTINGS if self._ticks.scheme == "file" else {}),
        }


class DirectReplay(Replay):
    """Replays per-topic file `streams` in place, without staging a copy."""

    def __init__(
        self,
        streams: Mapping[str, DataFrame],
        folder: OwnedFolder,
        rows_per_step: float,
    ):
        super().__init__(folder, rows_per_step)
        self._streams = streams

    def read(self, *topics: str) -> DataFrame:
        return reduce(DataFrame.unionByName, (self._streams[topic] for topic in topics))

    def run(self, *writers: DataStreamWriter) -> list[StreamingQuery]:
        self._tick()
        return run_concurrent_queries(
            self.spark,
            [writer.trigger(availableNow=True) for writer in writers],
            self._settings(),
        )


class SteppedReplay(Replay):
    """Replays `rows` in micro-batches ordered by column `by`, starting a new one at each of the `boundaries`.

    While the job runs, steps are moved into its input folder one at a time. `run` also returns at each
    timestamp in `pauses`, and the next call resumes from there.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        folder: OwnedFolder,
        boundaries: Iterable[int],
        by: str = "arrived_at",
        pauses: Sequence[datetime] = (),
        options: Mapping[str, str] | None = None,
    ):
        self._cuts = sorted({*boundaries, *map(epoch_micros, pauses)})
        self._steps_before_pause = {
            self._cuts.index(epoch_micros(pause)) + 1 for pause in pauses
        }

        super().__init__(folder, row_count / (len(self._cuts) + 1))
        self._staged = folder / "staged"
        self._inbox = (folder / "inbox").create()
        self._released = 0
        # Topics and heartbeats are views of a single stream, so a query sees each step atomically.
        reader = self.spark.readStream.schema(
            self._stage(_with_sort_key(rows, by))
        ).options(**options or {})
        self._stream = reader.parquet(self._inbox.path, recursiveFileLookup=True)

    def read(self, *topics: str) -> DataFrame:
        """Return the stream filtered to `topics`, or all rows if no topic is given."""
        messages_df = self._stream.filter("_ends_at IS NULL").drop("_ends_at")
        return messages_df.filter(col("topic").isin(*topics)) if topics else messages_df

    def heartbeats(self) -> DataFrame:
        return self._stream.filter("_ends_at IS NOT NULL").selectExpr(
            "_ends_at AS arrived_at"
        )

    def run(self, *writers: DataStreamWriter) -> list[StreamingQuery]:
        self._tick()
        should_continue = self._release()
        with started(self.spark, writers, self._settings()) as queries:
            while True:
                for query in queries:
                    query.processAllAvailable()
                if not should_continue:
                    return queries
                should_continue = self._release()

    def _release(self) -> bool:
        """Move the next step into the input folder and return whether the run continues after it."""
        step_folder = self._staged / f"step={self._released}"
        if step_folder.exists():
            step_folder.move_to(self._inbox / str(self._released))
        self._released += 1
        return (
            self._released <= len(self._cuts)
            and self._released not in self._steps_before_pause
        )

    def _stage(self, keyed_df: DataFrame) -> StructType:
        when_clauses = "".join(
            f"WHEN _place < {boundary} THEN {step} "
            for step, boundary in enumerate(self._cuts)
        )
        step = (
            expr(f"CASE {when_clauses}ELSE {len(self._cuts)} END")
            if self._cuts
            else lit(0)
        )
        heartbeat_cols = {"_ends_at": lit(END_OF_INPUT), "step": lit(len(self._cuts))}
        heartbeat_df = (
            self.spark.range(1, numPartitions=1).withColumns(heartbeat_cols).drop("id")
        )
        df = (
            keyed_df.withColumn("step", step)
            .drop("_place")
            .unionByName(heartbeat_df, allowMissingColumns=True)
        )
        if len(self._cuts) >= _MAX_STEPS_WITHOUT_SHUFFLE:
            df = df.hint("rebalance", "step")
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, self._step_rows / self._tasks(_MIN_ROWS_PER_FILE)
        )
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_file)
        ).partitionBy("step")
        writer.parquet(self._staged.path)
        return df.drop("step").schema


@contextmanager
def replay_rows(
    rows: DataFrame,
    min_steps: int = _MIN_ORDERED_STEPS,
    pauses: Sequence[datetime] = (),
) -> Iterator[SteppedReplay]:
    """Replay arbitrary `rows` as a stream. The staged copy is deleted on exit."""
    spark, row_count = rows.sparkSession, rows.count()
    with scratch_folder(spark, "replay") as folder:
        boundaries = _compute_step_boundaries(
            rows, "arrived_at", _compute_step_count(spark, row_count, min_steps)
        )
        yield SteppedReplay(rows, row_count, folder, boundaries, pauses=pauses)


@contextmanager
def replay_topics(
    spark: SparkSession,
    data_dir: str,
    *topics: str,
    min_steps: int = 1,
    by: str | None = "arrived_at",
    pauses: Sequence[datetime] = (),
    needs_payload: Column | None = None,
) -> Iterator[Replay]:
    """Replay archived topics as a stream, in micro-batches sized for the cluster's parallelism.

    Batches are ordered by column `by`; pass None if the job needs neither ordering nor heartbeats.
    Messages that do not match `needs_payload` may have a null key and value.
    """
    layouts = archive.read_topic_layouts(spark, data_dir, *topics)
    row_count = sum(layout.total for layout in layouts.values())
    step_count = _compute_step_count(
        spark, row_count, max(min_steps, _MIN_ORDERED_STEPS) if by else min_steps
    )

    def read_in_place(topic: str) -> DataFrame:
        stream_df = archive.read_message_stream(
            spark, data_dir, topic, layouts[topic].files // step_count
        )
        return layouts[topic].spread(stream_df)

    with scratch_folder(spark, "replay") as folder:
        if (
            not by
            and not pauses
            and all(layout.files >= step_count for layout in layouts.values())
        ):
            yield DirectReplay(
                {topic: read_in_place(topic) for topic in topics},
                folder,
                row_count / step_count,
            )
            return
        df = archive.messages(spark, data_dir, *topics)
        if needs_payload is not None:
            df = df.withColumns(
                {
                    name: when(needs_payload, col(name))
                    for name in ("msg_key", "msg_value")
                }
            )
        by = by or "arrived_at"
        yield SteppedReplay(
            df,
            row_count,
            folder,
            _compute_step_boundaries(df, by, step_count),
            by,
            pauses,
        )


def _with_sort_key(rows: DataFrame, by: str) -> DataFrame:
    is_timestamp = isinstance(rows.schema[by].dataType, TimestampType)
    return rows.withColumn("_place", unix_micros(by) if is_timestamp else col(by))


def _compute_step_boundaries(rows: DataFrame, by: str, step_count: int) -> list[int]:
    probs = [step / step_count for step in range(1, step_count)]
    return (
        list(
            map(
                int,
                _with_sort_key(rows, by).approxQuantile(
                    "_place", probs, 0.1 / step_count
                ),
            )
        )
        if probs
        else []
    )


def _compute_step_count(spark: SparkSession, row_count: int, min_steps: int) -> int:
    required_steps = math.ceil(
        row_count / (_MAX_ROWS_PER_TASK * get_cluster_parallelism(spark))
    )
    return max(min_steps, required_steps, int(spark.conf.get(MIN_STEPS_SETTING, "1")))
