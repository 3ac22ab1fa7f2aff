"""A source that uses processing time instead of broker timestamps."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptally.schemas import WINDOW_SECONDS
from shoptally.sources.stream import StreamSource


class WallClockSource(StreamSource):
    """Wraps another source and sets each message's `arrived_at` to the processing time.

    Every trigger emits a heartbeat that advances the watermark, so windows close on time on an idle
    topic. Spark checkpoints each micro-batch's timestamp, so a retried batch gets the same value.
    """

    def __init__(self, source: StreamSource, window_seconds: int = WINDOW_SECONDS):
        self.spark = source.spark
        self._messages = source
        self._window_seconds = window_seconds

    def read(self, *topics: str) -> DataFrame:
        return self._messages.read(*topics).withColumn(
            "arrived_at", current_timestamp()
        )

    def heartbeats(self) -> DataFrame:
        return self._messages.ticks().select(current_timestamp().alias("arrived_at"))

    def run(self, *writers: DataStreamWriter) -> list[StreamingQuery]:
        """Run the `writers`. For a bounded source, wait for the last window to end and rerun to flush it."""
        finished_queries = self._messages.run(*writers)
        if not self._messages.stop_when_caught_up:
            return finished_queries
        time.sleep(self._window_seconds - time.time() % self._window_seconds)
        return finished_queries + self._messages.run(*writers)
