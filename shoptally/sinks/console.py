"""Console sink that writes to each task's stdout."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from shoptally.sinks.tables import write_with_counts, write_noop


class ConsoleLog:
    """Sink that prints the string `columns` of every row, one per line, from the task processing the row.

    Output goes to the terminal in local mode and to the executor logs on a cluster. `emit` is called
    once per Arrow batch with the lines for all of its rows.
    """

    def __init__(
        self, *columns: str, emit: Callable[[str], None] = partial(print, flush=True)
    ):
        self._columns = columns
        self._emit = emit

    def append(
        self, df: DataFrame, label: int | str, *count_conditions: Column
    ) -> list[int]:
        emit = self._emit

        def emit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                emit("\n".join(batch.column(0).to_pylist()))
            yield from ()

        def write(observed_df: DataFrame) -> None:
            write_noop(
                observed_df.select(concat_ws("\n", *self._columns)).mapInArrow(
                    emit_batches, "none STRING"
                )
            )

        return write_with_counts(df, count_conditions, write)
