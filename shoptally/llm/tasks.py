"""Helpers for running corpus operators on Spark's Python workers and joining results back to documents."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shoptally.operators.joins import MOST_BROADCAST_ROWS

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays derived from one chunk of text fit in a core's cache.
CHUNK_BYTES = 1 << 18
# A task holds about five copies of its batch across on-heap, off-heap and Python memory.
_BATCH_BYTES = 3 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Add this checkout to the workers' PYTHONPATH and set a small Arrow batch size unless one is configured.

    Spark reads both settings at execution time, so they are not restored.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, str(Path(__file__).parents[2])])
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain lists of columns."""
    configure_workers(rows.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused and would otherwise retain their peak memory through all later stages.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, schema)


def map_texts(
    func: Callable[..., Iterable],
    result_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply `func` as an Arrow UDF that produces one value per text.

    `func` receives a list of texts (nulls become empty strings) and one parallel list per extra column.
    Each call gets a bounded number of string bytes, or a single oversized row.
    """
    configure_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        string_columns = (
            column for column in columns if column.type == columns[0].type
        )
        results = (
            func(*(column[rows].to_pylist() for column in columns))
            for rows in iter_chunks(*string_columns)
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return process_batch(sanitize_text(text), *extra_columns)


def sanitize_text(text: Column) -> Column:
    """Make text safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def iter_chunks(*text_columns: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `size` bytes across `text_columns`. An oversized row gets its own slice."""
    end_offsets = np.cumsum(
        sum(pc.binary_length(column).to_numpy() + 1 for column in text_columns),
        dtype=np.int64,
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, start_offset + size, "right"))
        )
        yield slice(start, stop)
        start = stop


def packed_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    _, offsets, data = (large_binary := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the cumulative sums of `values` with a leading zero."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), dtype)
    np.cumsum(values, axis=0, dtype=dtype, out=sums[1:])
    return sums


def create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow, avoiding the extra Python worker pool that a plain list needs."""
    return spark.createDataFrame(
        pa.Table.from_struct_array(
            pa.array(rows, to_arrow_type(DataType.fromDDL(schema)))
        )
    )


def broadcast_if_few(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if its row count is within the broadcast limit.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return (
        broadcast(lookup_df) if lookup_df.count() <= MOST_BROADCAST_ROWS else lookup_df
    )


def text_hash(docs: DataFrame) -> Column:
    """Hash the text to distinguish documents with a duplicate or null `doc_id`."""
    return xxhash64(docs["text"]).alias("text_hash")


def join_documents(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `lookup_df` on `doc_id` (null-safe) and `text_hash`, regardless of their other columns."""
    join_condition = docs["doc_id"].cast("long").eqNullSafe(lookup_df["doc_id"]) & (
        text_hash(docs) == lookup_df["text_hash"]
    )
    return docs.join(lookup_df, join_condition, how)
