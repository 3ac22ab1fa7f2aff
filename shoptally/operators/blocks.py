"""Mitigate data skew by range-partitioning hot keys into ordered blocks for parallel processing.

A single event type or shared account can make up a third of all rows, and a window or join on that
key would send them all to one task. As in a distributed sort, split points come from a small sample.
The sample affects only load balancing: every row is assigned to a block regardless.
Split points use the full sort key, so even rows with the same timestamp can be split across blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode_outer,
    from_json,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from shoptally.functions.evaluation import with_pushdown_barrier
from shoptally.session import get_cluster_parallelism
from shoptally.storage import cached

BLOCK_COLUMN = "_block"

BLOCK_ROWS_SETTING = "spark.shoptally.minBlockRows"
DEFAULT_BLOCK_ROWS = 25_000
MAX_SPLIT_POINTS = 16_384
# Blocks are hash-partitioned across tasks, so balancing the load takes many blocks per task.
_BLOCKS_PER_TASK = 32
_MIN_BLOCKS = 8
_SAMPLES_PER_BLOCK = 8
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class BlockPartitioner:
    """Range partitioner that splits the hot keys of `df` into blocks by the `order` columns.

    The split points, at most `MAX_SPLIT_POINTS`, are embedded in the query plan as literals, so block
    assignment is deterministic across task retries.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        # Hash collisions are harmless: colliding keys just share their split points.
        self.key_hash = xxhash64(*keys, lit(0))
        self._place = struct(self.key_hash.alias("key_hash"), *order)
        sort_keys_df = df.select(self._place.alias("place"))
        split_points, hot_key_hashes = _choose_split_points(sort_keys_df)
        self._tree = _build_search_tree(
            split_points, sort_keys_df.schema["place"].dataType
        )
        self.any_hot = bool(split_points)
        self.is_hot = self.key_hash.isin(hot_key_hashes)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `BLOCK_COLUMN`: a block id that increases with the sort order for hot keys, and null otherwise."""
        if not self.any_hot:
            return df.withColumn(BLOCK_COLUMN, lit(None).cast("int"))
        keyed_df = df.withColumn("_place", self._place)
        return self._count_cuts(
            keyed_df, BLOCK_COLUMN, lambda split_point: split_point <= col("_place")
        ).drop("_place")

    def replicate(self, per_key_df: DataFrame) -> DataFrame:
        """Add `BLOCK_COLUMN` to a DataFrame with the same keys, replicating each hot key's row once per block."""
        df = self._count_cuts(
            per_key_df,
            "_first",
            lambda split_point: split_point.key_hash < self.key_hash,
        )
        df = self._count_cuts(
            df, "_last", lambda split_point: split_point.key_hash <= self.key_hash
        )
        return df.withColumn(
            BLOCK_COLUMN, explode_outer(sequence("_first", "_last"))
        ).drop("_first", "_last")

    def _count_cuts(
        self, df: DataFrame, output_col: str, precedes: Callable[[Column], Column]
    ) -> DataFrame:
        """Add `output_col` with the number of split points preceding each hot-key row, using binary search."""
        df = df.withColumn(output_col, when(self.is_hot, 0))
        for level in self._tree:
            goes_right = when(precedes(get(level, output_col)), 1).otherwise(0)
            df = df.withColumn(output_col, 2 * col(output_col) + goes_right)
        return df.withColumn(output_col, with_pushdown_barrier(col(output_col)))


def _choose_split_points(sort_keys_df: DataFrame) -> tuple[list[str], list[int]]:
    """Return the sorted split points as JSON strings, and the hashes of the keys they split."""
    spark = sort_keys_df.sparkSession
    block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    max_samples = (
        min(MAX_SPLIT_POINTS, _BLOCKS_PER_TASK * get_cluster_parallelism(spark))
        * _SAMPLES_PER_BLOCK
    )
    row_number = F.row_number().over(
        Window.partitionBy("place.key_hash").orderBy("place")
    )
    split_points = transform(
        sort_array(collect_list("place")),
        lambda split_point: to_json(split_point, _JSON_TIMESTAMP_OPTIONS),
    )
    with cached(
        sort_keys_df.sample(min(1.0, _SAMPLES_PER_BLOCK / block_rows), seed=1)
    ) as sample_df:
        sample_size = sample_df.count()
        # Small inputs do not benefit from splitting.
        if sample_size < _MIN_BLOCKS * _SAMPLES_PER_BLOCK:
            return [], []
        return (
            sample_df.sample(min(1.0, max_samples / sample_size), seed=2)
            .limit(max_samples)
            .withColumn("number", row_number)
            .filter(col("number") % _SAMPLES_PER_BLOCK == 0)
            .agg(split_points, collect_set("place.key_hash"))
            .first()
        )


def _build_search_tree(
    split_points: list[str], sort_key_type: DataType
) -> list[Column]:
    """Build a binary search tree as one constant array per level, so Spark's generated code can traverse it."""
    strides = [1 << bit for bit in reversed(range(len(split_points).bit_length()))]
    levels = (",".join(split_points[stride - 1 :: 2 * stride]) for stride in strides)
    return [
        from_json(lit(f"[{level}]"), ArrayType(sort_key_type), _JSON_TIMESTAMP_OPTIONS)
        for level in levels
    ]
