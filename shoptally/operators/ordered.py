"""Order-dependent aggregations per key that stay parallel under heavy key skew.

`with_running_aggregates` replaces running sums, `lag`, `lead` and as-of joins; `fold_by_key` reduces
each key with any associative function. Both operate on the blocks of `shoptally.operators.blocks`
and then merge the blocks of a hot key using one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    floor,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    reduce,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptally.functions import money
from shoptally.operators.blocks import BLOCK_COLUMN, BlockPartitioner

Combine = Callable[[Column, Column], Column]

_FOLD_CHUNK_ROWS = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over ordered rows. Ignores nulls, and is null until it sees a non-null value."""

    value: Column | str
    accumulate: Callable[[Column | str], Column]
    combine: Combine
    exclusive: bool
    order_matters: bool = False

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        return self.accumulate(value).over(window)

    def summary(self, sort_key: Column, descending: bool) -> Column:
        """Return the aggregate expression for the running value at the end of a block."""
        if not self.order_matters:
            return self.accumulate(self.value)
        last_by = min_by if descending else max_by
        return last_by(self.value, when(isnotnull(self.value), sort_key))


class _RunningAmount(RunningAggregate):
    def over(self, value: Column | str, window: WindowSpec) -> Column:
        return money.total(value, window)


def total(value: Column | str, exclusive: bool = False) -> RunningAggregate:
    """Return a running sum; `exclusive` excludes the current row."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b), exclusive)


def spend(amount: Column | str) -> RunningAggregate:
    """Return a running sum of `money` amounts."""
    return _RunningAmount(amount, money.total, money.add, exclusive=False)


def count() -> RunningAggregate:
    """Return a running row count that includes the current row."""
    return total(lit(1))


def running_max(value: Column | str, exclusive: bool = False) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(value, F.max, greatest, exclusive)


def latest(value: Column | str, exclusive: bool = False) -> RunningAggregate:
    """Forward-fill the last non-null value."""
    return RunningAggregate(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda a, b: coalesce(b, a),
        exclusive,
        True,
    )


def previous_value(value: Column | str) -> RunningAggregate:
    """Return the previous row's value, like `lag`. Nulls are skipped, so wrap nullable values in a struct."""
    return latest(value, exclusive=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running `aggregates` partitioned by `keys` and sorted by `order`, with nulls sorting lowest.

    The input is shuffled once but scanned up to three times, so cache or materialize it if it
    is expensive to compute.
    """
    partitioner = BlockPartitioner(df, keys, order)
    direction = desc if descending else asc
    # Lead with a hash: Spark sorts fastest when the first column's prefix bytes differ, which is rare for IDs.
    block_hash = xxhash64(partitioner.key_hash, BLOCK_COLUMN)
    block_window = Window.partitionBy(block_hash, *keys, BLOCK_COLUMN).orderBy(
        *map(direction, order)
    )
    partial_columns = {
        name: agg.over(agg.value, _so_far(block_window, agg.exclusive))
        for name, agg in aggregates.items()
    }
    partial_results = partitioner.assign(df).withColumns(partial_columns)
    if not partitioner.any_hot:
        return partial_results.drop(BLOCK_COLUMN)

    # One row per block of a hot key, so at most 2 * `MAX_SPLIT_POINTS` rows are broadcast.
    block_id = struct(*keys, BLOCK_COLUMN)
    sort_key = struct(*order)
    summary_aggs = (
        agg.summary(sort_key, descending).alias(name)
        for name, agg in aggregates.items()
    )
    summaries = (
        partitioner.assign(df.filter(partitioner.is_hot))
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(first(partitioner.key_hash).alias("_hash"), *summary_aggs)
    )
    preceding_blocks = _so_far(
        Window.partitionBy("_hash", *keys).orderBy(direction(BLOCK_COLUMN)),
        exclusive=True,
    )
    initial_state = struct(
        *(
            agg.over(name, preceding_blocks).alias(name)
            for name, agg in aggregates.items()
        )
    )
    initial_states = summaries.select(
        block_id.alias("_id"), initial_state.alias("_opening")
    )
    merged_columns = {
        name: agg.combine(col("_opening")[name], col(name))
        for name, agg in aggregates.items()
    }
    return (
        partial_results.withColumn("_id", block_id)
        .join(broadcast(initial_states), "_id", "left")
        .withColumns(merged_columns)
        .drop("_id", "_opening", BLOCK_COLUMN)
    )


def _so_far(window: WindowSpec, exclusive: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    combine: Combine,
) -> DataFrame:
    """Reduce `value_column` to one row per key with `combine(earlier, later)`.

    `combine` must be associative but need not be commutative. Values are reduced per chunk, then
    per block, then per key, so a key's rows are never all collected into one array.
    """
    value_type = df.schema[value_column].dataType.simpleString()
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    result = (
        BlockPartitioner(df, keys, order)
        .assign(df)
        .withColumn("_row", row_number().over(block_window))
        .withColumn("_chunk", floor(col("_row") / _FOLD_CHUNK_ROWS))
    )
    values = col("_parts")[value_column]
    folded = reduce(
        F.slice(values, 2, size(values)),
        values[0].cast(value_type),
        lambda acc, x: combine(acc, x).cast(value_type),
    )
    for group_by, sort_key in (
        ([BLOCK_COLUMN, "_chunk"], "_row"),
        ([BLOCK_COLUMN], "_chunk"),
        ([], BLOCK_COLUMN),
    ):
        result = (
            result.groupBy(*keys, *group_by)
            .agg(
                sort_array(collect_list(struct(sort_key, value_column))).alias("_parts")
            )
            .select(*keys, *group_by, folded.alias(value_column))
        )
    return result
