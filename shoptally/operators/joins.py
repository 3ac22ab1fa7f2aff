"""Skew-tolerant joins of a large DataFrame to a lookup table; one key may hold a third of the rows.

Join keys must have the same types on both sides. All joins are null-safe: null keys match each other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shoptally.operators.blocks import BLOCK_COLUMN, BlockPartitioner

MOST_BROADCAST_ROWS = 500_000


def adaptive_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can either broadcast or split skewed partitions.

    Skew join optimization applies only if both sides come directly from a shuffle, which is not true of
    a lookup just grouped by the join keys. The null-safe comparison forces a separate shuffle for it.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in lookup_keys.items()
    ]
    return df.join(lookup.withColumnsRenamed(lookup_keys), conditions, how).drop(
        *lookup_keys.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted by `salt_columns`. Detecting hot keys takes an extra scan of `df`."""
    partitioner = BlockPartitioner(df, keys, salt_columns)
    if not partitioner.any_hot:
        return adaptive_join(df, lookup, keys, how)
    return adaptive_join(
        partitioner.assign(df),
        partitioner.replicate(lookup),
        [*keys, BLOCK_COLUMN],
        how,
    ).drop(BLOCK_COLUMN)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast a narrow, materialized `lookup` if it is within the row limit; otherwise salt the join."""
    if lookup.count() <= MOST_BROADCAST_ROWS:
        return adaptive_join(df, broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, salt_columns, how)
