"""Exact quantiles of groups that are too large to sort in one task or to hold in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log1p,
    when,
)

from shoptally.operators import ordered
from shoptally.operators.joins import broadcast_or_salted_join
from shoptally.storage import materialize

# Bins grow by about 1.6% each, so a few thousand of them cover all 64-bit integers.
_BINS_PER_LOG_UNIT = 64


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    **count_conditions: Column
) -> DataFrame:
    """Return one row per group of non-null `keys`, with a column for each of the named `percentiles`.

    A quantile is the value at rank ceil(n * percentile / 100) among the n non-null values. A first
    pass builds a logarithmic histogram to find the bin containing each rank; only those bins are
    then sorted. The first pass also counts the rows matching each of the `count_conditions`.
    """
    magnitude = floor(log1p(F.abs(value_column)) * _BINS_PER_LOG_UNIT)
    binned = df.withColumn(
        "_bin", when(col(value_column) < 0, -magnitude).otherwise(magnitude)
    )
    histogram = materialize(
        binned.groupBy(*keys, "_bin").agg(
            count(value_column).alias("_rows"),
            *(count_if(cond).alias(name) for name, cond in count_conditions.items())
        )
    )
    candidates = (
        broadcast_or_salted_join(
            binned,
            materialize(_find_quantile_bins(histogram, keys, percentiles)),
            [*keys, "_bin"],
            [value_column],
        )
        .groupBy(*keys, "_percent", "_place", value_column)
        .agg(count("*").alias("_rows"))
    )
    quantiles = (
        ordered.with_running_aggregates(
            materialize(candidates),
            [*keys, "_percent"],
            [value_column],
            _upto=ordered.total("_rows"),
        )
        .filter("_upto >= _place")
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("_percent") == percentile, col(value_column))).alias(
                    name
                )
                for name, percentile in percentiles.items()
            )
        )
    )
    group_counts = histogram.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ["_rows", *count_conditions])
    )
    return group_counts.drop("_rows").join(quantiles, list(keys), "left")


def _find_quantile_bins(
    histogram: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """For each group and percentile, return the bin containing the quantile and its rank within that bin."""
    group_window = Window.partitionBy(*keys)
    return (
        histogram.withColumns(
            {
                "_all": F.sum("_rows").over(group_window),
                "_below": F.sum("_rows").over(group_window.orderBy("_bin"))
                - col("_rows"),
            }
        )
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("_place", expr("(_all * _percent + 99) DIV 100 - _below"))
        .filter("_place BETWEEN 1 AND _rows")
        .select(*keys, "_bin", "_percent", "_place")
    )
