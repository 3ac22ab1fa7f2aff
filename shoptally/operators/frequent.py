"""Find a column's most frequent values (heavy hitters) in a single pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

# This many counters per possible heavy hitter (1/share) bounds the count error to a tenth of the threshold.
_COUNTERS_PER_HEAVY_HITTER = 40
_MERGE_TASKS = 256


def estimate_frequent_values(df: DataFrame, share: float) -> DataFrame:
    """Return the values estimated to make up at least `share` of each string column's non-null rows.

    Each task builds a frequent-items sketch. Sketches are merged in two stages, so no single task
    has to merge the sketches from the entire cluster.
    """
    max_heavy_hitters = math.ceil(1 / share)
    max_items_tracked = max_heavy_hitters * _COUNTERS_PER_HEAVY_HITTER
    column_names = df.columns
    sketches_df = df.groupBy(
        pmod(spark_partition_id(), lit(_MERGE_TASKS)).alias("_task")
    ).agg(
        *(
            expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
            for name in column_names
        ),
        *(count(name).alias(f"{name}_rows") for name in column_names),
    )
    merge_exprs = (
        struct(
            lit(name).alias("field_name"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {2 * max_heavy_hitters}) AS top"
            ),
            F.sum(f"{name}_rows").alias("total_records"),
        )
        for name in column_names
    )
    # Group by a constant, since a global aggregate would try to merge zero sketches on empty input.
    return (
        sketches_df.groupBy(lit("all"))
        .agg(array(*merge_exprs).alias("fields"))
        .select(inline("fields"))
        .select(
            "field_name", inline("top").alias("field_value", "records"), "total_records"
        )
        .filter(
            isnotnull("field_value") & (col("records") >= col("total_records") * share)
        )
    )
