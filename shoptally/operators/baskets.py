"""Compute exact item co-occurrence counts without generating every pair in each basket.

Only pairs that share at least two baskets are returned. Such a pair must co-occur in a basket that is
neither item's largest, so each item is first pruned from its largest basket. This empties an oversized
basket and drops all items that occur only once. The remaining baskets are split into chunks that are
joined in parallel. Pruning removes at most one shared basket per pair, which a final lookup recovers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shoptally.operators.joins import adaptive_join
from shoptally.storage import materialize


def find_item_pairs(basket_items_df: DataFrame, chunk_items: int = 256) -> DataFrame:
    """Return (item_a, item_b, baskets, lift) for item pairs that share at least two baskets.

    `basket_items_df` must have `basket` and `item` columns. Duplicate rows are ignored.
    """
    memberships_df = basket_items_df.select("basket", "item").distinct()
    basket_sizes_df = memberships_df.groupBy("basket").agg(count("*").alias("size"))
    # From here on, `basket` is a (size, basket) struct, so baskets compare by size first.
    memberships_df = materialize(
        adaptive_join(memberships_df, basket_sizes_df, ["basket"]).select(
            struct("size", "basket").alias("basket"), "item"
        )
    )
    item_stats_df = materialize(
        memberships_df.groupBy("item").agg(
            count("*").alias("support"), F.max("basket").alias("largest")
        )
    )
    pruned_df = memberships_df.join(item_stats_df, "item").filter("basket != largest")
    candidates_df = (
        _count_cooccurrences(pruned_df, chunk_items)
        .join(item_stats_df.toDF("item_a", "support_a", "largest_a"), "item_a")
        .join(item_stats_df.toDF("item_b", "support_b", "largest_b"), "item_b")
    )
    # Of the two items' largest baskets, only the smaller can contain both items.
    lookup_keys = {
        "basket": least("largest_a", "largest_b"),
        "item": expr("IF(largest_a < largest_b, item_b, item_a)"),
    }
    total_baskets = memberships_df.agg(count_distinct("basket")).scalar()
    expected_count = col("support_a") / total_baskets * col("support_b")
    return (
        candidates_df.withColumns(lookup_keys)
        .join(memberships_df.withColumn("found", lit(1)), ["basket", "item"], "left")
        .withColumn("baskets", col("meetings") + coalesce("found", lit(0)))
        .filter("baskets >= 2")
        .select(
            "item_a",
            "item_b",
            "baskets",
            (col("baskets") / expected_count).alias("lift"),
        )
    )


def _count_cooccurrences(memberships_df: DataFrame, chunk_items: int) -> DataFrame:
    chunk_id = pmod(xxhash64("item"), ceil(col("basket.size") / chunk_items))
    chunks_df = memberships_df.groupBy("basket", chunk_id.alias("chunk")).agg(
        collect_list("item").alias("items")
    )
    return (
        chunks_df.withColumn("partner", explode(sequence(lit(0), "chunk")))
        .join(chunks_df.toDF("basket", "partner", "others"), ["basket", "partner"])
        .select("chunk", "partner", "others", explode("items").alias("item"))
        .withColumn("other", explode("others"))
        .filter("partner < chunk OR item < other")
        .groupBy(
            least("item", "other").alias("item_a"),
            greatest("item", "other").alias("item_b"),
        )
        .agg(count("*").alias("meetings"))
    )
