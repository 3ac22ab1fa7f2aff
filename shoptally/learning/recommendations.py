"""Product recommendations from add-to-cart and purchase events.

Non-negative matrix factorisation models the interactions with a few latent factors (the `taste`
column), each with a weight for every user and product. A user-product score is the maximum, over all
factors, of the user weight times the product weight. A user's top unseen products must therefore rank
highly in some factor, so they can be found by joining on rank instead of scoring the whole catalogue.
"""

from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from shoptally.learning.holdout import HOLDOUT_START, report_metrics
from shoptally.operators import history, ordered
from shoptally.operators.joins import adaptive_join, broadcast_or_salted_join
from shoptally.sinks.tables import SnapshotTable
from shoptally.sources import archive
from shoptally.storage import Folder, materialize, create_work_folder

TOP_K = 10
NUM_FACTORS = 12
MAX_USERS_PER_ITEM = 100_000

_INTERACTIONS_PER_BLOCK = 250_000


def recommendation_table(folder: Folder) -> SnapshotTable:
    return SnapshotTable(folder, "user_id STRING, place INT, product STRING")


def get_interactions(
    activity: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return distinct (user_id, product) pairs for cart adds and purchases that arrived in the given period."""
    return (
        activity.filter(history.arrived_between(start, end))
        .filter("activity_type IN ('add_to_cart', 'purchase')")
        .select("user_id", "details.product")
        .dropna()
        .distinct()
    )


def fit_latent_factors(
    interactions: DataFrame,
    tastes: int = NUM_FACTORS,
    users_per_item: int = MAX_USERS_PER_ITEM,
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on materialized interactions and return the user and product factors.

    The schemas are (user_id, products, taste, weight) and (product, users, taste, weight).

    ALS gathers all users of an item in one task, so to limit skew each product is salted into one item per
    `users_per_item` users. Weights are nearly linear in the users, so a product's item weights are summed.
    """
    users = materialize(
        interactions.groupBy("user_id").agg(count("*").alias("products"))
    )
    users = materialize(
        ordered.with_running_aggregates(users, [], ["user_id"], user=ordered.count())
    )
    products = materialize(
        interactions.groupBy("product").agg(count("*").alias("users"))
    )
    num_salts = ceil(col("users") / users_per_item)
    products = materialize(
        ordered.with_running_aggregates(
            products, [], ["product"], last_item=ordered.total(num_salts)
        )
    )

    indexed = adaptive_join(
        adaptive_join(interactions, users, ["user_id"]), products, ["product"]
    )
    salted_item_id = col("last_item") - pmod(xxhash64("user_id", "product"), num_salts)
    # These hyperparameters gave the most hits on the last training week when fitted on the preceding weeks.
    als = ALS(
        rank=tastes,
        maxIter=6,
        regParam=0.3,
        implicitPrefs=True,
        alpha=3,
        nonnegative=True,
        seed=1,
    )
    als.setNumBlocks(2 + interactions.count() // _INTERACTIONS_PER_BLOCK)
    model = als.fit(
        indexed.select("user", salted_item_id.alias("item"), lit(1.0).alias("rating"))
    )

    # Round the weights because their last digits depend on task completion order.
    weights = posexplode(
        transform("features", lambda weight: F.round(weight, 4))
    ).alias("taste", "weight")
    user_factors = users.join(model.userFactors, col("user") == col("id")).select(
        "user_id", "products", weights
    )
    product_factors = (
        products.withColumn(
            "id", explode(sequence(col("last_item") - num_salts + 1, "last_item"))
        )
        .join(model.itemFactors, "id")
        .select("product", "users", weights)
        .groupBy("product", "users", "taste")
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize(user_factors), materialize(product_factors)


def recommend_products(
    interactions: DataFrame,
    user_factors: DataFrame,
    product_factors: DataFrame,
    top_k: int = TOP_K,
) -> DataFrame:
    """Return each user's `top_k` products not already in their `interactions`, breaking ties by popularity."""
    ranking = ordered.with_running_aggregates(
        product_factors,
        ["taste"],
        ["weight", "users", "product"],
        descending=True,
        rank=ordered.count(),
    ).withColumnRenamed("weight", "product_weight")
    # Always include factor 0 so that users whose weights are all zero still get candidates.
    user_ranks = user_factors.filter("weight > 0 OR taste = 0").withColumn(
        "rank", explode(sequence(lit(1), col("products") + top_k))
    )
    candidates = broadcast_or_salted_join(
        user_ranks, materialize(ranking), ["taste", "rank"], ["user_id"]
    ).select(
        "user_id",
        "product",
        "users",
        (col("weight") * col("product_weight")).alias("score"),
    )
    score_window = Window.partitionBy("user_id").orderBy(
        desc("score"), desc("users"), desc("product")
    )
    return (
        candidates.unionByName(interactions, allowMissingColumns=True)
        .groupBy("user_id", "product")
        .agg(
            F.max("score").alias("score"),
            F.max("users").alias("users"),
            bool_or(isnull("score")).alias("is_known"),
        )
        .filter("NOT is_known")
        .select("user_id", row_number().over(score_window).alias("place"), "product")
        .filter(col("place") <= top_k)
    )


def hit_rate(recommendations: DataFrame, holdout: DataFrame) -> float | None:
    """Return the fraction of users present in both inputs who interacted with a recommended product."""
    users = (
        recommendations.join(
            holdout.withColumn("happened", lit(True)), ["user_id", "product"], "full"
        )
        .groupBy("user_id")
        .agg(
            (count("place") * count("happened") > 0).alias("is_judged"),
            bool_or(isnotnull("place") & isnotnull("happened")).alias("is_hit"),
        )
    )
    return users.filter("is_judged").agg(avg(col("is_hit").cast("int"))).first()[0]


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to every user with a cart add or purchase before the holdout week."""
    work_folder = create_work_folder(spark, "recommendations")
    table = recommendation_table(work_folder / "suggestions")
    activity = archive.activity(spark, data_dir)
    training = materialize(get_interactions(activity, None, HOLDOUT_START), work_folder)
    if not training.isEmpty():
        table.replace(recommend_products(training, *fit_latent_factors(training)))
    holdout = get_interactions(activity, HOLDOUT_START, None)
    report_metrics(work_folder, {"hit_rate": hit_rate(table.read(), holdout)})
    return table.read()
