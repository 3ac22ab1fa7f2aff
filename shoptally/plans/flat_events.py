"""Event counts and user spend over a flat event table, for data not ingested through the topics.

`value` is the purchase price, and field `k` of the JSON in `props` is the quantity.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, window

from shoptally.functions import json_values, money
from shoptally.operators import metrics, parsing
from shoptally.schemas import METRIC_KEY, WINDOW_SECONDS
from shoptally.sources import archive


def build_flat_contributions(events: DataFrame, defaults: bool) -> DataFrame:
    """Build metric contributions with `ts`, using the running dialect if `defaults`, else the declared one."""
    compute_amount = money.amount_with_defaults if defaults else money.amount
    purchases = (
        events.filter("event_type = 'purchase'")
        .withColumn("props", json_values.parse_object(col("props"), {"k": "VARIANT"}))
        .select(
            "ts",
            concat(lit("user_"), col("user_id").cast("string")).alias("user_id"),
            compute_amount(col("value"), json_values.as_integer(col("props.k"))).alias(
                "amount"
            ),
        )
    )
    contributions = metrics.build_contributions(events, purchases, "ts")
    return (
        contributions.withColumn("metric_key", parsing.or_unknown("metric_key"))
        if defaults
        else contributions
    )


def flat_events_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts per type and spend per user over the whole flat table."""
    contributions = build_flat_contributions(
        archive.table(spark, data_dir, "events"), defaults=True
    )
    return metrics.totals(contributions).select(*METRIC_KEY, metrics.metric_value())


def flat_events_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat table's event counts per type and spend per user in 10-second tumbling windows."""
    contributions = build_flat_contributions(
        archive.table(spark, data_dir, "events"), defaults=False
    )
    window_totals = metrics.totals(
        contributions, window("ts", f"{WINDOW_SECONDS} seconds")
    )
    return window_totals.select(
        *METRIC_KEY, metrics.metric_value(), col("window.end").alias("updated_at")
    )
