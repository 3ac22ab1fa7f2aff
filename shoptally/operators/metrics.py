"""Aggregations for the two metrics: event count per type and purchase spend per user.

Records from any source are first normalized to *contributions*: rows with `metric`,
`metric_key` and `amount` (null for an event). Batch and streaming jobs then share the same aggregates.
These are partially aggregated before the shuffle, so key skew adds no cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shoptally.functions import money
from shoptally.operators import history, parsing
from shoptally.schemas import EVENT_TYPE_COUNT, METRIC_KEY, USER_TOTAL_SPEND

TOTALS_SCHEMA = (
    f"metric STRING, metric_key STRING, records BIGINT, spend {money.MONEY_TYPE}"
)


def build_contributions(
    events: DataFrame, purchases: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per event (requires `event_type`) and per purchase (requires `user_id` and `amount`)."""
    event_contributions = events.select(
        lit(EVENT_TYPE_COUNT).alias("metric"),
        col("event_type").alias("metric_key"),
        lit(None).cast(money.MONEY_TYPE).alias("amount"),
        *extra_columns,
    )
    spend_contributions = purchases.select(
        lit(USER_TOTAL_SPEND).alias("metric"),
        col("user_id").alias("metric_key"),
        "amount",
        *extra_columns,
    )
    return event_contributions.unionByName(spend_contributions)


def message_contributions(
    events: DataFrame, activity: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Build contributions from raw messages, parsed with the running dialect."""
    return build_contributions(
        parsing.with_event_type(events),
        parsing.parse_purchases(activity),
        *extra_columns,
    )


def build_history_contributions(
    events: DataFrame, activity: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Build contributions from archived records, applying the running dialect's defaults."""
    contributions = build_contributions(
        events, history.purchases(activity, defaults=True), *extra_columns
    )
    return contributions.withColumn("metric_key", parsing.or_unknown("metric_key"))


def totals(
    contributions: DataFrame, *group_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate `records`, `spend` and any `extra_aggs` by metric, key and the `group_by` columns."""
    return contributions.groupBy(*METRIC_KEY, *group_by).agg(
        count("*").alias("records"),
        money.total("amount").alias("spend"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def to_partial_totals(contributions: DataFrame) -> DataFrame:
    """Convert each contribution to a single-record total that can be merged with other totals."""
    return contributions.withColumns({"records": lit(1), "spend": col("amount")})


def merge_totals(partial_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial totals into one row per metric and key, with any `extra_aggs`."""
    sums = (F.sum("records").alias("records"), money.total("spend").alias("spend"))
    return partial_totals.groupBy(*METRIC_KEY).agg(*sums, *extra_aggs)


def metric_value() -> Column:
    """Return the reported value of a totals row: an event type's count or a user's spend."""
    return (
        when(col("metric") == EVENT_TYPE_COUNT, col("records").cast("double"))
        .otherwise(money.value("spend"))
        .alias("metric_value")
    )
