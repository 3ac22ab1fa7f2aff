"""Week-ahead forecast of hourly event volume, for capacity planning.

The model is a Poisson regression with one effect per weekday and one per hour of the day. Its
maximum-likelihood fit has a closed form, the product of the two marginal totals over the grand total,
so a single aggregation both fits the model and computes the actual counts.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    size,
    try_divide,
    when,
)

from shoptally.functions import times
from shoptally.learning.holdout import HOLDOUT_START
from shoptally.operators import history
from shoptally.schemas import EVENT_TYPES
from shoptally.sources import archive

_HOURS_PER_DAY = times.DAY // times.HOUR
_HOURS_PER_WEEK = times.WEEK // times.HOUR


def forecast_week(events: DataFrame, start: datetime) -> DataFrame:
    """Return `forecast` and `actual` counts per known event type and hour for the week beginning at `start`.

    `start` must be on the hour. The forecast uses all earlier days that have events. A weekday
    with no history falls back to the overall daily mean.
    """
    in_period = history.arrived_between(None, start + timedelta(weeks=1))
    hour_offset = times.window_index("arrived_at", times.HOUR) - times.window_index(
        lit(start), times.HOUR
    )
    training_day = when(hour_offset < 0, floor(hour_offset / _HOURS_PER_DAY))
    records = events.filter(in_period & col("event_type").isin(*EVENT_TYPES)).select(
        "event_type",
        pmod(hour_offset, lit(_HOURS_PER_WEEK)).alias("slot"),
        (hour_offset < 0).alias("is_past"),
        training_day.alias("day"),
    )
    all_slots = events.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).select(
        explode(lit(list(EVENT_TYPES))).alias("event_type"), col("id").alias("slot")
    )

    def training_total(*partition_cols: Column) -> Column:
        return F.sum("past").over(Window.partitionBy("event_type", *partition_cols))

    def daily_mean(*partition_cols: Column) -> Column:
        days = array_distinct(
            flatten(
                collect_list("days").over(Window.partitionBy(lit(0), *partition_cols))
            )
        )
        return try_divide(training_total(*partition_cols), size(days))

    slot = col("slot")
    weekday_mean = coalesce(
        daily_mean(floor(slot / _HOURS_PER_DAY)), daily_mean(), lit(0.0)
    )
    hour_share = training_total(slot % _HOURS_PER_DAY) / greatest(
        training_total(), lit(1)
    )
    # After this aggregation there is one row per known event type and hour of the week.
    by_slot = records.unionByName(all_slots, allowMissingColumns=True).groupBy(
        "event_type", "slot"
    )
    return by_slot.agg(
        count_if("is_past").alias("past"),
        count_if(~col("is_past")).alias("actual"),
        collect_set("day").alias("days"),
    ).select(
        "event_type",
        times.add_seconds(lit(start), slot * times.HOUR).alias("hour_start"),
        (weekday_mean * hour_share).alias("forecast"),
        "actual",
    )


def event_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly logins, logouts and page views for the holdout week."""
    return forecast_week(archive.events(spark, data_dir), HOLDOUT_START)
