"""Audience reports: active users, cohort retention, linked accounts and heavy hitters."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shoptally.functions import sketches, times
from shoptally.operators import graphs, history, parsing
from shoptally.operators.frequent import estimate_frequent_values
from shoptally.operators.joins import salted_join
from shoptally.session import settings
from shoptally.sinks.tables import AppendTable, SnapshotTable
from shoptally.sources import archive
from shoptally.storage import Folder, materialize, create_work_folder

ACTIVE_WINDOW_DAYS = (1, 7, 28)
# An IP address with more users than this is treated as a gateway and does not indicate related users.
MAX_USERS_PER_ADDRESS = 20
SAMPLE_FRACTION = 0.1


def active_users(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Count exact distinct users over each trailing `ACTIVE_WINDOW_DAYS` window, for every active date.

    A user counts toward a date based on their latest active day on or before it. It is therefore enough
    to count users by day and gap to their next active day, then explode those counts across the gap.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    user_days = history.filter_timeline_records(
        history.all_records(events, activity)
    ).select("user_id", times.utc_date("event_time").alias("day"))
    # After `distinct`, even the most active user has at most one row per calendar day, which limits skew.
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    user_counts = (
        F.sum(when(col("age") < days, col("count"))).alias(f"users_{days}d")
        for days in ACTIVE_WINDOW_DAYS
    )
    return (
        user_days.distinct()
        .withColumn(
            "gap", least(datediff(next_active_day, "day"), lit(max_window_days))
        )
        .groupBy("day", "gap")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add("day", "age").alias("active_date"))
        .agg(*user_counts)
        .filter("users_1d > 0")
    )


def retention(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute weekly cohort retention by arrival time, so producer clock errors cannot create false cohorts."""
    week = times.week_start(times.utc_date("arrived_at"))
    # Window partitions stay small: at that point each user or cohort has at most one row per week.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        history.all_records(events, activity)
        .filter("user_id IS NOT NULL")
        .select("user_id", week.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) / 7) AS weeks_later")
        )
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def link_users(events: DataFrame) -> DataFrame:
    """Assign each user to a group of users transitively connected by shared IP addresses."""
    user_ips = materialize(
        events.filter("user_id IS NOT NULL").select("user_id", "metadata.ip").distinct()
    )
    # Linking each user to the IP's smallest user ID gives the same components as linking all pairs.
    shared_ips = (
        user_ips.filter("ip != ''")
        .groupBy("ip")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("users"))
        .filter(col("users").between(2, MAX_USERS_PER_ADDRESS))
    )
    edges = salted_join(user_ips, shared_ips, ["ip"], ["user_id"]).selectExpr(
        "user_id AS a", "first_user AS b"
    )
    components = graphs.connected_components(materialize(edges.filter("a != b"))).toDF(
        "user_id", "component"
    )
    groups = components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    linked_users = salted_join(components, groups, ["component"], ["user_id"])
    return (
        user_ips.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def sketch_table(folder: Folder) -> AppendTable:
    return AppendTable(
        folder, "day DATE, event_type STRING, records BIGINT, sketch BINARY"
    )


def save_daily_sketches(events: DataFrame, table: AppendTable, label: str) -> None:
    """Write one HLL sketch of distinct users per arrival date and event type."""
    daily_sketches = (
        events.filter("user_id IS NOT NULL")
        .withColumn("event_type", parsing.or_unknown("event_type"))
        .groupBy(times.utc_date("arrived_at").alias("day"), "event_type")
        .agg(
            count("*").alias("records"),
            sketches.distinct_sketch("user_id").alias("sketch"),
        )
    )
    # By default a task falls back to sort-based aggregation at 128 sketches; these are small, so allow more.
    with settings(
        events.sparkSession,
        {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"},
    ):
        table.append(daily_sketches, label)


def estimate_users_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up record counts and estimated distinct users per event type by day, week and overall."""
    periods = create_map(
        lit("day"),
        col("day"),
        lit("week"),
        times.week_start("day"),
        lit("all"),
        lit(None),
    )
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "event_type")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def in_sample(fraction: float = SAMPLE_FRACTION) -> Column:
    """Return a deterministic sampling predicate based only on a hash of `user_id`."""
    user_hash = shiftrightunsigned(xxhash64("user_id"), 32)
    return isnotnull("user_id") & (user_hash < math.ceil(fraction * 2**32))


def save_user_sample(
    records: DataFrame, folder: Folder, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Store all records of the sampled users and return the stored table."""
    table = SnapshotTable(folder, records.schema)
    table.replace(records.filter(in_sample(fraction)))
    return table.read()


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users."""
    return active_users(*archive.read_history_tables(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by the week they were first seen and count those active in each later week."""
    return retention(*archive.read_history_tables(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households and account rings: users linked directly or transitively by shared IP addresses."""
    return link_users(archive.events(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per event type by day, week and overall, from stored sketches."""
    table = sketch_table(create_work_folder(spark, "user-sketches"))
    save_daily_sketches(archive.events(spark, data_dir), table, "history")
    return estimate_users_from_sketches(table.read())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, IP addresses and pages that each account for about 0.4% or more of events."""
    fields = archive.events(spark, data_dir).select(
        "user_id", "metadata.ip", "metadata.page"
    )
    return estimate_frequent_values(fields, share=0.004)


def consistent_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all records for a deterministic 10% sample of users and return record counts per user."""
    work_folder = create_work_folder(spark, "user-sample")
    events, activity = archive.read_history_tables(spark, data_dir)
    sample = history.all_records(
        save_user_sample(events, work_folder / "events"),
        save_user_sample(activity, work_folder / "activity"),
    )
    return sample.groupBy("user_id").agg(
        count_if(col("source_name") == "events").alias("events"),
        count_if(col("source_name") == "activity").alias("activities"),
    )
