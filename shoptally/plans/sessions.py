"""Session reports: summaries, peak concurrency, purchase attribution and the conversion funnel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    least,
    max_by,
    min_by,
    struct,
    when,
)

from shoptally.functions import money, times
from shoptally.operators import history, ordered
from shoptally.operators.joins import salted_join
from shoptally.schemas import EVENT_TIME_ORDER
from shoptally.sources import archive
from shoptally.storage import materialize

SESSION_KEY = ("user_id", "session_id")
LOGIN_TIMEOUT_SECONDS = 30 * times.MINUTE
ATTRIBUTION_WINDOW_SECONDS = times.DAY


def summarize_sessions(events_df: DataFrame) -> DataFrame:
    """Return one row per user and session ID. Uses only aggregations, so it scales to any session size."""
    event_type = col("event_type")
    view_order = when(isnotnull("page"), struct(*EVENT_TIME_ORDER))
    return (
        history.filter_timeline_records(
            events_df.withColumn(
                "page", when(event_type == "page_view", col("metadata.page"))
            )
        )
        .filter("session_id IS NOT NULL")
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("events"),
            count("page").alias("page_views"),
            count_distinct("page").alias("distinct_pages"),
            min_by("page", view_order).alias("entry_page"),
            max_by("page", view_order).alias("exit_page"),
            bool_or(event_type.eqNullSafe("login")).alias("has_login"),
            bool_or(event_type.eqNullSafe("logout")).alias("has_logout"),
        )
    )


def compute_hourly_peak_concurrency(events_df: DataFrame) -> DataFrame:
    """Return the login count and peak concurrent sessions per hour, measured at each login.

    A login stays open until its session's next login or logout, or until it times out. Concurrency
    is the running sum of the net change in open sessions at each timestamp.
    """
    auth_events_df = history.filter_timeline_records(
        events_df.filter("event_type IN ('login', 'logout') AND session_id IS NOT NULL")
    )
    auth_events_df = ordered.with_running_aggregates(
        auth_events_df,
        SESSION_KEY,
        EVENT_TIME_ORDER,
        descending=True,
        next_mark=ordered.previous_value("event_time"),
    )
    closed_at = least(
        "next_mark", times.add_seconds("event_time", LOGIN_TIMEOUT_SECONDS)
    )
    deltas_df = (
        auth_events_df.filter("event_type = 'login'")
        .withColumn("closed_at", closed_at)
        .selectExpr("stack(2, event_time, 1, closed_at, -1) AS (instant, change)")
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("logins")
        )
    )
    return (
        ordered.with_running_aggregates(
            materialize(deltas_df), [], ["instant"], open=ordered.total("change")
        )
        .filter("logins > 0")
        .groupBy(times.window_start("instant", times.HOUR).alias("hour_start"))
        .agg(F.sum("logins").alias("logins"), F.max("open").alias("peak_open"))
    )


def attribute_purchases(events_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """As-of join each purchase to the user's latest login within the preceding 24 hours."""
    logins_df = history.filter_timeline_records(
        events_df.filter("event_type = 'login'").select("*", "metadata.*")
    ).selectExpr(
        "user_id",
        *EVENT_TIME_ORDER,
        "false AS is_purchase",
        "struct(event_time AS login_at, session_id, user_agent) AS login",
    )
    purchases_df = history.with_event_time(history.purchases(activity_df)).select(
        "user_id",
        *EVENT_TIME_ORDER,
        expr("true AS is_purchase"),
        money.value("amount").alias("amount"),
    )
    timeline_df = ordered.with_running_aggregates(
        logins_df.unionByName(purchases_df, allowMissingColumns=True),
        ["user_id"],
        ["event_time", "is_purchase", "record_id"],
        last_login=ordered.latest("login"),
    )
    in_attribution_window = times.add_seconds(
        "last_login.login_at", ATTRIBUTION_WINDOW_SECONDS
    ) >= col("event_time")
    return (
        timeline_df.filter("is_purchase")
        .withColumn("login", when(in_attribution_window, col("last_login")))
        .select("record_id", "user_id", "amount", "login.*")
    )


def compute_daily_funnel(events_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Count the users per date who reach each funnel step in order: login, page view, add to cart, purchase.

    Anchoring on the first and last steps takes one join instead of three: the funnel is complete if the
    first view after the first login comes no later than the last add to cart before the last purchase.
    """
    event_time = col("event_time")
    user_date_key = ["user_id", "funnel_date"]

    def get_step_time(step: str, condition: Column | bool = True) -> Column:
        return when((col("step") == step) & condition, event_time)

    records_df = history.all_records(
        events_df.filter("event_type IN ('login', 'page_view')"),
        activity_df.filter("activity_type IN ('add_to_cart', 'purchase')"),
    )
    steps_df = history.filter_timeline_records(records_df).select(
        "user_id",
        times.utc_date(event_time).alias("funnel_date"),
        coalesce("event_type", "activity_type").alias("step"),
        *EVENT_TIME_ORDER,
    )
    is_boundary_step = col("step").isin("login", "purchase")
    funnel_bounds_df = materialize(
        steps_df.filter(is_boundary_step)
        .groupBy(*user_date_key)
        .agg(
            F.min(get_step_time("login")).alias("first_login"),
            F.max(get_step_time("purchase")).alias("last_purchase"),
        )
        .filter("first_login IS NOT NULL")
    )
    intermediate_steps_df = (
        salted_join(
            steps_df.filter(~is_boundary_step),
            funnel_bounds_df,
            user_date_key,
            EVENT_TIME_ORDER,
        )
        .groupBy(*user_date_key)
        .agg(
            F.min(get_step_time("page_view", event_time >= col("first_login"))).alias(
                "view"
            ),
            F.max(get_step_time("add_to_cart")).alias("last_add"),
            F.max(
                get_step_time("add_to_cart", event_time <= col("last_purchase"))
            ).alias("bought_add"),
        )
    )
    return (
        funnel_bounds_df.unionByName(intermediate_steps_df, allowMissingColumns=True)
        .groupBy("funnel_date")
        .agg(
            count("first_login").alias("logged_in"),
            count("view").alias("viewed"),
            count_if(col("view") <= col("last_add")).alias("added"),
            count_if(col("view") <= col("bought_add")).alias("purchased"),
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session's time range, page views, entry and exit pages, and login and logout flags."""
    return summarize_sessions(archive.events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent sessions per hour."""
    return compute_hourly_peak_concurrency(archive.events(spark, data_dir))


def purchase_login_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to a session and user agent, which activity records do not include."""
    return attribute_purchases(*archive.read_history_tables(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily conversion funnel from login to purchase."""
    return compute_daily_funnel(*archive.read_history_tables(spark, data_dir))
