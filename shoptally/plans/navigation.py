"""Site navigation reports: page views, page transitions and searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lower,
    min_by,
    regexp_replace,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
)

from shoptally.functions import times
from shoptally.operators import graphs, history, ordered
from shoptally.operators.joins import salted_join
from shoptally.schemas import EVENT_TIME_ORDER
from shoptally.sources import archive
from shoptally.storage import materialize

EXIT_TIMEOUT_SECONDS = 30 * times.MINUTE


def compute_click_rates(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute views, clicks, click rate and the most clicked element per page, ignoring query strings."""
    views = history.page_views(events).selectExpr("page", "true AS is_view")
    clicks = activity.filter(
        "activity_type = 'click' AND details.page IS NOT NULL"
    ).selectExpr("details.page", "false AS is_view", "details.element")
    element_sort_key = when(isnotnull("element"), struct(-col("clicks"), "element"))
    return (
        views.unionByName(clicks, allowMissingColumns=True)
        .groupBy(substring_index("page", "?", 1).alias("page"), "element")
        .agg(
            count_if("is_view").alias("views"),
            count_if(~col("is_view")).alias("clicks"),
        )
        .groupBy("page")
        .agg(
            F.sum("views").alias("view_count"),
            F.sum("clicks").alias("click_count"),
            try_divide(F.sum("clicks"), F.sum("views")).alias("clicks_per_view"),
            min_by("element", element_sort_key).alias("top_element"),
        )
    )


def extract_page_transitions(events: DataFrame) -> DataFrame:
    """Return one transition per page view in a user's session: `from_page`, `to_page` and elapsed `seconds`.

    A session's first view has a null `from_page`, so every viewed page occurs as a `to_page`.
    """
    views = ordered.with_running_aggregates(
        history.filter_timeline_records(history.page_views(events)).filter(
            "session_id IS NOT NULL"
        ),
        ["user_id", "session_id"],
        EVENT_TIME_ORDER,
        from_page=ordered.previous_value("page"),
        left_at=ordered.previous_value("event_time"),
    )
    elapsed_seconds = times.seconds_between("left_at", "event_time")
    return views.select(
        "user_id",
        "from_page",
        col("page").alias("to_page"),
        elapsed_seconds.alias("seconds"),
    )


def aggregate_page_transitions(events: DataFrame) -> DataFrame:
    """Compute the transition count and mean elapsed seconds per (from_page, to_page)."""
    by_page_pair = extract_page_transitions(events).groupBy("from_page", "to_page")
    return by_page_pair.agg(
        count("*").alias("transitions"), avg("seconds").alias("mean_seconds")
    )


def with_transition_shares(transitions: DataFrame) -> DataFrame:
    """Add each page pair's `share` of all transitions out of its `from_page`.

    Expects a materialized input. Rows with a null `from_page` are dropped.
    """
    transitions = transitions.filter("from_page IS NOT NULL")
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("transitions").alias("leaving")
    )
    joined = salted_join(transitions, outgoing_totals, ["from_page"], ["to_page"])
    return joined.withColumn("share", col("transitions") / col("leaving")).drop(
        "leaving"
    )


def rank_pages(events: DataFrame) -> DataFrame:
    """Compute each page's PageRank `score` in the graph of observed transitions."""
    transitions = materialize(aggregate_page_transitions(events))
    pages = transitions.selectExpr("to_page AS node").distinct()
    edges = with_transition_shares(transitions).selectExpr(
        "from_page AS source", "to_page AS target", "share AS weight"
    )
    return graphs.page_rank(pages, materialize(edges)).toDF("page", "score")


def count_view_outcomes(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Count each page's `views` by outcome: a view of `next_page`, a purchase or an exit."""
    views = history.filter_timeline_records(history.page_views(events)).selectExpr(
        "user_id", *EVENT_TIME_ORDER, "false AS is_purchase", "page"
    )
    purchases = history.filter_timeline_records(history.purchases(activity)).selectExpr(
        "user_id", *EVENT_TIME_ORDER, "true AS is_purchase"
    )
    timeline = ordered.with_running_aggregates(
        views.unionByName(purchases, allowMissingColumns=True),
        ["user_id"],
        ["event_time", "is_purchase", "record_id"],
        descending=True,
        next=ordered.previous_value(struct("event_time", "is_purchase", "page")),
    )
    is_within_timeout = col("next.event_time") <= times.add_seconds(
        "event_time", EXIT_TIMEOUT_SECONDS
    )
    return (
        timeline.filter("NOT is_purchase")
        .groupBy(
            "page",
            when(is_within_timeout, col("next.page")).alias("next_page"),
            (is_within_timeout & col("next.is_purchase"))
            .eqNullSafe(True)
            .alias("buys"),
        )
        .agg(count("*").alias("views"))
    )


def compute_purchase_probabilities(
    events: DataFrame, activity: DataFrame, max_steps: int = 10
) -> DataFrame:
    """Compute the probability of a purchase within `max_steps` of each page, using observed transitions."""
    outcomes = materialize(count_view_outcomes(events, activity))
    page_stats = materialize(
        outcomes.groupBy("page").agg(
            F.sum("views").alias("view_count"),
            expr("sum(IF(buys, views, 0)) / sum(views)").alias("buys_next"),
        )
    )
    # Reverse the edges so each page's probability propagates to its predecessors.
    transitions = salted_join(
        outcomes.filter("next_page IS NOT NULL"), page_stats, ["page"], ["next_page"]
    )
    edges = transitions.selectExpr(
        "next_page AS source", "page AS target", "views / view_count AS weight"
    )
    probabilities = graphs.walk(
        edges, page_stats.selectExpr("page AS node", "buys_next AS value"), max_steps
    )
    return page_stats.select("page", "view_count").join(
        probabilities.toDF("page", "purchase_probability"), "page"
    )


def summarize_searches(activity: DataFrame) -> DataFrame:
    """Aggregate searches by query text, normalizing case and whitespace."""
    normalized_query = trim(regexp_replace(lower("details.query"), r"[ \t\r\n]+", " "))
    return (
        activity.filter("activity_type = 'search'")
        .select(
            normalized_query.alias("search_text"), "user_id", "details.results_count"
        )
        .filter("search_text != ''")
        .groupBy("search_text")
        .agg(
            count("*").alias("searches"),
            count_distinct("user_id").alias("users"),
            count_if(col("results_count") == 0).alias("empty_searches"),
            avg("results_count").alias("mean_results"),
        )
    )


def page_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks per view for every page."""
    return compute_click_rates(*archive.read_history_tables(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, share and mean duration of each page-to-page transition."""
    transitions = with_transition_shares(
        materialize(aggregate_page_transitions(archive.events(spark, data_dir)))
    )
    return transitions.select(
        "from_page", "to_page", "transitions", "share", "mean_seconds"
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's PageRank: its long-run share of visits in a random walk over observed transitions."""
    return rank_pages(archive.events(spark, data_dir))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that a visitor on each page makes a purchase within ten steps."""
    return compute_purchase_probabilities(*archive.read_history_tables(spark, data_dir))


def search_query_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search queries and how often they return no results."""
    return summarize_searches(archive.activity(spark, data_dir))
