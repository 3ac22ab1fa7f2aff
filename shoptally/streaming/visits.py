"""Event-time user analytics across both topics: sessionization, pre-purchase views and abandoned carts.

Only messages whose event time is within `CLOCK_TOLERANCE_SECONDS` of their arrival time are included.
Input is therefore complete up to a given event time once arrival time has passed it by that tolerance.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    session_window,
    stack,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptally.functions import money, times
from shoptally.operators import ordered, parsing
from shoptally.operators.parsing import CLOCK_TOLERANCE_SECONDS, nullify_payloads_except
from shoptally.schemas import (
    ACTIVITY_TOPIC,
    EVENTS_TOPIC,
    INPUT_TOPICS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    PRODUCT_ACTIVITY_TYPES,
)
from shoptally.sinks.topics import Sink
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder
from shoptally.streaming.batches import (
    StatefulBatch,
    TableJob,
    foreach_batch,
    foreach_batch_with_state,
)

VISIT_GAP_SECONDS = 30 * times.MINUTE
VIEW_LOOKBACK_SECONDS = 5 * times.MINUTE
CART_TIMEOUT_SECONDS = 30 * times.MINUTE

_ACTION_COLUMNS = (*POSITION_COLUMNS, "user_id", "event_time", "arrived_at")
_ACTION_SCHEMA = f"{POSITION_SCHEMA}, user_id STRING, event_time TIMESTAMP"


def visits_writer(
    source: StreamSource, state: Folder, output: Sink
) -> DataStreamWriter:
    """Sessionize user actions across both topics and emit each session once the watermark closes it."""
    events = parsing.parse_declared_events(source.read(EVENTS_TOPIC))
    activity = parsing.parse_declared_activity(source.read(ACTIVITY_TOPIC))
    spend = when(col("activity_type") == "purchase", col("amount")).alias("spend")
    actions = parsing.filter_user_and_plausible_time(
        events.select(*_ACTION_COLUMNS, "topic").unionByName(
            activity.select(*_ACTION_COLUMNS, "topic", spend), allowMissingColumns=True
        )
    )
    # Allow for clock skew in both directions, plus one second because the bounds are inclusive.
    watermark_delay_seconds = 2 * CLOCK_TOLERANCE_SECONDS + 1
    sessions = (
        source.watermarked(actions, "event_time", watermark_delay_seconds)
        .groupBy(
            "user_id", session_window("event_time", f"{VISIT_GAP_SECONDS} seconds")
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count_if(col("topic") == EVENTS_TOPIC).alias("events"),
            count_if(col("topic") == ACTIVITY_TOPIC).alias("activities"),
            coalesce(money.total_value("spend"), lit(0.0)).alias("spend"),
        )
        .drop("session_window")
    )
    return foreach_batch(
        sessions,
        state,
        output.append,
        arrivals=source.unordered_arrivals(*INPUT_TOPICS),
    )


def views_before_purchase_writer(
    source: StreamSource, state: Folder, output: Sink
) -> DataStreamWriter:
    """Emit each purchase with the user's recent page views once the watermark has passed it.

    State holds pending purchases and any views that pending or future purchases may need.
    """
    views = parsing.parse_typed_events(
        nullify_payloads_except(source.read(EVENTS_TOPIC), "page_view")
    ).selectExpr(
        *_ACTION_COLUMNS,
        "event_type = 'page_view' AS take_part",
        "true AS is_view",
        "metadata.page",
    )
    purchases = parsing.parse_declared_activity(
        nullify_payloads_except(source.read(ACTIVITY_TOPIC), "purchase")
    ).selectExpr(
        *_ACTION_COLUMNS, "activity_type = 'purchase' AS take_part", "false AS is_view"
    )
    actions = views.unionByName(purchases, allowMissingColumns=True)
    is_view = col("is_view")
    event_time = col("event_time")

    def process_batch(batch: StatefulBatch) -> DataFrame:
        watermark = _event_time_watermark(batch)
        ready_purchases = batch.rows.filter(~is_view & (event_time < watermark))
        output.append(
            _count_recent_views(ready_purchases, batch.rows.filter(is_view)),
            batch.number,
        )
        retain_until = when(
            is_view, times.add_seconds(event_time, VIEW_LOOKBACK_SECONDS)
        ).otherwise(event_time)
        return batch.rows.filter(retain_until >= watermark)

    return foreach_batch_with_state(
        _with_masked_event_time(source, actions),
        state,
        process_batch,
        f"{_ACTION_SCHEMA}, is_view BOOLEAN, page STRING",
        source.disorder_seconds,
    )


def _count_recent_views(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Count views in each purchase's lookback window by differencing the user's running count at its boundaries.

    This avoids a range join, which would pair every purchase of a high-volume user with each of their views.
    """
    # On timestamp ties, the window start sorts before views and the window end sorts after them.
    lookback_start = times.add_seconds("event_time", -VIEW_LOOKBACK_SECONDS)
    boundaries = stack(lit(2), lit(-1), lookback_start, lit(1), col("event_time"))
    boundary_rows = purchases.select(
        *POSITION_COLUMNS, "user_id", boundaries.alias("side", "event_time")
    )
    views = views.selectExpr(
        *POSITION_COLUMNS, "user_id", "0 AS side", "event_time", "struct(page) AS view"
    )
    running_counts = ordered.with_running_aggregates(
        views.unionByName(boundary_rows, allowMissingColumns=True),
        ["user_id"],
        ["event_time", "side", *POSITION_COLUMNS],
        views_so_far=ordered.total(isnotnull("view").cast("int")),
        last_view=ordered.latest("view"),
    )
    return (
        running_counts.filter("side != 0")
        .groupBy(*POSITION_COLUMNS, "user_id")
        .agg(
            F.max("event_time").alias("purchased_at"),
            F.sum(col("side") * col("views_so_far")).alias("page_views"),
            max_by("last_view.page", "side").alias("last_page"),
        )
        .withColumn("last_page", when(col("page_views") > 0, col("last_page")))
    )


def abandoned_carts_writer(
    source: StreamSource, state: Folder, signals: Sink
) -> DataStreamWriter:
    """Emit each add-to-cart event with no purchase or removal of the product within the timeout.

    State holds pending add-to-cart events, plus purchases and removals that could match a late-arriving one.
    """
    activity = parsing.parse_declared_activity(
        nullify_payloads_except(source.read(ACTIVITY_TOPIC), *PRODUCT_ACTIVITY_TYPES)
    )
    is_product_action = col("activity_type").isin(*PRODUCT_ACTIVITY_TYPES) & isnotnull(
        "details.product"
    )
    actions = activity.withColumn("take_part", is_product_action).selectExpr(
        *_ACTION_COLUMNS,
        "take_part",
        "details.product",
        "activity_type != 'add_to_cart' AS settles",
    )
    is_resolution = col("settles")
    event_time = col("event_time")
    deadline = times.add_seconds(event_time, CART_TIMEOUT_SECONDS)

    def process_batch(batch: StatefulBatch) -> DataFrame:
        watermark = _event_time_watermark(batch)
        timeline = batch.cache(
            ordered.with_running_aggregates(
                batch.rows.filter(event_time.isNotNull()),
                ["user_id", "product"],
                ["event_time", "settles", *POSITION_COLUMNS],
                descending=True,
                next_settled=ordered.latest(when(is_resolution, event_time)),
            )
        )
        is_unresolved = ~is_resolution & (
            isnull("next_settled") | (col("next_settled") > deadline)
        )
        abandoned_df = timeline.filter(is_unresolved & (deadline < watermark))
        signals.append(
            abandoned_df.select(
                *POSITION_COLUMNS, "user_id", "product", event_time.alias("added_at")
            ),
            batch.number,
        )
        return timeline.filter(
            (is_unresolved & (deadline >= watermark))
            | (is_resolution & (event_time >= watermark))
        )

    return foreach_batch_with_state(
        _with_masked_event_time(source, actions),
        state,
        process_batch,
        f"{_ACTION_SCHEMA}, product STRING, settles BOOLEAN",
        source.disorder_seconds,
    )


def _with_masked_event_time(source: StreamSource, messages: DataFrame) -> DataFrame:
    """Null out `event_time` unless `take_part` is true and the message has a user and a plausible timestamp.

    Masked messages are retained so that they still advance the batch clock.
    """
    is_valid_action = col("take_part") & parsing.has_user_and_plausible_time()
    return source.with_passing_time(
        messages.withColumn("event_time", when(is_valid_action, col("event_time")))
    )


def _event_time_watermark(batch: StatefulBatch) -> Column:
    """Return the watermark: no valid message with an earlier event time can still arrive."""
    return times.add_seconds(batch.clock, -CLOCK_TOLERANCE_SECONDS)


VISITS_JOB = TableJob(
    "visits",
    INPUT_TOPICS,
    visits_writer,
    """
    user_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, events BIGINT, activities BIGINT,
    spend DOUBLE
    """,
)
VIEWS_BEFORE_PURCHASE_JOB = TableJob(
    "views-before-purchase",
    INPUT_TOPICS,
    views_before_purchase_writer,
    f"{POSITION_SCHEMA}, user_id STRING, purchased_at TIMESTAMP, page_views BIGINT, last_page STRING",
    types=("page_view", "purchase"),
)
ABANDONED_CARTS_JOB = TableJob(
    "abandoned-carts",
    [ACTIVITY_TOPIC],
    abandoned_carts_writer,
    f"{POSITION_SCHEMA}, user_id STRING, product STRING, added_at TIMESTAMP",
    types=PRODUCT_ACTIVITY_TYPES,
)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions with their counts and spend, using a 30-minute inactivity gap."""
    return VISITS_JOB.replay(spark, data_dir)


def purchase_page_view_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the user's page view count and last viewed page in the preceding five minutes."""
    return VIEWS_BEFORE_PURCHASE_JOB.replay(spark, data_dir)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products added to a cart and neither purchased nor removed within 30 minutes."""
    return ABANDONED_CARTS_JOB.replay(spark, data_dir)
