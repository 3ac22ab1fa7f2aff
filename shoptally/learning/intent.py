"""Online model of the probability that an open visit leads to a purchase.

A visit is a user's sequence of active minutes on either topic. After each active minute, it is assigned
to one of a few hundred feature buckets (the `situation` column) based on its activity so far. The model
counts observations per bucket and how many were followed by a purchase. Counts are additive, so an
incremental update from the visits closed by a micro-batch gives exactly the same model as a full retrain.

Records are first aggregated to one row per user and minute, which bounds the row count even for shared accounts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    least,
    lit,
    log2,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptally.functions import times
from shoptally.learning.features import ACTION_COUNT_COLUMNS, action_counts
from shoptally.operators import history, parsing
from shoptally.schemas import INPUT_TOPICS
from shoptally.sinks.tables import AppendTable, SnapshotTable
from shoptally.sinks.topics import Sink
from shoptally.sources import archive
from shoptally.sources.replay import replay_topics
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder, create_work_folder
from shoptally.streaming.batches import StatefulBatch, foreach_batch_with_state
from shoptally.streaming.visits import VISIT_GAP_SECONDS

_COUNTS_SCHEMA = ", ".join(f"{name} BIGINT" for name in ACTION_COUNT_COLUMNS)
_MINUTES_SCHEMA = f"user_id STRING, active_at TIMESTAMP, {_COUNTS_SCHEMA}"
SCORES_SCHEMA = f"""
    user_id STRING, visit_start TIMESTAMP, active_at TIMESTAMP, {_COUNTS_SCHEMA},
    purchase_chance DOUBLE, model_version BIGINT
"""

# Each feature is binned (0, 1, 2-3, 4-7, 8+) and forms one digit of the bucket id. Sparse buckets are smoothed
# towards a prior pooled over all buckets with the same first digit, weighted as `_PRIOR_WEIGHT` examples.
_FEATURE_EXPRS = (
    "greatest(cart_adds - purchases, 0)",
    "purchases",
    "page_views",
    "minutes",
)
_BINS_PER_FEATURE = 5
_NUM_FEATURE_BUCKETS = _BINS_PER_FEATURE ** len(_FEATURE_EXPRS)
_PRIOR_WEIGHT = 20


def run_intent(
    source: StreamSource, folder: Folder, events: DataFrame, activity: DataFrame
) -> tuple[AppendTable, SnapshotTable]:
    """Maintain the score and model tables, training the initial model on the history.

    Model version n also includes the updates from the first n micro-batches.
    """
    scores = AppendTable(folder / "scores", SCORES_SCHEMA)
    model = SnapshotTable(
        folder / "model", "situation BIGINT, seen BIGINT, bought BIGINT"
    )
    if model.is_empty():
        model.replace(
            _count_outcomes(
                _build_visit_states(
                    _aggregate_by_minute(history.all_records(events, activity))
                )
            ),
            version=0,
        )
    source.run(_build_intent_writer(source, folder, model, scores))
    return scores, model


def _build_intent_writer(
    source: StreamSource, state_folder: Folder, model: SnapshotTable, scores: Sink
) -> DataStreamWriter:
    """Build a writer that scores each visit after every active minute, then updates the model from closed visits."""

    def process_batch(batch: StatefulBatch) -> DataFrame:
        minute_counts = _aggregate_by_minute(batch.new).withColumn("is_new", lit(True))
        visit_states = batch.cache(
            _build_visit_states(_merge_minutes(minute_counts, batch.carried))
        )
        outcome_counts = model.read(before=batch.number + 1)
        scored = visit_states.filter("is_new").join(
            broadcast(_estimate_purchase_probabilities(outcome_counts)), "situation"
        )
        scores.append(
            scored.withColumn("model_version", lit(batch.number)), batch.number
        )

        is_open = (
            times.add_seconds("visit_end", VISIT_GAP_SECONDS + times.MINUTE)
            > batch.clock
        )
        by_bucket = outcome_counts.union(
            _count_outcomes(visit_states.filter(~is_open))
        ).groupBy("situation")
        model.replace(by_bucket.agg(*_sum_columns("seen", "bought")), batch.number + 1)
        return visit_states.filter(is_open).select(
            "user_id", "active_at", "in_minute.*"
        )

    fields = ("user_id", "event_type", "activity_type")
    messages = parsing.decode(source.read(*INPUT_TOPICS), *fields)
    actions = source.with_passing_time(messages.select(*fields, "arrived_at"))
    return foreach_batch_with_state(
        actions, state_folder, process_batch, _MINUTES_SCHEMA, source.disorder_seconds
    )


def _truncate_to_minute(timestamp: Column | str) -> Column:
    return times.window_start(timestamp, times.MINUTE)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_by_minute(actions: DataFrame) -> DataFrame:
    """Count actions per user and minute, with the latest arrival time as `active_at`."""
    return (
        actions.filter("user_id IS NOT NULL")
        .groupBy("user_id", _truncate_to_minute("arrived_at").alias("minute"))
        .agg(F.max("arrived_at").alias("active_at"), *action_counts())
    )


def _merge_minutes(new_counts: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Merge the partial counts of minutes that span a micro-batch boundary."""
    return (
        new_counts.unionByName(
            previous_counts.withColumn("minute", _truncate_to_minute("active_at")),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "minute")
        .agg(
            F.max("active_at").alias("active_at"),
            *_sum_columns(*ACTION_COUNT_COLUMNS),
            F.max("is_new").alias("is_new"),
        )
    )


def _build_visit_states(minute_counts: DataFrame) -> DataFrame:
    """Sessionize minutes into visits and add running counts, the feature bucket and the `buys_later` label."""
    user_window = Window.partitionBy("user_id").orderBy("minute")
    visit_window = Window.partitionBy("user_id", "visit_start")
    minute = col("minute")
    is_same_visit = minute <= times.add_seconds(
        lag(minute).over(user_window), VISIT_GAP_SECONDS
    )
    return (
        minute_counts.withColumn("start", when(~is_same_visit.eqNullSafe(True), minute))
        .withColumn("visit_start", F.max("start").over(user_window))
        .withColumns(
            {
                "in_minute": struct(*ACTION_COUNT_COLUMNS),
                **{
                    name: F.sum(name).over(visit_window.orderBy(minute))
                    for name in ACTION_COUNT_COLUMNS
                },
                "minutes": row_number().over(visit_window.orderBy(minute)),
                "all_purchases": F.sum("purchases").over(visit_window),
                "visit_end": F.max(minute).over(visit_window),
            }
        )
        .withColumns(
            {
                "situation": _feature_bucket(),
                "buys_later": expr("all_purchases > purchases"),
            }
        )
    )


def _feature_bucket() -> Column:
    bucket = lit(0)
    for feature_expr in _FEATURE_EXPRS:
        bin_index = least(
            floor(log2(2 * expr(feature_expr) + 1)), lit(_BINS_PER_FEATURE - 1)
        )
        bucket = bucket * _BINS_PER_FEATURE + bin_index
    return bucket


def _count_outcomes(visit_states: DataFrame) -> DataFrame:
    by_bucket = visit_states.groupBy("situation")
    return by_bucket.agg(
        count("*").alias("seen"), count_if("buys_later").alias("bought")
    )


def _estimate_purchase_probabilities(outcome_counts: DataFrame) -> DataFrame:
    """Return the smoothed `purchase_chance` for all `_NUM_FEATURE_BUCKETS` buckets, including unobserved ones."""
    zero_counts = outcome_counts.sparkSession.range(
        _NUM_FEATURE_BUCKETS, numPartitions=1
    ).selectExpr("id", "0", "0")
    prior_window = Window.partitionBy(
        floor(col("situation") * _BINS_PER_FEATURE / _NUM_FEATURE_BUCKETS)
    )
    prior = (F.sum("bought").over(prior_window) + 1) / (
        F.sum("seen").over(prior_window) + 2
    )
    probability = (col("bought") + _PRIOR_WEIGHT * prior) / (
        col("seen") + _PRIOR_WEIGHT
    )
    all_buckets = (
        outcome_counts.union(zero_counts)
        .groupBy("situation")
        .agg(*_sum_columns("seen", "bought"))
    )
    return all_buckets.select("situation", probability.alias("purchase_chance"))


def live_purchase_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics and score each visit's probability of a later purchase after every active minute."""
    work_folder = create_work_folder(spark, "intent")
    with replay_topics(spark, data_dir, *INPUT_TOPICS, min_steps=2) as source:
        scores, _ = run_intent(
            source, work_folder, *archive.read_history_tables(spark, data_dir)
        )
    return scores.read()
