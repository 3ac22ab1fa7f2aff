"""User spend monitoring: expiring totals, velocity alerts and purchases above the historical maximum."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptally.functions import money, times
from shoptally.operators import history, ordered, parsing
from shoptally.operators.joins import salted_join
from shoptally.schemas import ACTIVITY_TOPIC, POSITION_COLUMNS, POSITION_SCHEMA
from shoptally.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from shoptally.sinks.topics import Sink
from shoptally.sources import archive
from shoptally.sources.replay import replay_topics
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder, cached, create_work_folder
from shoptally.streaming.batches import (
    StatefulBatch,
    TableJob,
    carryover_table,
    foreach_batch,
    foreach_batch_with_state,
)

EXPIRY_SECONDS = times.HOUR
VELOCITY_SECONDS = 5 * times.MINUTE
VELOCITY_LIMIT = 1000

EXPIRING_TOTALS_SCHEMA = f"""
    user_id STRING, started_at TIMESTAMP, updated_at TIMESTAMP, purchases BIGINT,
    total_spend {money.MONEY_TYPE}
"""
COMPARED_PURCHASES_SCHEMA = f"""
    {POSITION_SCHEMA}, user_id STRING, amount DOUBLE, past_purchases BIGINT, past_mean DOUBLE,
    past_largest DOUBLE, above_history BOOLEAN
"""


def run_expiring_spend(
    source: StreamSource, folder: Folder
) -> tuple[AppendTable, SnapshotTable]:
    """Maintain a changelog of per-user spend totals and a snapshot of the unexpired totals."""
    changelog = AppendTable(folder / "changes", EXPIRING_TOTALS_SCHEMA)
    activity = parsing.parse_activity(
        parsing.nullify_payloads_except(source.read(ACTIVITY_TOPIC), "purchase")
    )
    is_purchase = col("activity_type") == "purchase"

    def process_batch(batch: StatefulBatch) -> DataFrame:
        # Pre-aggregate, since purchases within one expiry period always belong to the same total.
        partial_totals = (
            batch.new.filter("amount IS NOT NULL")
            .groupBy(
                "user_id",
                times.window_index("arrived_at", EXPIRY_SECONDS).alias("period"),
            )
            .agg(
                F.min("arrived_at").alias("started_at"),
                F.max("arrived_at").alias("updated_at"),
                count("*").alias("purchases"),
                money.total("amount").alias("total_spend"),
            )
        )
        totals = _merge_partial_totals(
            partial_totals.unionByName(batch.carried, allowMissingColumns=True)
        )
        changelog.append(totals.filter("changed").drop("changed"), batch.number)
        return totals.filter(_expires_at("updated_at") >= batch.clock)

    stream = activity.select(
        "arrived_at", "user_id", when(is_purchase, activity.amount).alias("amount")
    )
    source.run(
        foreach_batch_with_state(
            stream,
            folder,
            process_batch,
            EXPIRING_TOTALS_SCHEMA,
            source.disorder_seconds,
        )
    )
    return changelog, carryover_table(folder, EXPIRING_TOTALS_SCHEMA)


def _merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge a user's consecutive partial totals (at most one per period) unless one expires before the next starts."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "updated_at")
    starts_new_total = col("started_at") > _expires_at(
        lag("updated_at").over(user_window)
    )
    return (
        partial_totals.withColumn("starts_anew", starts_new_total)
        .withColumn("number", count_if("starts_anew").over(user_window))
        .groupBy("user_id", "number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("updated_at").alias("updated_at"),
            F.sum("purchases").alias("purchases"),
            money.total("total_spend").alias("total_spend"),
            (count("period") > 0).alias("changed"),
        )
        .drop("number")
    )


def _expires_at(last_purchase_time: Column | str) -> Column:
    return times.add_seconds(last_purchase_time, EXPIRY_SECONDS)


def velocity_writer(
    source: StreamSource, state: Folder, alerts: Sink
) -> DataStreamWriter:
    """Flag purchases at which the user's rolling spend exceeds `VELOCITY_LIMIT`.

    Each purchase is added to a running sum on arrival and retracted `VELOCITY_SECONDS` later, so
    cost scales with the number of purchases regardless of how many fall in the same window.
    """

    def process_batch(batch: StatefulBatch) -> DataFrame:
        retraction_time = times.add_seconds("arrived_at", VELOCITY_SECONDS)
        # Retractions have a null partition and offset, so they sort before purchases with the same timestamp.
        negated_amount = money.multiply("amount", lit(-1)).alias("amount")
        retractions = batch.rows.select(
            "user_id",
            retraction_time.alias("arrived_at"),
            negated_amount,
            expr("-1 AS step"),
        )
        rolling_totals = ordered.with_running_aggregates(
            batch.rows.withColumn("step", lit(1)).unionByName(
                retractions, allowMissingColumns=True
            ),
            ["user_id"],
            ["arrived_at", *POSITION_COLUMNS],
            recent_purchases=ordered.total("step"),
            recent_spend=ordered.spend("amount"),
        ).withColumn("recent_spend", money.value("recent_spend"))
        exceeds_limit = isnotnull("msg_offset") & (col("recent_spend") > VELOCITY_LIMIT)
        alerts.append(
            rolling_totals.filter(exceeds_limit).drop("amount", "step"), batch.number
        )
        return batch.rows.filter(retraction_time > batch.clock)

    purchases = parsing.parse_declared_purchases(source.read(ACTIVITY_TOPIC)).filter(
        "user_id IS NOT NULL"
    )
    return foreach_batch_with_state(
        purchases.select(*POSITION_COLUMNS, "user_id", "arrived_at", "amount"),
        state,
        process_batch,
        f"user_id STRING, arrived_at TIMESTAMP, amount {money.MONEY_TYPE}",
        source.disorder_seconds,
    )


def buying_records(activity: DataFrame) -> DataFrame:
    """Return the count, mean amount and maximum amount of each user's archived purchases."""
    return (
        history.purchases(activity)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            count("amount").alias("past_purchases"),
            try_divide(money.total_value("amount"), count("amount")).alias("past_mean"),
            F.max(money.value("amount")).alias("past_largest"),
        )
    )


def run_purchase_history_comparison(
    source: StreamSource, folder: Folder, activity: DataFrame
) -> AppendTable:
    """Write each purchase enriched with the user's purchase statistics, computed from `activity` on the first run."""
    purchase_stats = buying_records(activity)
    stats_table = KeyedTable(
        folder / "buying-records", purchase_stats.schema, ["user_id"]
    )
    if stats_table.is_empty():
        stats_table.upsert(purchase_stats, 0)
    output = AppendTable(folder / "output", COMPARED_PURCHASES_SCHEMA)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(stats_table.lookup(batch_df)) as user_stats:
            enriched_df = salted_join(
                batch_df, user_stats, ["user_id"], POSITION_COLUMNS, "left"
            ).withColumn("above_history", col("amount") > col("past_largest"))
            output.append(
                enriched_df.fillna({"past_purchases": 0, "above_history": False}),
                batch_id,
            )

    purchases = parsing.parse_declared_purchases(source.read(ACTIVITY_TOPIC))
    purchases = purchases.select(
        *POSITION_COLUMNS, "user_id", money.value("amount").alias("amount")
    )
    source.run(foreach_batch(purchases, folder, enrich_batch))
    return output


VELOCITY_ALERTS_JOB = TableJob(
    "velocity-alerts",
    [ACTIVITY_TOPIC],
    velocity_writer,
    f"{POSITION_SCHEMA}, user_id STRING, arrived_at TIMESTAMP, recent_purchases BIGINT, recent_spend DOUBLE",
    types=["purchase"],
)


def expiring_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the activity topic and return the unexpired totals. A total expires an hour after its last purchase."""
    with replay_topics(
        spark,
        data_dir,
        ACTIVITY_TOPIC,
        needs_payload=parsing.may_be_of_type("purchase"),
    ) as source:
        _, unexpired_totals = run_expiring_spend(
            source, create_work_folder(spark, "expiring-spend")
        )
    return unexpired_totals.read().withColumn("total_spend", money.value("total_spend"))


def purchase_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases at which the user's five-minute rolling spend exceeds 1,000."""
    return VELOCITY_ALERTS_JOB.replay(spark, data_dir)


def purchases_above_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed purchases with per-user statistics, flagging those above the user's historical maximum."""
    work_folder = create_work_folder(spark, "above-history")
    with replay_topics(spark, data_dir, ACTIVITY_TOPIC, by=None) as source:
        return run_purchase_history_comparison(
            source, work_folder, archive.activity(spark, data_dir)
        ).read()
