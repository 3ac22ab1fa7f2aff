"""End-to-end acceptance check: publish historical data, consume it and reconcile the totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptally.operators import history, metrics, parsing
from shoptally.plans.publishing import publish, read_topics, topic_tables
from shoptally.schemas import METRIC_KEY
from shoptally.sources import archive
from shoptally.sources.replay import replay_rows
from shoptally.sources.stream import StreamSource
from shoptally.storage import Folder, create_work_folder
from shoptally.streaming.serving import run_current_metrics


def compare_delivery(
    events: DataFrame, activity: DataFrame, source: StreamSource, state_folder: Folder
) -> DataFrame:
    """Reconcile both metrics per key between the two published tables and the bounded `source`.

    A key is `intact` if both sides match. A purchase without a price or quantity is published with a
    JSON null, which consumers reject, so it is excluded from the expected totals.
    """
    received = (
        run_current_metrics(source, state_folder)
        .read()
        .select(*METRIC_KEY, "records", "metric_value")
    )

    contributions = metrics.build_contributions(
        events, history.purchases(activity).filter("amount IS NOT NULL")
    )
    totals = metrics.totals(
        contributions.withColumn("metric_key", parsing.or_unknown("metric_key"))
    )
    sent = totals.select(*METRIC_KEY, "records", metrics.metric_value())
    return (
        sent.toDF(*METRIC_KEY, "sent_records", "sent_value")
        .join(
            received.toDF(*METRIC_KEY, "received_records", "received_value"),
            list(METRIC_KEY),
            "full",
        )
        .withColumn(
            "intact",
            expr("sent_records <=> received_records AND sent_value <=> received_value"),
        )
    )


def topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical data to table-backed topics, stream it back and compare the totals per key."""
    work_folder = create_work_folder(spark, "round-trip")
    events, activity = archive.read_history_tables(spark, data_dir)
    topics = topic_tables(work_folder / "topics")
    publish(events, activity, topics, "history")
    with replay_rows(read_topics(topics)) as source:
        return compare_delivery(events, activity, source, work_folder)
