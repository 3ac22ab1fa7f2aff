"""Read the results topic, which mixes three message schemas from the running and windowed jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    from_json,
    lit,
    max_by,
    when,
)

from shoptally.functions.evaluation import with_pushdown_barrier
from shoptally.schemas import METRIC_KEY

# Union of the fields of all three message schemas.
_RESULT_FIELDS = """
    metric STRING, metric_key STRING, metric_value DOUBLE, event_type STRING, count BIGINT,
    user_id STRING, total_spend DOUBLE, updated_at STRING
"""


def parse_results(messages: DataFrame) -> DataFrame:
    """Return `msg_value` with its parsed `job_kind`, `metric`, `metric_key`, `metric_value` and `updated_at`.

    A message with a `count` or a `total_spend` comes from the running job. Messages without a
    metric are dropped.
    """
    body = col("body")
    running_value = coalesce(body["count"], body["total_spend"])
    utc_text = concat(btrim(body["updated_at"], lit("Z")), lit("Z"))
    return (
        messages.withColumn(
            "body", with_pushdown_barrier(from_json("msg_value", _RESULT_FIELDS))
        )
        .filter(body["metric"].isNotNull())
        .select(
            "msg_value",
            when(running_value.isNull(), "windowed")
            .otherwise("running")
            .alias("job_kind"),
            body["metric"].alias("metric"),
            coalesce(body["metric_key"], body["event_type"], body["user_id"]).alias(
                "metric_key"
            ),
            coalesce(body["metric_value"], running_value).alias("metric_value"),
            utc_text.try_cast("timestamp").alias("updated_at"),
        )
    )


def get_latest_results(messages: DataFrame) -> DataFrame:
    """Return the latest value and the number of `updates` per job kind, metric and key.

    Delivery is at-least-once, so messages are deduplicated before counting.
    """
    updates = parse_results(messages.select("msg_value").distinct())
    return updates.groupBy("job_kind", *METRIC_KEY).agg(
        count("*").alias("updates"),
        max_by("metric_value", "updated_at").alias("metric_value"),
        F.max("updated_at").alias("updated_at"),
    )
