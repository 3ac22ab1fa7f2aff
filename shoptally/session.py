"""SparkSession setup and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def session_builder(app_name: str = "shoptally") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The jobs also run on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
        # Recording a Python call site for every column slows down each micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in nested JSON, keeping the last value, unless the setting is already configured.

    Spark reads the setting at execution time, so raw message sources leave it enabled.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_SETTING, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks, even before all executors have registered."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
