"""Retention policy that deletes dormant users' records from a working copy of the history.

Daily aggregates of the deleted records are retained without user ids, so totals still reconcile.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    unix_micros,
    when,
)

from shoptally.functions import money, times
from shoptally.operators import history
from shoptally.operators.joins import adaptive_join
from shoptally.sinks.tables import AppendTable, SnapshotTable
from shoptally.sources import archive
from shoptally.storage import materialize, scratch_folder, create_work_folder


class RetainedHistory:
    """Creates and stores its own copies of both history tables, so erasure never modifies the source files."""

    def __init__(self, events: DataFrame, activity: DataFrame):
        self.folder = create_work_folder(events.sparkSession, "retained-history")
        self._tables = []
        for name, records in (("events", events), ("activity", activity)):
            self._tables.append(SnapshotTable(self.folder / name, records.schema))
            self._tables[-1].replace(records)
        schema = f"source_name STRING, arrival_date DATE, records BIGINT, users BIGINT, spend {money.MONEY_TYPE}"
        self._erased = AppendTable(self.folder / "erased", schema)
        self._version = 0
        self._unfinished: timedelta | None = None

    def read(self) -> list[DataFrame]:
        """Return the retained events and activity."""
        return [table.read() for table in self._tables]

    def erase_dormant_users(self, retention: timedelta) -> None:
        """Erase users whose last record arrived more than `retention` before the latest arrival overall.

        A partially failed erasure is completed first, without double-counting its records.
        """
        if self._unfinished is not None:
            self._erase(self._unfinished)
        self._version, self._unfinished = self._version + 1, retention
        self._erase(retention)
        self._unfinished = None

    def _erase(self, retention: timedelta) -> None:
        """Run one erasure. Writes are tagged with the version, so a retry skips those that succeeded."""
        records = history.all_records(*self.read())
        latest_micros = records.agg(F.max(unix_micros("arrived_at"))).first()[0] or 0
        last_seen = records.groupBy("user_id").agg(
            F.max(unix_micros("arrived_at")).alias("micros")
        )
        is_dormant = isnotnull("user_id") & (
            col("micros") < latest_micros - retention // timedelta(microseconds=1)
        )
        with scratch_folder(self.folder.spark, "dormant") as scratch:
            dormant_users = materialize(
                last_seen.filter(is_dormant).select("user_id"), scratch
            )
            if dormant_users.isEmpty():
                return
            records_to_erase = adaptive_join(
                records, dormant_users, ["user_id"], "semi"
            )
            self._erased.append(
                _aggregate_daily(
                    records_to_erase, count_distinct("user_id").alias("users")
                ),
                self._version,
            )
            for table in self._tables:
                retained_records = adaptive_join(
                    table.read(), dormant_users, ["user_id"], "anti"
                )
                table.replace(retained_records, self._version, keep_previous=False)

    def daily_figures(self) -> DataFrame:
        """Return retained and erased totals per table and arrival date."""
        retained_totals = _aggregate_daily(
            history.all_records(*self.read())
        ).withColumnsRenamed({"records": "kept", "spend": "kept_spend"})
        return (
            retained_totals.unionByName(self._erased.read(), allowMissingColumns=True)
            .groupBy("source_name", "arrival_date")
            .agg(
                F.sum("kept").alias("kept_records"),
                F.sum("records").alias("erased_records"),
                F.sum("users").alias("erased_users"),
                money.total_value("kept_spend").alias("kept_spend"),
                money.total_value("spend").alias("erased_spend"),
            )
            .fillna(0)
        )


def _aggregate_daily(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    amount = money.amount_with_defaults(col("details.price"), col("details.quantity"))
    spend = money.total(when(col("activity_type") == "purchase", amount))
    daily_groups = records.groupBy(
        "source_name", times.utc_date("arrived_at").alias("arrival_date")
    )
    return daily_groups.agg(
        count("*").alias("records"), spend.alias("spend"), *extra_aggs
    )


def dormant_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users inactive for over three weeks from a copy of the history and report daily totals."""
    retained_history = RetainedHistory(*archive.read_history_tables(spark, data_dir))
    retained_history.erase_dormant_users(timedelta(days=21))
    return retained_history.daily_figures()
