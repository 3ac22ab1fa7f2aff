"""A streaming reduce by key with a caller-supplied associative function."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from shoptally.functions import money
from shoptally.operators import history, ordered, parsing
from shoptally.schemas import RECORD_ORDER
from shoptally.sinks.tables import KeyedTable
from shoptally.sinks.topics import Sink
from shoptally.sources import archive
from shoptally.sources.replay import replay_rows
from shoptally.storage import Folder, cached, create_work_folder
from shoptally.streaming.batches import foreach_batch


class KeyedReduce:
    """Reduces a stream's `value` per `key` with `combine(earlier, later)`, sorted by the `order` columns.

    `combine` is built from column expressions and runs in the JVM. It must be associative, so that
    a hot key's records can be reduced in parallel; it need not be commutative. `table` stores the
    current (key, value) rows between batches.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        state: Folder,
        key: Column,
        value: Column,
        order: Sequence[str],
        combine: ordered.Combine,
    ):
        self._rows = stream_df.select(key.alias("key"), value.alias("value"), *order)
        self._state = state
        self._order = order
        self._combine = combine
        self.table = KeyedTable(
            state / "values", self._rows.select("key", "value").schema, ["key"]
        )

    def writer(self, changelog_sink: Sink | None = None) -> DataStreamWriter:
        """Build a writer that upserts each batch's updates into `table` and appends them to `changelog_sink`, if set."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stored values have null ordering columns, so each sorts before the new records for its key.
            with self.table.added_to(batch_df, before=batch_id) as combined_df:
                updates_df = ordered.fold_by_key(
                    combined_df, ["key"], self._order, "value", self._combine
                )
                with cached(updates_df, only_if=bool(changelog_sink)):
                    if changelog_sink:
                        changelog_sink.append(updates_df, batch_id)
                    self.table.upsert(updates_df, batch_id)

        return foreach_batch(self._rows, self._state, process_batch)


def _initial_purchase_stats() -> Column:
    return struct(
        lit(1).cast("bigint").alias("purchases"),
        col("amount").alias("total_spend"),
        money.value("amount").alias("smallest_amount"),
        money.value("amount").alias("largest_amount"),
        col("product").alias("first_product"),
        col("product").alias("last_product"),
    )


def _merge_purchase_stats(earlier: Column, later: Column) -> Column:
    return struct(
        earlier.purchases + later.purchases,
        money.add(earlier.total_spend, later.total_spend),
        least(earlier.smallest_amount, later.smallest_amount),
        greatest(earlier.largest_amount, later.largest_amount),
        earlier.first_product,
        later.last_product,
    )


def keyed_reduce_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's purchase count, total, min/max amount and first/last product with a keyed reduce."""
    purchases_df = history.purchases(archive.activity(spark, data_dir), defaults=True)
    with replay_rows(
        purchases_df.select("user_id", "product", "amount", *RECORD_ORDER)
    ) as source:
        reducer = KeyedReduce(
            source.read(),
            create_work_folder(spark, "keyed-reduce"),
            key=parsing.or_unknown("user_id"),
            value=_initial_purchase_stats(),
            order=RECORD_ORDER,
            combine=_merge_purchase_stats,
        )
        source.run(reducer.writer())
    stats_df = reducer.table.read().select(col("key").alias("user_id"), "value.*")
    return stats_df.withColumn("total_spend", money.value("total_spend"))
