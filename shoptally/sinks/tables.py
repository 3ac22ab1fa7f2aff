"""Parquet tables with atomic, idempotent writes that are safe to retry.

Every write is staged in a hidden folder and then renamed into place. Readers therefore never see a
partial batch, and a redelivered batch is skipped because its folder already exists. Like Spark's
own checkpoints, this requires a file system with atomic renames. Each table supports a single
writer, except that an `AppendTable` can have several if they use different labels.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from shoptally.operators.joins import adaptive_join
from shoptally.storage import Folder, OwnedFolder, cached

logger = logging.getLogger(__name__)


class _Table:
    """Base table stored as `batch=<label>` subfolders, each optionally partitioned by the `divided_by` column.

    Rows are rebalanced to limit the files per partition. Set `few_divisions` to skip that shuffle
    when there are only a few partitions.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        divided_by: str | None = None,
        few_divisions: bool = False,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(
            schema if isinstance(schema, str) else schema.simpleString()
        )
        self._divided_by = divided_by
        self._few_divisions = few_divisions
        self._written: dict[str, OwnedFolder] = {}
        self._retired: set[str] = set()

    def is_empty(self) -> bool:
        """Return True if no batch has been written yet."""
        return not self._labels()

    def batch_count(self) -> int:
        return len(self._labels())

    def _labels(self) -> list[str]:
        return [name.removeprefix("batch=") for name in self.folder.names("batch=")]

    def _batch(self, label: str) -> Folder:
        return self.folder / f"batch={label}"

    def _publish(self, df: DataFrame, label: str, **options: str) -> OwnedFolder:
        df = df.to(self.schema)
        if self._divided_by and not self._few_divisions:
            # Unlike repartition, rebalance can split a skewed partition across multiple write tasks.
            df = df.hint("rebalance", self._divided_by)
        staging_folder = self.folder.fresh("_writing")
        df.write.options(timeZone="UTC", **options).parquet(
            staging_folder.path, partitionBy=self._divided_by
        )
        return staging_folder.move_to(self._batch(label))

    def _read(self, folders: Sequence[Folder], *extra_columns: str) -> DataFrame:
        schema = StructType([*self.schema.fields]).add("batch", "string")
        reader = self.folder.spark.read.schema(schema).option("timeZone", "UTC")
        if folders:
            reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *self.schema.names, *extra_columns
        )

    def _keep_only(self, *labels: str) -> None:
        superseded_labels = set(self._labels()) - set(labels)
        for label in sorted(superseded_labels - self._retired):
            _clean_up_superseded(self._written.pop(label, self._batch(label)))
        self._retired = superseded_labels


def _clean_up_superseded(folder: Folder) -> None:
    """Delete a superseded folder if this run wrote it. Folders from earlier runs are only logged."""
    if isinstance(folder, OwnedFolder):
        folder.remove()
    else:
        logger.info("superseded and safe to delete: %s", folder.path)


def _format_batch_label(batch_id: int) -> str:
    return f"{batch_id:012d}"


def write_noop(df: DataFrame) -> None:
    """Evaluate `df` and discard the output. A stream commits its state only when its rows are consumed."""
    df.write.format("noop").mode("append").save()


def write_with_counts(
    df: DataFrame,
    count_conditions: Sequence[Column],
    write: Callable[[DataFrame], object],
) -> list[int]:
    """Call `write` and return the number of written rows matching each of `count_conditions`."""
    if not count_conditions:
        write(df)
        return []
    observation = Observation()
    write(
        df.observe(
            observation,
            *(
                count_if(condition).alias(str(i))
                for i, condition in enumerate(count_conditions)
            ),
        )
    )
    return [observation.get.get(str(i), 0) for i in range(len(count_conditions))]


class AppendTable(_Table):
    """Append-only table that writes each batch exactly once."""

    def holds(self, label: int | str) -> bool:
        return self._batch(str(label)).exists()

    def append(
        self, df: DataFrame, label: int | str, *count_conditions: Column
    ) -> list[int]:
        """Write `df` unless the batch already exists. The returned counts always reflect the stored batch."""
        if not self.holds(label):
            return write_with_counts(
                df,
                count_conditions,
                lambda observed_df: self._publish(observed_df, str(label)),
            )
        write_noop(df)
        return (
            list(self.read(label).agg(*map(count_if, count_conditions)).first())
            if count_conditions
            else []
        )

    def read(self, label: int | str | None = None) -> DataFrame:
        """Read the whole table, or a single batch if `label` is given."""
        folder = self.folder if label is None else self._batch(str(label))
        return self._read([folder] if folder.exists() else [])

    def stream(self) -> DataFrame:
        """Stream the existing rows, followed by each new batch."""
        stream_df = self.folder.spark.readStream.schema(self.schema).parquet(
            self.folder.create().path
        )
        return stream_df.select(*self.schema.names)


class SnapshotTable(_Table):
    """Table that is overwritten in full. The previous version is retained for active readers and retries."""

    def replace(
        self, df: DataFrame, version: int | None = None, keep_previous: bool = True
    ) -> None:
        labels = self._labels()
        if version is None:
            version = int(labels[-1]) + 1 if labels else 0
        label = _format_batch_label(version)
        if label in labels:
            return
        self._written[label] = self._publish(df, label)
        self._keep_only(label, *(labels[-1:] if keep_previous else []))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one earlier than `before`."""
        labels = [
            label for label in self._labels() if before is None or int(label) < before
        ]
        return self._read([self._batch(label) for label in labels[-1:]])


class KeyedTable(_Table):
    """Merge-on-read table with one row per key. Upsert cost scales with batch size rather than table size.

    Each batch writes only its own rows, and reads return the latest row per key. Every `merge_every`
    batches at one level are compacted into one at the next, so a row is rewritten only a logarithmic
    number of times. Files are sorted by the key's hash bucket, so a lookup can skip the row groups
    of all buckets it does not need.
    """

    _BUCKETS = 4096
    _ROW_GROUP_BYTES = 1 << 19

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        merge_every: int = 10,
    ):
        super().__init__(folder, schema)
        self.keys = list(keys)
        self._columns = list(self.schema.names)
        self.schema = StructType([*self.schema.fields]).add("_bucket", "integer")
        self._merge_every = merge_every

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. `updates_df` must have one row per key."""
        active_labels = self._current()
        if active_labels and active_labels[-1] >= _format_batch_label(batch_id):
            write_noop(updates_df)
            return
        level, labels_to_compact = 0, []
        while (
            len(
                level_labels := [
                    label
                    for label in active_labels
                    if _compaction_level(label) == level
                ]
            )
            >= self._merge_every - 1
        ):
            level, labels_to_compact = level + 1, labels_to_compact + level_labels
        label = f"{_format_batch_label(batch_id)}-{level}"
        batch_df = self._bucketed(updates_df).to(self.schema)
        if labels_to_compact:
            versions_df = self._versions(labels_to_compact).unionByName(
                batch_df.withColumn("batch", lit(label))
            )
            batch_df = self._bucketed(self._newest(versions_df.repartition("_bucket")))
        row_group_options = {"parquet.block.size": str(self._ROW_GROUP_BYTES)}
        self._written[label] = self._publish(
            batch_df.sortWithinPartitions("_bucket"), label, **row_group_options
        )
        # Retain the compaction inputs until the next batch, for active readers and retries.
        self._keep_only(*active_labels, label)

    def read(self) -> DataFrame:
        return self._newest(self._versions(self._current()))

    def lookup(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored row for each key in `df`, as of the start of batch `before`. `df` should be cached."""
        stored_df = self._versions(labels := self._current(before))
        if not labels:
            return stored_df.select(*self._columns)
        buckets = [
            bucket
            for (bucket,) in self._bucketed(df).select("_bucket").distinct().collect()
        ]
        pruned_df = stored_df.filter(
            f"_bucket IN ({', '.join(map(str, buckets or [-1]))})"
        )
        return self._newest(
            adaptive_join(
                pruned_df, df.select(*self.keys).distinct(), self.keys, "semi"
            )
        )

    @contextmanager
    def added_to(self, df: DataFrame, before: int) -> Iterator[DataFrame]:
        """Yield the union of `df` and its `lookup` result. Both stay cached until the context exits."""
        with cached(df), cached(
            self.lookup(df, before), only_if=not self.is_empty()
        ) as stored_df:
            yield df.unionByName(stored_df, allowMissingColumns=True)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        key_columns = (col(key).cast(self.schema[key].dataType) for key in self.keys)
        return df.withColumn(
            "_bucket", pmod(xxhash64(*key_columns), lit(self._BUCKETS)).cast("int")
        )

    def _current(self, before: int | None = None) -> list[str]:
        """Return the labels of batches that have not been compacted into a later, higher-level batch."""
        active_labels = []
        for label in self._labels():
            if before is None or label < _format_batch_label(before):
                active_labels = [
                    *(
                        prev_label
                        for prev_label in active_labels
                        if _compaction_level(prev_label) >= _compaction_level(label)
                    ),
                    label,
                ]
        return active_labels

    def _versions(self, labels: Sequence[str]) -> DataFrame:
        return self._read([self._batch(label) for label in labels], "batch")

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in self._columns if name not in self.keys)
        )
        latest_df = versions_df.groupBy("_bucket", *self.keys).agg(
            max_by(value_struct, "batch").alias("_newest")
        )
        return latest_df.select(*self.keys, "_newest.*").select(*self._columns)


def _compaction_level(label: str) -> int:
    return int(label.partition("-")[2])


class DatePartitionedTable(_Table):
    """Table partitioned by date. Each load atomically overwrites only the partitions it contains.

    Overwritten partitions are retained until the next load, for active readers.
    """

    def __init__(self, folder: Folder, schema: str, date_column: str):
        super().__init__(folder, schema, date_column)
        self._listings: dict[str, list[str]] = {}
        self._replaced: list[Folder] = []

    def loads(self) -> list[str]:
        """Return the names of completed loads, oldest first."""
        return [label.partition("-")[2] for label in self._labels()]

    def replace_dates(self, df: DataFrame, load_name: str) -> None:
        label = f"{_format_batch_label(self.batch_count())}-{load_name}"
        previous_folders = self.date_folders()
        self._written[label] = self._publish(df, label)
        for folder in self._replaced:
            _clean_up_superseded(folder)
        current_folders = self.date_folders()
        self._replaced = [
            folder
            for date, folder in previous_folders.items()
            if current_folders[date].path != folder.path
        ]

    def date_folders(self) -> dict[str, Folder]:
        """Map each ISO date string to its partition folder in the latest load containing that date."""
        prefix, folders = f"{self._divided_by}=", {}
        for label in self._labels():
            batch_folder = self._written.get(label, self._batch(label))
            if label not in self._listings:
                self._listings[label] = batch_folder.names(prefix)
            folders |= {
                name.removeprefix(prefix): batch_folder / name
                for name in self._listings[label]
            }
        return folders

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for the given ISO dates."""
        folders = self.date_folders()
        selected_dates = folders.keys() if dates is None else folders.keys() & dates
        return self._read([folders[date] for date in sorted(selected_dates)])
