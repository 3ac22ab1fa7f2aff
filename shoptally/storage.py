"""Helpers for managing folders and intermediate results on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from shoptally.session import settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with `prefix`, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def fresh(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder."""
        return OwnedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")


class OwnedFolder(Folder):
    """A folder allocated by this run through `Folder.fresh`. Only these can be moved or deleted."""

    def __truediv__(self, name: str) -> OwnedFolder:
        return OwnedFolder(self.spark, f"{self.path}/{name}")

    def move_to(self, target: Folder) -> OwnedFolder:
        """Atomically rename the folder to `target`, so readers never see partial contents."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")
        return OwnedFolder(self.spark, target.path)

    def remove(self) -> None:
        self._files.delete(self._location, True)


def create_work_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a new folder under `spark.checkpoint.dir`, which survives executor loss.

    The setting is optional only in local mode, which falls back to a temp folder deleted at process exit.
    """
    base_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_path = f"file:{_get_process_temp_dir().name}"
    return (Folder(spark, base_path) / "shoptally").fresh(purpose)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shoptally-", ignore_cleanup_errors=True)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[OwnedFolder]:
    """Yield a temporary work folder and delete it on exit."""
    folder = create_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(rows: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates the lineage: downstream steps can scan the result repeatedly, and losing an
    executor costs only a re-read.
    """
    spark = rows.sparkSession
    folder = (
        parent_folder.fresh("table")
        if parent_folder
        else create_work_folder(spark, "table")
    )
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame, only_if: bool = True) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block, unless `only_if` is false."""
    if not only_if:
        yield rows
        return
    # Let AQE coalesce partitions; otherwise a small cached aggregate keeps one task per shuffle partition.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
