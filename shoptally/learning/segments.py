"""Behavioural segmentation: k-means on each user's view, search, add-to-cart and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, lit, log1p, posexplode, struct

from shoptally.learning.features import ACTION_COUNT_COLUMNS, action_counts
from shoptally.operators import history
from shoptally.sinks.tables import SnapshotTable
from shoptally.sources import archive
from shoptally.storage import Folder, cached, materialize, create_work_folder

NUM_SEGMENTS = 5


def centroid_table(folder: Folder) -> SnapshotTable:
    return SnapshotTable(folder, "segment INT, centre ARRAY<DOUBLE>")


def count_user_actions(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute the `ACTION_COUNT_COLUMNS` for every user in either table."""
    records = history.all_records(events, activity).filter("user_id IS NOT NULL")
    return records.groupBy("user_id").agg(*action_counts())


def fit_centroids(users: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Fit k-means and return (segment, centre) rows, numbered from least to most active.

    Most users share the same few small counts, so the model is fitted on distinct points weighted by frequency.
    """
    points = users.groupBy(array(*_log_features()).alias("point")).count()
    with cached(points):
        if points.count() <= num_segments:
            centroids = [row.point for row in points.collect()]
        else:
            # Distance-based initialisation would waste a centroid on the single outlier account.
            kmeans = KMeans(
                k=num_segments,
                weightCol="count",
                initMode="random",
                maxIter=30,
                tol=0.02,
                seed=1,
            )
            model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    indexed_centroids = posexplode(
        lit(sorted(centroids, key=sum)).cast("array<array<double>>")
    )
    return users.sparkSession.range(1, numPartitions=1).select(
        indexed_centroids.alias("segment", "centre")
    )


def assign_segments(users: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the `segment` of the nearest centroid. Also works for users not seen during training."""
    distances = [
        struct(
            sum(
                (a - b) * (a - b)
                for a, b in zip(_log_features(), centroid, strict=True)
            ),
            lit(segment),
        )
        for segment, centroid in centroids.collect()
    ]
    nearest = array_min(
        array(*distances).cast("array<struct<distance: double, segment: int>>")
    )
    return users.withColumn("segment", nearest["segment"])


def _log_features() -> list[Column]:
    """Log-transform the action counts for distance calculations, since they span orders of magnitude."""
    return [log1p(name) for name in ACTION_COUNT_COLUMNS]


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's views, searches, cart adds and purchases, and assign one of five segments."""
    work_folder = create_work_folder(spark, "segments")
    users = materialize(
        count_user_actions(*archive.read_history_tables(spark, data_dir)), work_folder
    )
    centroids = centroid_table(work_folder / "centres")
    centroids.replace(fit_centroids(users))
    return assign_segments(users, centroids.read())
