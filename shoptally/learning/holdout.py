"""Holdout week and metric reporting for model evaluation."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql.functions import lit

from shoptally.storage import Folder

logger = logging.getLogger(__name__)

# Models are trained on records that arrived before this cutoff and evaluated on those from then on.
HOLDOUT_START = datetime(2025, 3, 31, tzinfo=UTC)


def report_metrics(model_folder: Folder, metrics: Mapping[str, float | None]) -> None:
    """Log a model's holdout `metrics` and write them as JSON next to the model."""
    logger.info("held-out quality of %s: %s", model_folder.path, metrics)
    columns = (lit(value).cast("double").alias(name) for name, value in metrics.items())
    model_folder.spark.range(1, numPartitions=1).select(*columns).write.json(
        (model_folder / "quality").path
    )
