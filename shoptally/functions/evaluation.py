"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap `column` in a single-row generator so Spark does not inline it into every downstream filter on it.

    Extract struct fields before this step, or the scan reads the entire structs.
    """
    return explode(array(column))
