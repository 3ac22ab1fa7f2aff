"""Per-user action count features shared by several models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

_ACTION_FILTERS = {
    "page_views": ("event_type", "page_view"),
    "searches": ("activity_type", "search"),
    "cart_adds": ("activity_type", "add_to_cart"),
    "purchases": ("activity_type", "purchase"),
}
ACTION_COUNT_COLUMNS = tuple(_ACTION_FILTERS)


def action_counts() -> list[Column]:
    """Return the aggregates named in `ACTION_COUNT_COLUMNS`, for rows with `event_type` and `activity_type`."""
    return [
        count_if(col(column) == action).alias(name)
        for name, (column, action) in _ACTION_FILTERS.items()
    ]
