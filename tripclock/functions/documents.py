"""JSON documents in the response form of the results service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripclock.schema import COUNT_COLUMN, HOUR_COLUMN


def count_document(hour: Column | str = HOUR_COLUMN, count: Column | str = COUNT_COLUMN) -> Column:
    """``{"pickup_hour":H,"trip_count":N}`` with keys in that order and ``null`` for a NULL hour."""
    hour = F.col(hour) if isinstance(hour, str) else hour
    count = F.col(count) if isinstance(count, str) else count
    return F.to_json(
        F.struct(hour.alias(HOUR_COLUMN), count.alias(COUNT_COLUMN)),
        {"ignoreNullFields": "false"},
    )
