"""The results service's two requests, answered as DataFrames of JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripclock.errors import NotFoundError
from tripclock.operators.stored import (
    check_hour,
    hide_internal_columns,
    newest_for_hour,
    to_documents,
)


def serve_all_results(results: DataFrame) -> DataFrame:
    """Every stored count row as a JSON document without internal ids.

    Raises NotFoundError when nothing is stored.
    """
    documents = to_documents(hide_internal_columns(results))
    if documents.isEmpty():
        raise NotFoundError("no stored results")
    return documents


def serve_hour_lookup(results: DataFrame, hour: int) -> DataFrame:
    """The newest stored count of ``hour`` as one JSON document.

    Raises InvalidHourError before any read for an hour outside 0 to 23, and
    NotFoundError when the hour has no stored row.
    """
    check_hour(hour)
    documents = to_documents(newest_for_hour(results, hour))
    if documents.isEmpty():
        raise NotFoundError(f"no stored count for hour {hour}")
    return documents
