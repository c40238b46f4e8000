"""Column expressions: CSV cell typing, timestamp parsing, hours and JSON documents.

Every function here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside whole-stage code generation with no Python worker.
"""

from tripclock.functions.cells import (
    cell_at,
    cell_is_valid,
    split_cells,
    typed_cell,
)
from tripclock.functions.documents import count_document
from tripclock.functions.timestamps import (
    flexible_timestamp,
    hour_of_day,
    is_valid_hour,
    new_york_hour,
    strict_timestamp,
)

__all__ = [
    "cell_at",
    "cell_is_valid",
    "count_document",
    "flexible_timestamp",
    "hour_of_day",
    "is_valid_hour",
    "new_york_hour",
    "split_cells",
    "strict_timestamp",
    "typed_cell",
]
