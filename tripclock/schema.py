"""Schemas of the trip records, the landing tables and the stored results."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 19 trip columns in file order; CSV cells bind to them by position.
TRIP_COLUMN_TYPES: tuple[tuple[str, str], ...] = (
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("pickup_longitude", "double"),
    ("pickup_latitude", "double"),
    ("RateCodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
)

TRIP_COLUMNS: tuple[str, ...] = tuple(name for name, _ in TRIP_COLUMN_TYPES)
PICKUP_COLUMN = "tpep_pickup_datetime"
HOUR_COLUMN = "pickup_hour"
COUNT_COLUMN = "trip_count"


def _spark_type(kind: str, zoned: bool) -> DataType:
    if kind == "int":
        return IntegerType()
    if kind == "double":
        return DoubleType()
    if kind == "string":
        return StringType()
    return TimestampType() if zoned else TimestampNTZType()


def trip_schema(zoned: bool = False) -> StructType:
    """The fixed trip schema, every column nullable.

    Timestamps are wall-clock ``TIMESTAMP_NTZ`` by default, so the hour of a
    pickup never depends on the session time zone. ``zoned=True`` gives
    ``TIMESTAMP`` columns for inputs that carry UTC offsets.
    """
    return StructType(
        [StructField(name, _spark_type(kind, zoned), True) for name, kind in TRIP_COLUMN_TYPES]
    )


TRIP_SCHEMA = trip_schema()

# Hourly counts as the batch and streaming jobs produce them.
HOURLY_SCHEMA = StructType(
    [
        StructField(HOUR_COLUMN, IntegerType(), True),
        StructField(COUNT_COLUMN, LongType(), False),
    ]
)

# One stored count row per hour per run, as the result table holds it.
RESULT_SCHEMA = StructType(
    [
        StructField("doc_id", StringType(), False),
        StructField("run_id", LongType(), False),
        StructField("written_at", TimestampNTZType(), False),
        StructField(HOUR_COLUMN, IntegerType(), True),
        StructField(COUNT_COLUMN, LongType(), False),
    ]
)
RESULT_COLUMNS: tuple[str, ...] = tuple(f.name for f in RESULT_SCHEMA.fields)
INTERNAL_RESULT_COLUMNS: tuple[str, ...] = ("doc_id", "run_id", "written_at")

# Landing files stored as text lines, and the listing of the landing folder.
LINES_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)
LANDING_FILES_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), False),
        StructField("arrived_at", TimestampNTZType(), False),
    ]
)

# The request log of single-hour lookups.
LOOKUP_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("requested_at", TimestampNTZType(), False),
        StructField("hour", IntegerType(), True),
    ]
)

FIRST_HOUR = 0
LAST_HOUR = 23
