"""Trips per pickup hour of day, and the row counts a run reports.

All dates share the same 24 buckets; a missing or unparseable pickup time is
one NULL group, so an hourly result has at most 25 rows and the counts always
sum to the input row count. An hour with no trips has no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripclock.functions.timestamps import hour_of_day
from tripclock.schema import COUNT_COLUMN, HOUR_COLUMN, PICKUP_COLUMN

# Test SQL of the hourly counts over a ``taxi_trips`` view.
HOURLY_COUNTS_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count
FROM taxi_trips
GROUP BY 1
"""

# Test SQL of the trips with their pickup hour.
WITH_PICKUP_HOUR_SQL = """
SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour FROM taxi_trips
"""

# Test SQL of the input row count.
ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM taxi_trips"

# Test SQL of the hourly counts next to the input row count.
HOURLY_WITH_INPUT_ROWS_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count,
       (SELECT count(*) FROM taxi_trips) AS input_rows
FROM taxi_trips
GROUP BY 1
"""


def with_pickup_hour(trips: DataFrame, pickup: str = PICKUP_COLUMN) -> DataFrame:
    """Add ``pickup_hour`` (0 to 23, NULL for a NULL pickup) and keep every column."""
    return trips.withColumn(HOUR_COLUMN, hour_of_day(pickup))


def hourly_counts(trips: DataFrame, pickup: str = PICKUP_COLUMN) -> DataFrame:
    """Count trips per pickup hour: ``pickup_hour INT, trip_count BIGINT``.

    Only the pickup column is read; the plan is a partial aggregation in each
    task (at most 25 groups) and one small shuffle for the final counts.
    """
    return (
        trips.select(hour_of_day(pickup).alias(HOUR_COLUMN))
        .groupBy(HOUR_COLUMN)
        .agg(F.count(F.lit(1)).alias(COUNT_COLUMN))
    )


def row_count(trips: DataFrame) -> DataFrame:
    """One row: ``row_count``, every input row counted, repeats and NULLs included."""
    return trips.agg(F.count(F.lit(1)).alias("row_count"))


def hourly_counts_with_input_rows(trips: DataFrame, pickup: str = PICKUP_COLUMN) -> DataFrame:
    """Hourly counts plus ``input_rows``, the input row count, from one scan.

    The input row count is the sum of the hourly counts, taken over the at most
    25 result rows, so the trips are read once and nothing is cached: a later
    run reads the input again and sees any change.
    """
    everything = Window.partitionBy()
    return hourly_counts(trips, pickup).withColumn(
        "input_rows", F.sum(COUNT_COLUMN).over(everything).cast("bigint")
    )


def missing_value_report(trips: DataFrame) -> DataFrame:
    """Per column: ``column_name, null_count, row_count`` from one aggregation.

    Zero coordinates and empty-looking text are values, not NULLs; no row is dropped.
    """
    columns = trips.columns
    counts = trips.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in columns],
    )
    return counts.unpivot(
        "row_count", [f"null__{c}" for c in columns], "column_name", "null_count"
    ).select(
        F.regexp_replace("column_name", "^null__", "").alias("column_name"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )
