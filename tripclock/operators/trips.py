"""Typed trips prepared for analysis, and the daily statement of their amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.schema import PICKUP_COLUMN, TRIP_COLUMNS

POSITIONS = [c for c in TRIP_COLUMNS if c.endswith(("longitude", "latitude"))]
AMOUNTS = list(TRIP_COLUMNS[TRIP_COLUMNS.index("fare_amount") :])

# Test SQL of the distinct trips with their copies and problems.
DISTINCT_TRIPS_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)}, count(*) AS copies, list_filter([
  CASE WHEN {" OR ".join(f"{c} IS NULL" for c in TRIP_COLUMNS)} THEN 'missing_value' END,
  CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'bad_times' END,
  CASE WHEN {" OR ".join(f"{c} = 0" for c in POSITIONS)} THEN 'no_position' END,
  CASE WHEN {" OR ".join(f"{c} < 0" for c in AMOUNTS)} THEN 'negative_amount' END], lambda x: x IS NOT NULL) AS problems
FROM taxi_trips GROUP BY ALL
"""

# Test SQL of each vendor's daily amounts.
VENDOR_STATEMENT_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID, count(*) AS trips,
       {", ".join(f"CAST(round(coalesce(sum(CAST({c} AS DECIMAL(38, 10))), 0), 2) AS DOUBLE) AS {c}" for c in AMOUNTS)},
       count(*) FILTER (WHERE total_amount IS NULL OR abs(CAST(total_amount AS DECIMAL(38, 10))
         - ({" + ".join(f"coalesce(CAST({c} AS DECIMAL(38, 10)), 0)" for c in AMOUNTS[:-1])})) > 0.005) AS unbalanced_trips
FROM taxi_trips GROUP BY 1, 2
"""


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct trip with its number of ``copies`` and its ``problems``.

    Problems are ``missing_value`` (any column NULL), ``bad_times`` (dropoff before pickup),
    ``no_position`` (a coordinate of 0) and ``negative_amount``. A NULL causes only the first.
    """
    amiss = {
        "missing_value": F.greatest(*[F.col(c).isNull() for c in TRIP_COLUMNS]),
        "bad_times": F.col("tpep_dropoff_datetime") < F.col(PICKUP_COLUMN),
        "no_position": F.greatest(*[F.col(c) == 0 for c in POSITIONS]),
        "negative_amount": F.least(*AMOUNTS) < 0,
    }
    names = F.array_compact(F.array(*[F.when(found, name) for name, found in amiss.items()]))
    return trips.groupBy(*TRIP_COLUMNS).agg(F.count("*").alias("copies")).withColumn("problems", names)


def vendor_statement(trips: DataFrame) -> DataFrame:
    """Per pickup date and vendor: trips, the sum of each amount, and trips whose total is off.

    Amounts are summed as decimals, so the result does not depend on the order of rows. A total
    is off when it is NULL or differs by over half a cent from the sum of its parts.
    """
    exact = {c: F.col(c).try_cast("decimal(38,10)") for c in AMOUNTS}
    parts = sum((F.coalesce(exact[c], F.lit(0)) for c in AMOUNTS[1:-1]), F.coalesce(exact[AMOUNTS[0]], F.lit(0)))
    balanced = F.abs(exact["total_amount"] - parts) <= F.lit("0.005").cast("decimal(4,3)")
    return trips.groupBy(F.to_date(PICKUP_COLUMN).alias("pickup_date"), "VendorID").agg(
        F.count("*").alias("trips"),
        *[F.round(F.coalesce(F.sum(exact[c]), F.lit(0)), 2).cast("double").alias(c) for c in AMOUNTS],
        F.count_if(~F.coalesce(balanced, F.lit(False))).alias("unbalanced_trips"),
    )
