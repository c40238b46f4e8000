"""Trips that were probably sent again with small changes."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.places import is_fixed
from tripclock.functions.timestamps import seconds_between
from tripclock.operators.trips import POSITIONS
from tripclock.plans.workspace import stored
from tripclock.schema import PICKUP_COLUMN, TRIP_COLUMNS

#: Width of a search cell in each dimension, as a multiple of the limit there. Wider cells
#: hold more candidates; narrower ones make more trips lie within reach of a border.
CELL_WIDTH = 10

# Test SQL of the trips with near copies.
NEAR_COPY_TRIPS_SQL = f"""
WITH trips AS (
  SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM taxi_trips) WHERE {" AND ".join(f"{c} <> 0" for c in POSITIONS)})
SELECT {", ".join(f"a.{c}" for c in TRIP_COLUMNS)}, count(*) AS near_copies
FROM trips a JOIN trips b ON a.n <> b.n
  AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 60000000
  AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 60000000
  AND {" AND ".join(f"abs(a.{c} - b.{c}) <= 0.001" for c in POSITIONS)}
  AND (a.VendorID = b.VendorID OR a.VendorID IS NULL OR b.VendorID IS NULL)
GROUP BY ALL
"""


def near_copy_trips(trips: DataFrame, seconds: int = 60, degrees: float = 0.001) -> DataFrame:
    """Trips that have near copies, with the number of them as ``near_copies``.

    Equal records are one trip. Two trips are near copies when pickup and dropoff differ by at most
    ``seconds`` in time and ``degrees`` in each coordinate, and no two known vendors disagree.
    A trip without both times and both places has none.

    Trips of the same vendor, times and places are counted as one spot first, so a record sent
    a million times with other fares is one row of the search. Spots lie in cells of time and place:
    each looks into its own cell, where all spots within reach of that cell are listed, so every pair
    meets once. Pairs are counted where they meet and never shuffled.
    """
    limits = {"began": seconds * 1_000_000, "ended": seconds * 1_000_000, **dict.fromkeys(POSITIONS, degrees)}
    known = (
        trips.where(F.col(PICKUP_COLUMN).isNotNull() & F.col("tpep_dropoff_datetime").isNotNull() & is_fixed(*POSITIONS))
        .distinct()
        .withColumns({"began": _microseconds(PICKUP_COLUMN), "ended": _microseconds("tpep_dropoff_datetime")})
    )
    spots = stored(known.groupBy("VendorID", *limits).agg(F.count("*").alias("trips")), "trip-spots")
    one, listed = spots, spots
    for name, limit in limits.items():
        width, reach = limit * CELL_WIDTH, limit * 1.001
        first, last = (F.floor((F.col(name) + side) / width) for side in (-reach, reach))
        one = one.withColumn(f"{name}_cell", F.floor(F.col(name) / width))
        listed = listed.withColumn(f"{name}_cell", F.explode(F.sequence(first, last)))
    vendors = F.col("one.VendorID"), F.col("other.VendorID")
    near = [F.coalesce(vendors[0] == vendors[1], F.lit(True))]
    for name, limit in limits.items():
        near.append(F.col(f"one.{name}_cell") == F.col(f"other.{name}_cell"))
        near.append(F.abs(F.col(f"one.{name}") - F.col(f"other.{name}")) <= limit)
    # A spot meets itself too, and a trip is no copy of itself.
    copies = (
        one.alias("one")
        .join(listed.alias("other"), reduce(and_, near))
        .groupBy("one.VendorID", *[f"one.{name}" for name in limits])
        .agg((F.sum("other.trips") - 1).alias("near_copies"))
        .where("near_copies > 0")
    )
    same = [F.col(f"trip.{name}").eqNullSafe(F.col(f"found.{name}")) for name in ("VendorID", *limits)]
    found = known.alias("trip").join(copies.alias("found"), reduce(and_, same))
    return found.select(*[f"trip.{name}" for name in TRIP_COLUMNS], "near_copies")


def _microseconds(time: str) -> Column:
    """A wall-clock time as a whole number."""
    return (seconds_between(F.lit("2000-01-01").cast("timestamp_ntz"), time) * 1_000_000).cast("long")
