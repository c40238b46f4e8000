"""Fare estimates from the usual fares of comparable earlier trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.places import is_fixed
from tripclock.functions.timestamps import seconds_between
from tripclock.schema import PICKUP_COLUMN

#: What comparable trips share, closest comparison first, and how many of them a usual fare needs.
COMPARISONS = [
    (["rate", "distance", "duration"], 100),
    (["distance"], 15),
    (["distance_octave"], 5),
    (["duration"], 5),
    ([], 1),
]
#: Miles and seconds outside these ranges are taken for faults of the meter or the clock.
MILES = (0.05, 100)
SECONDS = (30, 20_000)


def _step(value: Column, limits: tuple[float, float], steps: int) -> Column:
    """``value`` on a scale of ``steps`` steps per doubling; NULL outside ``limits``."""
    return F.when(value.between(*limits), F.round(F.log2(value) * steps).cast("int"))


def comparable_trips(trips: DataFrame) -> DataFrame:
    """Add what the comparison of trips goes by; none of it is NULL, and no amount is used.

    A trip without a credible metered distance goes by the distance between its pickup and dropoff
    positions, on a scale of its own.
    """
    east = (F.col("dropoff_longitude") - F.col("pickup_longitude")) * 52
    north = (F.col("dropoff_latitude") - F.col("pickup_latitude")) * 69
    placed = is_fixed("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    straight = F.when(placed, F.sqrt(east * east + north * north))
    metered = _step(F.col("trip_distance"), MILES, 8)
    seconds = seconds_between(PICKUP_COLUMN, "tpep_dropoff_datetime").cast("double")
    return trips.withColumns(
        {
            "rate": F.when(F.col("RateCodeID").between(1, 6), F.col("RateCodeID")).otherwise(0),
            "distance": F.coalesce(metered, 1000 + _step(straight, MILES, 8), F.lit(2000)),
            "duration": F.coalesce(_step(seconds, SECONDS, 2), F.lit(-1)),
        }
    ).withColumn("distance_octave", F.floor(F.col("distance") / 8).cast("int"))


def usual_fares(trips: DataFrame) -> DataFrame:
    """The median fare of each group of comparable trips, for every comparison; NULL fares are left out.

    One pass over the trips. The steps of distance and duration are limited, so the table has some
    tens of thousands of rows at most, however many trips there are.
    """
    keys = ["rate", "distance", "duration", "distance_octave"]
    known = comparable_trips(trips.where(F.col("fare_amount").isNotNull()))
    sets = [[F.col(k) for k in used] for used, _ in COMPARISONS]
    fares = known.groupingSets(sets, *keys).agg(
        F.grouping_id(*keys).alias("kind"), F.median("fare_amount").alias("fare"), F.count("*").alias("trips")
    )
    return fares.select(*keys, F.col("kind").cast("int").alias("kind"), "fare", "trips")


def estimate_fares(trips: DataFrame, usual: DataFrame) -> DataFrame:
    """Add ``estimated_fare`` to every trip: the usual fare of the closest comparison with enough trips.

    It depends on the trip's own details and on ``usual`` (see :func:`usual_fares`, best stored
    before) alone, is 0 only if nothing was learned, and never NULL.
    """
    found = comparable_trips(trips)
    keys = ["rate", "distance", "duration", "distance_octave"]
    fares = []
    for number, (used, least) in enumerate(COMPARISONS):
        kind = sum(1 << (len(keys) - 1 - i) for i, key in enumerate(keys) if key not in used)
        fare = f"fare_{number}"
        fares.append(fare)
        group = usual.where((F.col("kind") == kind) & (F.col("trips") >= least))
        if used:
            found = found.join(group.select(*used, F.col("fare").alias(fare)), used, "left")
        else:
            found = found.withColumn(fare, group.agg(F.max("fare")).scalar())
    return found.select(*trips.columns, F.coalesce(*fares, F.lit(0.0)).alias("estimated_fare"))
