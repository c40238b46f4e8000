"""Small daily summaries of the trips that answer questions about any range of days.

A day's summary is its trip count, a KLL sketch of the trip distances and a HyperLogLog sketch of
the pickup places. Summaries of several days merge into one with the same accuracy, so no
question reads the trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.places import grid_cell, is_fixed
from tripclock.schema import PICKUP_COLUMN

#: Size of the distance sketch: ranks are within half a percent, in about 30 kB a day.
DISTANCE_SKETCH = 1600
#: Binary logarithm of the registers of the place sketch: counts are within 1 percent (one standard deviation).
PLACE_SKETCH = 14
PLACES_PER_DEGREE = 1000


def summarize_days(trips: DataFrame) -> DataFrame:
    """One row per pickup day: ``day, trips, distances, places``, the last two being sketches; NULL pickups have none."""
    # The two cell numbers together as one number; a longitude has under 2^20 cells.
    cell = grid_cell("pickup_longitude", PLACES_PER_DEGREE).cast("long") * (1 << 20) + grid_cell("pickup_latitude", PLACES_PER_DEGREE)
    place = F.when(is_fixed("pickup_longitude", "pickup_latitude"), cell)
    days = trips.where(F.col(PICKUP_COLUMN).isNotNull()).groupBy(F.to_date(PICKUP_COLUMN).alias("day"))
    return days.agg(
        F.count("*").alias("trips"),
        F.kll_sketch_agg_double("trip_distance", DISTANCE_SKETCH).alias("distances"),
        F.hll_sketch_agg(place, PLACE_SKETCH).alias("places"),
    )


def answer_ranges(ranges: DataFrame, summaries: DataFrame) -> DataFrame:
    """Trips, typical distances and distinct pickup places of each range ``first_day, last_day``, both included.

    The trip count is exact. Without a distance the median and 95th percentile are NULL.
    """
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.kll_merge_agg_double("distances").alias("distances"),
        F.hll_union_agg("places").alias("places"),
    )
    some = F.kll_sketch_get_n_double("distances") > 0
    return merged.select(
        "first_day",
        "last_day",
        "trips",
        F.when(some, F.kll_sketch_get_quantile_double("distances", F.lit(0.5))).alias("median_distance"),
        F.when(some, F.kll_sketch_get_quantile_double("distances", F.lit(0.95))).alias("p95_distance"),
        F.coalesce(F.hll_sketch_estimate("places"), F.lit(0)).alias("places"),
    )
