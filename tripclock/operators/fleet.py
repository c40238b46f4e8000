"""How many taxis are under way, and how long trips between areas take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripclock.functions.places import grid_cell, is_on_earth
from tripclock.functions.timestamps import seconds_between, start_of_hour, wall_clock
from tripclock.operators.demand import AREAS_PER_DEGREE
from tripclock.schema import PICKUP_COLUMN

# Test SQL of the trips under way in each hour of January 2015.
TRIPS_ON_THE_ROAD_SQL = """
WITH trips AS (
  SELECT DISTINCT * FROM taxi_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_dropoff_datetime > '2015-01-01' AND tpep_pickup_datetime < '2015-02-01'),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2015-01-31 23:00', INTERVAL 1 HOUR)) AS h),
moments AS (
  SELECT h, h AS t FROM hours
  UNION SELECT date_trunc('hour', tpep_pickup_datetime), tpep_pickup_datetime FROM trips WHERE tpep_pickup_datetime >= '2015-01-01'),
levels AS (
  SELECT h, t, (SELECT count(*) FROM trips WHERE tpep_pickup_datetime <= t AND tpep_dropoff_datetime > t) AS level FROM moments),
peaks AS (SELECT h, max(level) AS peak, arg_min(t, (-level, t)) AS peak_at FROM levels GROUP BY h),
shares AS (
  SELECT h, sum(epoch_us(least(tpep_dropoff_datetime, h + INTERVAL 1 HOUR)) - epoch_us(greatest(tpep_pickup_datetime, h))) AS us
  FROM hours JOIN trips ON tpep_pickup_datetime < h + INTERVAL 1 HOUR AND tpep_dropoff_datetime > h GROUP BY h)
SELECT h AS hour_start, peak, peak_at, coalesce(us, 0) / 3.6e9 AS mean_trips FROM peaks LEFT JOIN shares USING (h)
"""

# Test SQL of the travel times between areas.
AREA_TRAVEL_TIMES_SQL = """
SELECT CAST(floor(pickup_longitude * 50) AS INT) AS from_x, CAST(floor(pickup_latitude * 50) AS INT) AS from_y,
       CAST(floor(dropoff_longitude * 50) AS INT) AS to_x, CAST(floor(dropoff_latitude * 50) AS INT) AS to_y,
       CAST(hour(tpep_pickup_datetime) AS INT) AS pickup_hour, count(*) AS trips,
       quantile_disc(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime), 0.5) / 1e6 AS median_seconds,
       quantile_disc(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime), 0.9) / 1e6 AS slow_seconds
FROM taxi_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
  AND pickup_longitude BETWEEN -180 AND 180 AND dropoff_longitude BETWEEN -180 AND 180
  AND pickup_latitude BETWEEN -90 AND 90 AND dropoff_latitude BETWEEN -90 AND 90
  AND pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0
GROUP BY ALL
"""


def trips_on_the_road(trips: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Per clock hour from ``since`` to ``until``: the most trips under way at once, when first, and the average.

    Equal records are one trip. A trip is under way from its pickup up to, not including, its
    dropoff; trips without both times in that order never are. Returns ``hour_start, peak,
    peak_at, mean_trips``, quiet hours included.

    Every trip adds one at its pickup and takes one at its dropoff. The changes are summed per moment,
    then per minute; a running sum over the minutes (as many as the period has) is carried into
    each of them, so no busy hour is worked through in one task.
    """
    first, last = wall_clock(since), wall_clock(until)
    began, ended = F.col(PICKUP_COLUMN), F.col("tpep_dropoff_datetime")
    under_way = trips.where((ended > began) & (ended > first) & (began < last)).distinct()
    change = F.explode(
        F.array(
            F.struct(F.greatest(began, first).alias("at"), F.lit(1).alias("change")),
            F.struct(ended.alias("at"), F.lit(-1).alias("change")),
        )
    )
    changes = under_way.select(change.alias("c")).select("c.at", "c.change").where(F.col("at") < last)
    hours = F.sequence(first, wall_clock(until - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    quiet = trips.sparkSession.range(1).select(F.explode(hours).alias("at"), F.lit(0).alias("change"))
    moments = changes.unionByName(quiet).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("hour_start", start_of_hour("at")).withColumn("minute", F.minute("at"))
    minutes = moments.groupBy("hour_start", "minute").agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("hour_start", "minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select("hour_start", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("hour_start", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = moments.join(carried, ["hour_start", "minute"]).withColumn("level", F.col("carried") + F.sum("change").over(so_far))
    left = 3600 - seconds_between("hour_start", "at")
    at_start = F.col("at") == F.col("hour_start")
    # What is under way at the start of an hour counts for all of it, each change for what is left of it.
    share = F.when(at_start, F.col("level") * 3600).otherwise(F.col("change") * left)
    busiest = F.min(F.struct((-F.col("level")).alias("less"), "at"))
    return levels.groupBy("hour_start").agg(busiest.alias("busiest"), F.sum(share).alias("seconds")).select(
        "hour_start",
        (-F.col("busiest.less")).alias("peak"),
        F.col("busiest.at").alias("peak_at"),
        ((F.col("seconds") * 1_000_000).cast("double") / 3.6e9).alias("mean_trips"),
    )


def area_travel_times(trips: DataFrame) -> DataFrame:
    """Per pickup area, dropoff area and pickup hour of day: trips, their median travel time and that of a slow one.

    Nine of ten trips take no longer than the slow one. Both times are exact: travel times per group are
    counted by value, and are few beside the trips.
    """
    places = [("pickup_longitude", "pickup_latitude"), ("dropoff_longitude", "dropoff_latitude")]
    seconds = seconds_between(PICKUP_COLUMN, "tpep_dropoff_datetime").cast("double")
    usable = trips.where((F.col("tpep_dropoff_datetime") > F.col(PICKUP_COLUMN)) & is_on_earth(*places))
    rows = usable.select(
        *[
            grid_cell(degrees, AREAS_PER_DEGREE).alias(name)
            for name, degrees in zip(["from_x", "from_y", "to_x", "to_y"], [d for place in places for d in place])
        ],
        F.hour(PICKUP_COLUMN).alias("pickup_hour"),
        seconds.alias("seconds"),
    )
    return rows.groupBy("from_x", "from_y", "to_x", "to_y", "pickup_hour").agg(
        F.count("*").alias("trips"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").alias("median_seconds"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY seconds)").alias("slow_seconds"),
    )
