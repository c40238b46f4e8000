"""Pickups by place and hour: a week's forecast, and periods far from the usual level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripclock.functions.places import grid_cell, is_fixed
from tripclock.functions.timestamps import start_of_hour, wall_clock
from tripclock.schema import PICKUP_COLUMN

#: Grid cells per degree of an area, about two kilometres wide.
AREAS_PER_DEGREE = 50
#: An area's own hours count as much as the whole city's pattern after this many days.
PATTERN_DAYS = 24


def area_hours(trips: DataFrame) -> DataFrame:
    """Pickups per area and hour: ``area_x, area_y, hour_start, trips``; pickups without a time or place are left out."""
    placed = trips.where(F.col(PICKUP_COLUMN).isNotNull() & is_fixed("pickup_longitude", "pickup_latitude"))
    return placed.groupBy(
        grid_cell("pickup_longitude", AREAS_PER_DEGREE).alias("area_x"),
        grid_cell("pickup_latitude", AREAS_PER_DEGREE).alias("area_y"),
        start_of_hour(PICKUP_COLUMN).alias("hour_start"),
    ).agg(F.count("*").alias("trips"))


def forecast_areas(counts: DataFrame, since: dt.datetime, until: dt.datetime, days: int = 7) -> DataFrame:
    """Expected pickups for the hours of the ``days`` days from ``until``, per area with earlier pickups.

    Learned from :func:`area_hours` between ``since`` and ``until``. An area follows the city's
    daily pattern at its own level, and its own pattern the more, the longer the days it was
    watched for; each weekday is scaled by how busy it is in the city. Returns ``area_x, area_y,
    hour_start, forecast``.
    """
    watched = (until - since).days
    past = counts.where((F.col("hour_start") >= wall_clock(since)) & (F.col("hour_start") < wall_clock(until))).select(
        "area_x", "area_y", "trips", F.hour("hour_start").alias("hour"), F.weekday("hour_start").alias("weekday")
    )
    by_hour = past.groupBy("area_x", "area_y", "hour").agg(F.sum("trips").alias("trips"))
    levels = by_hour.groupBy("area_x", "area_y").agg(
        F.sum("trips").alias("level"), F.map_from_entries(F.collect_list(F.struct("hour", "trips"))).alias("own")
    )
    # The city's patterns have 24 and 7 rows.
    pattern = by_hour.groupBy("hour").agg(F.sum("trips").alias("n"))
    pattern = pattern.select("hour", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    dates = [since.date() + dt.timedelta(days=n) for n in range(watched)]
    seen = F.element_at(F.create_map(*[F.lit(v) for d in range(7) for v in (d, max(1, sum(x.weekday() == d for x in dates)))]), F.col("weekday"))
    busy = past.groupBy("weekday").agg(F.sum("trips").alias("n"))
    busy = busy.select("weekday", (F.col("n") / seen / (F.sum("n").over(Window.partitionBy()) / watched)).alias("busy"))
    hours = F.sequence(wall_clock(until), wall_clock(until + dt.timedelta(hours=24 * days - 1)), F.expr("INTERVAL 1 HOUR"))
    calendar = levels.select("*", F.explode(hours).alias("hour_start"))
    calendar = calendar.withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
    own = F.coalesce(F.element_at("own", F.col("hour")), F.lit(0))
    usual = F.col("level") * F.coalesce("share", F.lit(0.0))
    blended = (own * watched + usual * PATTERN_DAYS) / (watched + PATTERN_DAYS) / watched
    return calendar.join(F.broadcast(pattern), "hour", "left").join(F.broadcast(busy), "weekday", "left").select(
        "area_x", "area_y", "hour_start", (blended * F.coalesce("busy", F.lit(1.0))).alias("forecast")
    )


# Test SQL of the unusual periods of January 2015.
UNUSUAL_PERIODS_SQL = """
WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2015-01-31 23:00', INTERVAL 1 HOUR)) AS h),
counted AS (
  SELECT VendorID AS v, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n FROM taxi_trips
  WHERE tpep_pickup_datetime >= '2015-01-01' AND tpep_pickup_datetime < '2015-02-01' GROUP BY ALL),
level AS (
  SELECT vendors.v, hours.h, coalesce(n, 0) AS n FROM (SELECT DISTINCT v FROM counted) vendors CROSS JOIN hours
  LEFT JOIN counted c ON c.h = hours.h AND c.v IS NOT DISTINCT FROM vendors.v),
usual AS (SELECT *, median(n) OVER (PARTITION BY v, hour(h)) AS m FROM level),
spread AS (SELECT *, greatest(median(abs(n - m)) OVER (PARTITION BY v, hour(h)), 1) AS s FROM usual),
kinds AS (SELECT *, CASE WHEN n - m > 4 * s THEN 'high' WHEN m - n > 4 * s THEN 'low' END AS kind FROM spread),
runs AS (SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY v, kind ORDER BY h) AS run FROM kinds WHERE kind IS NOT NULL)
SELECT v AS VendorID, min(h) AS period_start, max(h) + INTERVAL 1 HOUR AS period_end, kind,
       CAST(sum(n) AS BIGINT) AS trips, CAST(sum(m) AS BIGINT) AS usual_trips
FROM runs GROUP BY v, kind, run
"""


def unusual_periods(trips: DataFrame, since: dt.datetime, until: dt.datetime, tolerance: int = 4) -> DataFrame:
    """Periods in which a vendor had unusually many or few pickups, outages included.

    An hour's usual count is the vendor's median at that hour of day, its spread the median distance
    from it (1 at least), so an extreme hour hides no other. An hour further than ``tolerance``
    spreads from the usual count is ``high`` or ``low``; such hours in a row form one period.
    Only counts per vendor and hour are grouped by vendor, never trips.
    """
    at = F.col(PICKUP_COLUMN)
    counted = trips.where((at >= wall_clock(since)) & (at < wall_clock(until))).groupBy(
        "VendorID", start_of_hour(at).alias("hour_start")
    ).agg(F.count("*").alias("trips"))
    hours = F.sequence(wall_clock(since), wall_clock(until - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    quiet = counted.select("VendorID").distinct().select("VendorID", F.explode(hours).alias("hour_start"), F.lit(0).alias("trips"))
    level = counted.unionByName(quiet).groupBy("VendorID", "hour_start").agg(F.sum("trips").alias("trips"))
    same_hour = Window.partitionBy("VendorID", F.hour("hour_start"))
    known = level.withColumn("usual", F.median("trips").over(same_hour))
    known = known.withColumn("spread", F.greatest(F.median(F.abs(F.col("trips") - F.col("usual"))).over(same_hour), F.lit(1.0)))
    off = F.col("trips") - F.col("usual")
    kind = F.when(off > tolerance * F.col("spread"), "high").when(off < -tolerance * F.col("spread"), "low")
    unusual = known.withColumn("kind", kind).where(F.col("kind").isNotNull())
    place = F.row_number().over(Window.partitionBy("VendorID", "kind").orderBy("hour_start"))
    return (
        unusual.withColumn("run", F.col("hour_start") - F.make_dt_interval(hours=place))
        .groupBy("VendorID", "kind", "run")
        .agg(
            F.min("hour_start").alias("period_start"),
            (F.max("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("period_end"),
            F.sum("trips").alias("trips"),
            F.sum("usual").cast("bigint").alias("usual_trips"),
        )
        .select("VendorID", "period_start", "period_end", "kind", "trips", "usual_trips")
    )
