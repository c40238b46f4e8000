"""Where pickups crowd together, and trips published only in groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.places import grid_cell, is_on_earth
from tripclock.functions.timestamps import start_of_hour
from tripclock.operators.components import component_roots
from tripclock.plans.workspace import stored
from tripclock.schema import PICKUP_COLUMN

#: Grid cells per degree in which pickups are counted, about 500 metres wide.
CELLS_PER_DEGREE = 200
#: Descriptions of a trip from fine to coarse: the period of its pickup, and grid cells per degree of its places.
DESCRIPTIONS = [("hour", 100), ("day", 20), ("month", 5)]

# Test SQL of the trips published in groups of ten or more.
PRIVATE_FLOWS_SQL = """
WITH trips AS (
  SELECT DISTINCT * FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
    AND pickup_longitude BETWEEN -180 AND 180 AND dropoff_longitude BETWEEN -180 AND 180
    AND pickup_latitude BETWEEN -90 AND 90 AND dropoff_latitude BETWEEN -90 AND 90
    AND pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0),
described AS (SELECT row_number() OVER () AS trip, unnest([
""" + ",\n".join(
    f"""  {{'level': {level}, 'period_start': CAST(date_trunc('{period}', tpep_pickup_datetime) AS TIMESTAMP),
   'from_x': CAST(floor(pickup_longitude * {cells}) AS INT), 'from_y': CAST(floor(pickup_latitude * {cells}) AS INT),
   'to_x': CAST(floor(dropoff_longitude * {cells}) AS INT), 'to_y': CAST(floor(dropoff_latitude * {cells}) AS INT)}}"""
    for level, (period, cells) in enumerate(DESCRIPTIONS, 1)
) + """]) AS d FROM trips),
first AS (SELECT * FROM described WHERE d.level = 1 QUALIFY count(*) OVER (PARTITION BY d) >= 10),
second AS (SELECT * FROM described WHERE d.level = 2 AND trip NOT IN (SELECT trip FROM first)
           QUALIFY count(*) OVER (PARTITION BY d) >= 10),
third AS (SELECT * FROM described WHERE d.level = 3 AND trip NOT IN (SELECT trip FROM first UNION ALL SELECT trip FROM second)
          QUALIFY count(*) OVER (PARTITION BY d) >= 10)
SELECT d.level, d.period_start, d.from_x, d.from_y, d.to_x, d.to_y, count(*) AS trips
FROM (FROM first UNION ALL FROM second UNION ALL FROM third) GROUP BY ALL
"""


def hot_spots(trips: DataFrame, times_average: int = 3) -> DataFrame:
    """Grid cells with many pickups, and the connected area of such cells that each belongs to.

    A cell is dense with ``times_average`` times the pickups of the average cell that has any. Dense cells
    that touch, at a corner too, form one hot spot, named after its busiest cell (``spot_x,
    spot_y``; the smallest one of equals). Returns one row per dense cell with its ``pickups`` and those
    of the whole spot.
    """
    placed = trips.where(is_on_earth(("pickup_longitude", "pickup_latitude")))
    x, y = (grid_cell(name, CELLS_PER_DEGREE) for name in ("pickup_longitude", "pickup_latitude"))
    cells = stored(placed.groupBy(x.alias("cell_x"), y.alias("cell_y")).agg(F.count("*").alias("pickups")), "cells")
    average = cells.agg((F.sum("pickups") / F.count("*")).alias("average")).scalar()
    # One number per cell; there are fewer than 2^17 of them from north to south.
    number = F.col("cell_x").cast("long") * (1 << 17) + F.col("cell_y")
    dense = stored(cells.where(F.col("pickups") >= times_average * average).withColumn("cell", number), "dense-cells")
    steps = F.array(*[F.lit(dx * (1 << 17) + dy).cast("long") for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))])
    links = dense.select(F.col("cell").alias("a"), F.explode(steps).alias("step")).select("a", (F.col("a") + F.col("step")).alias("b"))
    links = links.join(dense.select(F.col("cell").alias("b")), "b")
    roots = component_roots(links).withColumnRenamed("node", "cell")
    spots = dense.join(roots, "cell", "left").withColumn("root", F.coalesce("root", "cell"))
    busiest = F.min(F.struct((-F.col("pickups")).alias("less"), "cell_x", "cell_y"))
    named = spots.groupBy("root").agg(busiest.alias("top"), F.sum("pickups").alias("spot_pickups"))
    return spots.join(named, "root").select(
        "cell_x", "cell_y", "pickups", F.col("top.cell_x").alias("spot_x"), F.col("top.cell_y").alias("spot_y"), "spot_pickups"
    )


def private_flows(trips: DataFrame, least: int = 10) -> DataFrame:
    """When and where people travel, never told of fewer than ``least`` trips.

    Equal records are one trip. Each trip is published at the finest of the ``DESCRIPTIONS`` that it shares with
    enough trips not yet published; the rest is withheld. Returns ``level`` (1 is the finest),
    ``period_start``, the cells ``from_x, from_y, to_x, to_y`` and the number of ``trips``.

    Trips are counted once by all their descriptions together; the levels work on these counts.
    """
    places = {"from_x": "pickup_longitude", "from_y": "pickup_latitude", "to_x": "dropoff_longitude", "to_y": "dropoff_latitude"}
    known = trips.where(F.col(PICKUP_COLUMN).isNotNull() & is_on_earth(*zip(*[iter(places.values())] * 2))).distinct()
    date = F.to_date(PICKUP_COLUMN)
    periods = {"hour": start_of_hour(PICKUP_COLUMN), "day": date, "month": F.trunc(date, "month")}
    described = [
        F.struct(
            periods[period].cast("timestamp_ntz").alias("period_start"),
            *[grid_cell(degrees, cells).alias(name) for name, degrees in places.items()],
        ).alias(f"level_{level}")
        for level, (period, cells) in enumerate(DESCRIPTIONS, 1)
    ]
    left = stored(known.groupBy(*described).agg(F.count("*").alias("trips")), "described-trips")
    published = []
    for level in range(1, len(DESCRIPTIONS) + 1):
        name = f"level_{level}"
        groups = left.groupBy(name).agg(F.sum("trips").alias("trips")).where(F.col("trips") >= least)
        groups = stored(groups, "published-flows")
        published.append(groups.select(F.lit(level).alias("level"), f"{name}.*", "trips"))
        left = left.join(groups.select(name), name, "left_anti")
    return reduce(DataFrame.unionByName, published)
