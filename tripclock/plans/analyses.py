"""Analyses of the trips over a table folder.

As in :mod:`tripclock.plans.jobs`, each job takes a ``SparkSession`` and the folder with the
service's tables; what it stores on the way goes to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.timestamps import wall_clock
from tripclock.operators import crowds, demand, fares, fleet, resent_trips
from tripclock.operators.stored import hide_internal_columns
from tripclock.plans import daily_summaries, withdrawals
from tripclock.plans.workspace import fresh_dir
from tripclock.schema import LANDING_FILES_SCHEMA, LINES_SCHEMA, PICKUP_COLUMN
from tripclock.sources.results import read_results
from tripclock.sources.tables import read_table, table_path
from tripclock.sources.trips import read_trips

JANUARY = (dt.datetime(2015, 1, 1), dt.datetime(2015, 2, 1))
#: Models learn from the trips before this time and are tested on those from then on.
TEST_FROM = dt.datetime(2015, 1, 25)
#: Files that arrived in this period are taken back.
FAULTY_DELIVERIES = (dt.datetime(2015, 1, 10), dt.datetime(2015, 1, 20))


def _trips(spark: SparkSession, tables: str) -> DataFrame:
    return read_trips(spark, table_path(tables, "taxi_trips"))


def estimated_fares(spark: SparkSession, tables: str) -> DataFrame:
    """Each later trip's fare as estimated from the trips before ``TEST_FROM``, next to the true one."""
    trips = _trips(spark, tables)
    path = fresh_dir(spark, "usual-fares")
    fares.usual_fares(trips.where(F.col(PICKUP_COLUMN) < wall_clock(TEST_FROM))).write.parquet(path)
    later = trips.where((F.col(PICKUP_COLUMN) >= wall_clock(TEST_FROM)) & F.col("fare_amount").isNotNull())
    return fares.estimate_fares(later, spark.read.parquet(path)).select(
        PICKUP_COLUMN, "tpep_dropoff_datetime", "trip_distance", "fare_amount", "estimated_fare"
    )


def area_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """The forecast for the week from ``TEST_FROM`` per area and hour, next to the pickups that came."""
    path = fresh_dir(spark, "area-hours")
    demand.area_hours(_trips(spark, tables)).write.parquet(path)
    counts = spark.read.parquet(path)
    forecast = demand.forecast_areas(counts, JANUARY[0], TEST_FROM)
    return forecast.join(counts, ["area_x", "area_y", "hour_start"], "left").select(
        "area_x", "area_y", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), "forecast"
    )


def unusual_vendor_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Periods of January 2015 in which a vendor had unusually many or few pickups."""
    return demand.unusual_periods(_trips(spark, tables), *JANUARY)


def taxis_under_way(spark: SparkSession, tables: str) -> DataFrame:
    """The most trips under way at once and their average, for every hour of January 2015."""
    return fleet.trips_on_the_road(_trips(spark, tables), *JANUARY)


def travel_times(spark: SparkSession, tables: str) -> DataFrame:
    """Usual and slow travel times between areas by hour of day."""
    return fleet.area_travel_times(_trips(spark, tables))


def pickup_hot_spots(spark: SparkSession, tables: str) -> DataFrame:
    """The connected areas of the city where pickups crowd together."""
    return crowds.hot_spots(_trips(spark, tables))


def published_flows(spark: SparkSession, tables: str) -> DataFrame:
    """When and where people travel, in groups of ten trips or more."""
    return crowds.private_flows(_trips(spark, tables))


def trips_sent_again(spark: SparkSession, tables: str) -> DataFrame:
    """Trips that were probably sent again with small changes, with their number of near copies."""
    return resent_trips.near_copy_trips(_trips(spark, tables))


def date_range_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Trips, typical distances and pickup places of every range of days in January 2015, from daily summaries."""
    path = fresh_dir(spark, "daily-summaries")
    daily_summaries.summarize_days(_trips(spark, tables)).write.parquet(path)
    first, last = F.lit(JANUARY[0].date()), F.lit(JANUARY[1].date() - dt.timedelta(days=1))
    firsts = spark.range(1).select(F.explode(F.sequence(first, last)).alias("first_day"))
    ranges = firsts.select("first_day", F.explode(F.sequence("first_day", last)).alias("last_day"))
    return daily_summaries.answer_ranges(ranges, spark.read.parquet(path))


def counts_after_withdrawal(spark: SparkSession, tables: str) -> DataFrame:
    """Count all landing files, take the faulty deliveries back, once more than needed; return the counts."""
    store = fresh_dir(spark, "file-counts")
    files = read_table(spark, tables, "landing_files", LANDING_FILES_SCHEMA)
    withdrawals.store_file_counts(spark, read_table(spark, tables, "trip_csv_lines", LINES_SCHEMA), files, store)
    first, end = (wall_clock(at) for at in FAULTY_DELIVERIES)
    faulty = files.where((F.col("arrived_at") >= first) & (F.col("arrived_at") < end))
    for _ in range(2):
        withdrawals.withdraw_files(spark, store, faulty)
    return hide_internal_columns(read_results(spark, f"{store}/counts"))
