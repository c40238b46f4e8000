"""Estimates, forecasts, summaries and corrections on given tables and on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.support import duckdb_rows, tables_dir
from tripclock.operators import crowds, demand, fares, fleet, resent_trips
from tripclock.plans import analyses, daily_summaries, withdrawals
from tripclock.schema import TRIP_SCHEMA
from tripclock.sources.results import read_results
from tripclock.streaming import trip_totals

DAY = dt.datetime(2015, 1, 5)


def trip_rows(spark, rows):
    """Trips with the given values, all other columns NULL."""
    names = TRIP_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], TRIP_SCHEMA)


def taxi(start, minutes, **more):
    began = DAY + dt.timedelta(minutes=start)
    return {"tpep_pickup_datetime": began, "tpep_dropoff_datetime": began + dt.timedelta(minutes=minutes), **more}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_fare_estimates_beat_the_median(spark, scale):
    rows = analyses.estimated_fares(spark, tables_dir(scale)).toPandas()
    later = "tpep_pickup_datetime >= '2015-01-25' AND fare_amount IS NOT NULL"
    median, = duckdb_rows("SELECT median(fare_amount) FROM taxi_trips WHERE tpep_pickup_datetime < '2015-01-25'", tables_dir(scale))[0]
    assert [(len(rows),)] == duckdb_rows(f"SELECT count(*) FROM taxi_trips WHERE {later}", tables_dir(scale))
    assert rows.estimated_fare.notna().all()
    assert (rows.estimated_fare - rows.fare_amount).abs().mean() <= 0.4 * (median - rows.fare_amount).abs().mean()


def test_fares_of_odd_trips_are_estimated_alike_without_their_amounts(spark):
    past = trip_rows(spark, [taxi(n, 10 + n % 3, trip_distance=2.0 + n % 2, fare_amount=8.0 + 4 * (n % 2)) for n in range(60)])
    usual = fares.usual_fares(past)
    odd = [taxi(0, 10, trip_distance=d, fare_amount=f, total_amount=f) for d in (None, 0.0, -3.0, 4e6, float("nan"), 2.0) for f in (None, 1.0)]
    got = fares.estimate_fares(trip_rows(spark, [*odd, {}]), usual).collect()
    by_distance = {}
    for row in got:
        known = row.tpep_pickup_datetime is not None
        by_distance.setdefault(repr(row.trip_distance) if known else "blank", set()).add(row.estimated_fare)
    assert all(len(found) == 1 and None not in found for found in by_distance.values())
    assert by_distance["2.0"] == {8.0} and by_distance["blank"] == {10.0}
    assert fares.estimate_fares(trip_rows(spark, [{}]), fares.usual_fares(past.limit(0))).first().estimated_fare == 0.0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_area_forecast_beats_last_week(spark, scale):
    rows = analyses.area_forecast(spark, tables_dir(scale)).toPandas()
    last_week = {
        (x, y, hour): n for x, y, hour, n in duckdb_rows(
            """SELECT CAST(floor(pickup_longitude * 50) AS INT), CAST(floor(pickup_latitude * 50) AS INT),
                      date_trunc('hour', tpep_pickup_datetime) + INTERVAL 7 DAY, count(*)
               FROM taxi_trips WHERE pickup_longitude <> 0 AND pickup_latitude <> 0 GROUP BY ALL""", tables_dir(scale))
    }
    repeated = [last_week.get((r.area_x, r.area_y, r.hour_start.to_pydatetime()), 0) for r in rows.itertuples()]
    assert len(rows) == 168 * len(rows[["area_x", "area_y"]].drop_duplicates())
    assert (rows.forecast >= 0).all()
    assert ((rows.forecast - rows.trips) ** 2).sum() <= 0.8 * ((repeated - rows.trips) ** 2).sum()


def test_later_pickups_never_change_a_forecast(spark):
    place = {"pickup_longitude": -73.99, "pickup_latitude": 40.75}
    early = [taxi(60 * n, 5, **place) for n in range(0, 300, 7)]
    late = [taxi(60 * n, 5, **place) for n in range(24 * 20, 24 * 22)] + [taxi(24 * 60 * 21, 5, pickup_longitude=1.0, pickup_latitude=1.0)]

    def forecast(rows):
        counts = demand.area_hours(trip_rows(spark, rows))
        return sorted(tuple(r) for r in demand.forecast_areas(counts, dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 25)).collect())

    want = forecast(early)
    assert len(want) == 168 and forecast(early + late) == want


def test_range_answers_hold_for_every_range(spark):
    tables = tables_dir("sf0.01")
    rows = analyses.date_range_answers(spark, tables).collect()
    assert len(rows) == 496
    for row in random.Random(3).sample(rows, 25):
        of_range = f"FROM taxi_trips WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN '{row.first_day}' AND '{row.last_day}'"
        shares = ", ".join(f"avg(CAST(trip_distance {op} {v} AS INT))" for v in (row.median_distance, row.p95_distance) for op in ("<", "<="))
        trips, below, upto, below_95, upto_95 = duckdb_rows(f"SELECT count(*), {shares} {of_range}", tables)[0]
        places = duckdb_rows(f"SELECT DISTINCT floor(pickup_longitude * 1000), floor(pickup_latitude * 1000) {of_range} AND pickup_longitude <> 0 AND pickup_latitude <> 0", tables)
        assert row.trips == trips
        assert below <= 0.51 and upto >= 0.49 and below_95 <= 0.96 and upto_95 >= 0.94
        assert abs(row.places - len(places)) <= 0.05 * len(places)


def test_ranges_without_trips_or_distances(spark):
    days = daily_summaries.summarize_days(trip_rows(spark, [taxi(0, 1), taxi(0, 1, pickup_longitude=0.0, pickup_latitude=40.0), {}]))
    ranges = spark.sql("SELECT DATE'2015-01-05' AS first_day, DATE'2015-01-06' AS last_day UNION ALL SELECT DATE'2015-01-06', DATE'2015-01-06'")
    got = {tuple(r) for r in daily_summaries.answer_ranges(ranges, days).collect()}
    assert got == {(dt.date(2015, 1, 5), dt.date(2015, 1, 6), 2, None, None, 0), (dt.date(2015, 1, 6), dt.date(2015, 1, 6), 0, None, None, 0)}


def test_trips_under_way_by_hand(spark):
    rows = [taxi(-600, 620), taxi(10, 10), taxi(10, 10), taxi(20, 15), taxi(30, 0), taxi(40, -5), taxi(90, 10_000), {}]
    got = {r.hour_start: r for r in fleet.trips_on_the_road(trip_rows(spark, rows), DAY, DAY + dt.timedelta(hours=3)).collect()}
    assert [(r.peak, r.peak_at) for _, r in sorted(got.items())] == [
        (2, DAY + dt.timedelta(minutes=10)), (1, DAY + dt.timedelta(minutes=90)), (1, DAY + dt.timedelta(hours=2))]
    assert [round(r.mean_trips * 60) for _, r in sorted(got.items())] == [45, 30, 60]


def test_an_outage_is_one_period_and_hides_no_other(spark):
    month = (dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 8))
    quiet = {50, 51, 52}
    rows = [{"tpep_pickup_datetime": month[0] + dt.timedelta(hours=h, seconds=n), "VendorID": 1}
            for h in range(168) if h not in quiet for n in range(1000 if h == 74 else 8)]
    got = [tuple(r) for r in demand.unusual_periods(trip_rows(spark, rows), *month).orderBy("period_start").collect()]
    start = month[0]
    assert got == [
        (1, start + dt.timedelta(hours=50), start + dt.timedelta(hours=53), "low", 0, 24),
        (1, start + dt.timedelta(hours=74), start + dt.timedelta(hours=75), "high", 1000, 8),
    ]


def test_withdrawn_files_can_be_all_or_unknown(spark, scratch):
    header = "a,b"
    lines = [("a.csv", [header, "1,2015-01-01 10:00:00", "1,x"]), ("b.csv", [header, "1,2015-01-01 10:30:00"]), ("c.csv", [header])]
    table = spark.createDataFrame([(f, n, line) for f, texts in lines for n, line in enumerate(texts)], "file_path string, line_no bigint, line string")
    files = spark.createDataFrame([(f,) for f, _ in lines], "file_path string")
    withdrawals.store_file_counts(spark, table, files, f"{scratch}/store")

    def counts():
        return {r.pickup_hour: r.trip_count for r in read_results(spark, f"{scratch}/store/counts").collect()}

    assert counts() == {10: 2, None: 1}
    assert withdrawals.withdraw_files(spark, f"{scratch}/store", files.where("file_path = 'b.csv'")) == 1
    assert counts() == {10: 1, None: 1}
    unknown = spark.createDataFrame([("b.csv",), ("z.csv",), (None,)], "file_path string")
    assert withdrawals.withdraw_files(spark, f"{scratch}/store", unknown) == 0
    assert counts() == {10: 1, None: 1}
    assert withdrawals.withdraw_files(spark, f"{scratch}/store", files) == 1
    assert counts() == {}


def test_a_repeated_micro_batch_counts_once(spark, scratch):
    first = [taxi(0, 5, total_amount=1.255), taxi(0, 5, total_amount=1.255), taxi(70, 5), {}]
    second = [taxi(0, 5, total_amount=1.255), taxi(0, 5, total_amount=1.25), {}, {"store_and_fwd_flag": "Y"}, {"store_and_fwd_flag": "y"}]
    for batch_id, rows in ((0, first), (1, second), (1, second)):
        trip_totals.add_trips(trip_rows(spark, rows), scratch, batch_id)
    got = {r.hour_start: tuple(r)[1:] for r in trip_totals.read_trip_totals(spark, scratch).collect()}
    assert got == {DAY: (2, 2, 2.51), DAY + dt.timedelta(hours=1): (1, 0, 0.0), None: (3, 1, 0.0)}
    assert trip_totals.read_trip_totals(spark, scratch).agg(F.sum("trips") + F.sum("resent")).first()[0] == 9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hot_spots_match_a_plain_search(spark, scale):
    counts = dict(((x, y), n) for x, y, n in duckdb_rows(
        """SELECT CAST(floor(pickup_longitude * 200) AS INT), CAST(floor(pickup_latitude * 200) AS INT), count(*) FROM taxi_trips
           WHERE pickup_longitude BETWEEN -180 AND 180 AND pickup_latitude BETWEEN -90 AND 90
             AND pickup_longitude <> 0 AND pickup_latitude <> 0 GROUP BY ALL""", tables_dir(scale)))
    dense = {cell for cell, n in counts.items() if n * len(counts) >= 3 * sum(counts.values())}
    want, left = set(), set(dense)
    while left:
        spot, queue = set(), [left.pop()]
        while queue:
            x, y = queue.pop()
            spot.add((x, y))
            near = {(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)} & left
            left -= near
            queue += near
        top = min(spot, key=lambda cell: (-counts[cell], cell))
        want |= {(*cell, counts[cell], *top, sum(counts[c] for c in spot)) for cell in spot}
    assert {tuple(r) for r in analyses.pickup_hot_spots(spark, tables_dir(scale)).collect()} == want and want


def test_a_long_line_of_dense_cells_is_one_spot(spark):
    at = [{"pickup_longitude": -73.9975 + n / 200, "pickup_latitude": 40.0025 + (n % 2) / 200} for n in range(40) for _ in range(9)]
    lone = [{"pickup_longitude": 10.0025 + n / 10, "pickup_latitude": 50.0025} for n in range(200)]
    found = crowds.hot_spots(trip_rows(spark, at + lone)).collect()
    assert len(found) == 40 and {(r.spot_x, r.spot_y, r.spot_pickups) for r in found} == {(-14800, 8000, 360)}
    assert crowds.hot_spots(trip_rows(spark, [{}])).collect() == []


def test_near_copies_equal_a_comparison_of_all_trips(spark):
    """Made-up trips close to each other on both sides of cell borders, among them one sent with many fares."""
    rng = random.Random(3)
    places = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

    def near(centre):
        steps = {name: centre + rng.choice([-0.0014, -0.0006, 0.0, 0.0006]) for name in places}
        return taxi(rng.choice([0, 0.5, 1, 1.6]), rng.choice([5, 5.5]), VendorID=rng.choice([1, 1, 2, None]), **steps)

    rows = [near(rng.choice([0.01, -73.98, 40.75])) for _ in range(1500)]
    rows += [{**taxi(3000, 5, VendorID=1, **dict.fromkeys(places, 40.0)), "fare_amount": float(n)} for n in range(200)]
    rows += [{**rows[0], name: value} for name in places for value in (None, 0.0, float("nan"), float("inf"), 1e300)]
    rows += [{**row, "tpep_dropoff_datetime": None} for row in rows[:20]] + rows[:50]
    distinct = {repr(sorted(row.items(), key=str)): row for row in rows}.values()
    usable = [r for r in distinct if r["tpep_dropoff_datetime"] and all(r[name] for name in places)]

    def copies(a, b):
        vendors = {a["VendorID"], b["VendorID"]} - {None}
        times = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
        return (
            a is not b and len(vendors) < 2 and all(abs((a[t] - b[t]).total_seconds()) <= 60 for t in times)
            and all(abs(a[name] - b[name]) <= 0.001 for name in places)
        )

    def key(row, n):
        return repr([row[name] for name in ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", *places, "fare_amount")] + [n])

    counts = [(row, sum(copies(row, other) for other in usable)) for row in usable]
    want = sorted(key({"fare_amount": None, **row}, n) for row, n in counts if n)
    got = resent_trips.near_copy_trips(trip_rows(spark, rows)).collect()
    assert sorted(key(row, row.near_copies) for row in got) == want and len(want) > 500
    assert resent_trips.near_copy_trips(trip_rows(spark, [{}])).count() == 0
