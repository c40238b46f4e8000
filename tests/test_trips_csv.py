"""The lossless CSV staging of typed trips."""

import datetime as dt
import os

from tripclock.schema import TRIP_SCHEMA
from tripclock.sources.trips import read_trips_csv, write_trips_csv

# Flag values made up for the test: the hardest strings a CSV cell can hold.
FLAGS = ["N", "", " ", " y ", "a,b", 'say "hi"', "line\nbreak", "back\\slash", "\\", "ß中é", None]


def test_round_trip_keeps_every_value(spark, scratch):
    rows = []
    for i, flag in enumerate(FLAGS):
        when = dt.datetime(2015, 1, 1, i, 2, 3, 4567 * i) if i % 3 else None
        rows.append((i, when, when, None, 0.1 * i, -73.987613319719961, 0.0, 99, flag, None, -0.0,
                     5, 1e-7, float(i), 0.5, None, 1.0 / 3, 0.3, -12.5))
    rows.append(rows[1])
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    path = os.path.join(scratch, "trips")
    write_trips_csv(trips.repartition(3), path)
    back = read_trips_csv(spark, path)
    assert back.schema == trips.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, trips.collect()))
