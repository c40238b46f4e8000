"""Hourly counts: golden published counts, properties, and the cached-reuse contract."""

import datetime as dt
import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripclock.operators.hourly import hourly_counts, hourly_counts_with_input_rows, missing_value_report
from tripclock.plans.batch import run_hourly_batch
from tripclock.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripclock.sources.results import read_results

# The counts per hour that the published 10,000-row sample run reported.
PUBLISHED_COUNTS = {
    0: 518, 1: 285, 2: 88, 3: 65, 4: 44, 5: 66, 6: 177, 7: 479, 8: 391, 9: 467, 10: 502, 11: 236,
    12: 499, 13: 406, 14: 568, 15: 406, 16: 465, 17: 577, 18: 487, 19: 868, 20: 588, 21: 756,
    22: 411, 23: 651,
}


def test_golden_published_counts(spark, scratch):
    # Trips made up for the test: the published number of pickups in each hour, spread over dates.
    rng = random.Random(3)
    lines = [",".join(TRIP_COLUMNS)]
    for hour, n in PUBLISHED_COUNTS.items():
        for i in range(n):
            day = dt.datetime(2015, 1, 1 + i % 28, hour, rng.randint(0, 59), rng.randint(0, 59))
            lines.append(f"{1 + i % 2},{day:%Y-%m-%d %H:%M:%S},{day + dt.timedelta(minutes=9):%Y-%m-%d %H:%M:%S},"
                         "1,1.5,-73.9,40.7,1,N,-73.9,40.7,1,6.5,0.5,0.5,1.0,0.0,0.3,8.8")
    rng.shuffle(lines[1:])
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "nyc_taxi_data_small.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    report = run_hourly_batch(spark, folder, os.path.join(scratch, "results"))
    assert (report.input_rows, report.result_rows) == (10_000, 24)
    stored = {r.pickup_hour: r.trip_count for r in read_results(spark, report.result_path).collect()}
    assert stored == PUBLISHED_COUNTS


pickups = st.lists(
    st.one_of(
        st.none(),
        st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2090, 12, 31)),
    ),
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=pickups, partitions=st.integers(1, 5))
def test_counts_are_exact_whatever_the_split(spark, values, partitions):
    rows = [(None, v) + (None,) * 17 for v in values]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA).repartition(partitions)
    got = {r.pickup_hour: r.trip_count for r in hourly_counts(trips).collect()}
    want = {}
    for v in values:
        key = None if v is None else v.hour
        want[key] = want.get(key, 0) + 1
    assert got == want
    assert sum(got.values()) == len(values)


def test_input_rows_equal_the_sum_of_counts(spark):
    rows = [(None, dt.datetime(2015, 1, 1, h % 24)) + (None,) * 17 for h in range(50)] + [(None,) * 19] * 3
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    result = hourly_counts_with_input_rows(trips).collect()
    assert {r.input_rows for r in result} == {53}
    assert sum(r.trip_count for r in result) == 53


def test_missing_value_report_counts_nulls_only(spark):
    rows = [(1, None, None, 0, 0.0, 0.0, 0.0, None, "", 0.0, 0.0, 1, -1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)] * 2
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    report = {r.column_name: (r.null_count, r.row_count) for r in missing_value_report(trips).collect()}
    assert list(report) == list(TRIP_COLUMNS) or set(report) == set(TRIP_COLUMNS)
    assert report["tpep_pickup_datetime"] == (2, 2)
    assert report["store_and_fwd_flag"] == (0, 2)
    assert report["pickup_longitude"] == (0, 2)
    assert report["RateCodeID"] == (2, 2)
