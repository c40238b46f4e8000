"""Random landing folders: per-file and per-hour counts against a brute-force count."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripclock.operators.landing_checks import hourly_counts_from_lines, landing_trip_counts
from tripclock.schema import TRIP_COLUMNS

HEADER = ",".join(TRIP_COLUMNS)
# Lines made up for the test: blanks, headers, trips with good and bad pickups.
line_choices = st.sampled_from(
    ["", "   ", HEADER, "1,2015-01-01 07:00:00", "2,2015-01-02 07:30:00,x", "1,2015-01-03 23:59:59",
     "1,junk", "1", "1,2015-01-04", "1,2015-01-05T08:00:00-05:00", "2015-01-01 09:00:00,2015-01-01 09:00:00"]
)
folders = st.lists(st.lists(line_choices, max_size=12), min_size=1, max_size=6)


def brute_force(files):
    per_file, per_hour = {}, Counter()
    for name, texts in files.items():
        kept = [t for t in texts if t.strip() != ""]
        trips = kept[1:]
        per_file[name] = len(trips)
        for t in trips:
            cells = t.split(",")
            cell = cells[1] if len(cells) > 1 else ""
            hour = None
            if len(cell) in (10, 19) and cell[4] == "-" and (len(cell) == 10 or cell[10] in " T"):
                hour = 0 if len(cell) == 10 else int(cell[11:13])
            per_hour[hour] += 1
    return per_file, dict(per_hour)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(folders, st.integers(1, 3))
def test_counts_match_brute_force(spark, contents, gap):
    files = {f"f{i}.csv": texts for i, texts in enumerate(contents)}
    rows = [(name, 1 + j * gap, text) for name, texts in files.items() for j, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string").repartition(3)
    listing = spark.createDataFrame([(n,) for n in files], "file_path string").withColumn(
        "arrived_at", F.lit("2015-01-01 00:00:00").cast("timestamp_ntz")
    )
    per_file, per_hour = brute_force(files)
    assert {r.file_path: r.trips for r in landing_trip_counts(lines, listing).collect()} == per_file
    got = {r.pickup_hour: r.trip_count for r in hourly_counts_from_lines(lines, listing).collect()}
    assert got == {h: n for h, n in per_hour.items() if n > 0}
