"""Landing CSV files: the file reader, the line-table parser and the per-file checks."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tripclock.errors import EmptyInputError
from tripclock.operators import landing_checks
from tripclock.plans.batch import run_hourly_batch
from tripclock.schema import TRIP_COLUMNS
from tripclock.sources import landing

# A three-column stand-in for a trip file, one case of dirty text per line (made up for the test).
DIRTY_LINES = [
    "id,t,n",
    "1,2015-01-15 19:05:39,1",
    "2,junk,1",
    "3,,1",
    "4,2015-01-15 20:00:00,1.0",
    "5,2015-01-15 21:00:00",
    "6,2015-01-15 22:00:00,1,9",
    "7,2015-01-15T23:00:00,1",
    "8,01/15/2015 07:05:39 PM,1",
    "9,2015-01-15,1",
    "10,2015-01-15 05:00:00.25,1",
    "11,2015-01-15T19:05:39-05:00,1",
    "",
]
DIRTY_EXPECTED = {
    1: (19, 1), 2: (None, 1), 3: (None, 1), 4: (20, None), 5: (21, None), 6: (22, 1),
    7: (23, 1), 8: (None, 1), 9: (0, 1), 10: (5, 1), 11: (None, 1),
}
DIRTY_SCHEMA = "id INT, t TIMESTAMP_NTZ, n INT"


def write_file(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def lines_frame(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    listing = spark.createDataFrame(
        [(p,) for p in files], "file_path string"
    ).withColumn("arrived_at", F.lit("2015-01-01 00:00:00").cast("timestamp_ntz"))
    return lines, listing


def test_file_reader_keeps_every_dirty_row(spark, scratch):
    from pyspark.sql.types import _parse_datatype_string

    write_file(scratch, "dirty.csv", DIRTY_LINES)
    df = landing.read_landing_csv(spark, scratch, schema=_parse_datatype_string(DIRTY_SCHEMA))
    got = {r.id: (r.h, r.n) for r in df.select("id", F.hour("t").alias("h"), "n").collect()}
    assert got == DIRTY_EXPECTED


def test_line_parser_agrees_with_file_reader(spark):
    from pyspark.sql.types import _parse_datatype_string

    lines, listing = lines_frame(spark, {"a.csv": ["", "  "] + DIRTY_LINES})
    trips = landing.trip_lines(lines, listing)
    parsed = landing.parse_trip_lines(trips, _parse_datatype_string(DIRTY_SCHEMA))
    got = {r.id: (r.h, r.n) for r in parsed.select("id", F.hour("t").alias("h"), "n").collect()}
    assert got == DIRTY_EXPECTED


def test_header_is_first_non_blank_line(spark):
    header = ",".join(TRIP_COLUMNS)
    lines, listing = lines_frame(
        spark,
        {
            "blank-first.csv": ["", "   ", header, "1,2015-01-01 10:00:00", "", "1,2015-01-01 11:00:00"],
            "header-only.csv": [header],
            "blank-only.csv": ["", " "],
            "bom.csv": ["\ufeff" + header, "2,2015-01-02 03:04:05"],
            "swapped.csv": [header.replace("tpep_pickup_datetime,tpep_dropoff_datetime",
                                           "tpep_dropoff_datetime,tpep_pickup_datetime"), "1,x"],
            "spaced.csv": [" VENDORID , " + header.split(",", 1)[1], "1,2015-01-01 10:00:00"],
        },
    )
    counts = {r.file_path: r.trips for r in landing_checks.landing_trip_counts(lines, listing).collect()}
    assert counts == {"blank-first.csv": 2, "header-only.csv": 0, "blank-only.csv": 0, "bom.csv": 1,
                      "swapped.csv": 1, "spaced.csv": 1}
    empty = {r.file_path: r.has_header for r in landing_checks.empty_landing_files(lines, listing).collect()}
    assert empty == {"header-only.csv": True, "blank-only.csv": False}
    mismatched = [r.file_path for r in landing_checks.header_mismatches(lines, listing).collect()]
    assert mismatched == ["swapped.csv"]
    hours = {r.pickup_hour: r.trip_count for r in landing_checks.hourly_counts_from_lines(lines, listing).collect()}
    assert hours == {10: 2, 11: 1, 3: 1, None: 1}
    checked = {r.pickup_hour: r.trip_count for r in landing_checks.checked_hourly_counts(lines, listing).collect()}
    assert checked == {10: 2, 11: 1, 3: 1}


def test_unlisted_lines_are_not_part_of_any_file(spark):
    lines, listing = lines_frame(spark, {"a.csv": ["h", "1,2015-01-01 10:00:00"]})
    extra = spark.createDataFrame([("stray.csv", 1, "h"), ("stray.csv", 2, "1,2015-01-01 10:00:00")],
                                  "file_path string, line_no bigint, line string")
    all_lines = lines.unionByName(extra)
    assert landing.trip_lines(all_lines, listing).count() == 1
    counts = landing_checks.hourly_counts_from_lines(all_lines, listing).collect()
    assert [(r.pickup_hour, r.trip_count) for r in counts] == [(10, 1)]


def test_header_only_input_fails_and_writes_nothing(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    write_file(folder, "header.csv", [",".join(TRIP_COLUMNS)])
    write_file(folder, "empty.csv", [])
    result = os.path.join(scratch, "results")
    with pytest.raises(EmptyInputError):
        run_hourly_batch(spark, folder, result)
    assert not os.path.exists(result)


def test_missing_path_propagates(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        run_hourly_batch(spark, os.path.join(scratch, "nowhere"), os.path.join(scratch, "results"))


def test_changed_file_is_seen_by_the_next_run(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    header = ",".join(TRIP_COLUMNS)
    write_file(folder, "trips.csv", [header, "1,2015-01-01 10:00:00"])
    result = os.path.join(scratch, "results")
    first = run_hourly_batch(spark, folder, result)
    write_file(folder, "trips.csv", [header, "1,2015-01-01 10:00:00", "1,2015-01-01 11:00:00"])
    second = run_hourly_batch(spark, folder, result)
    assert (first.input_rows, second.input_rows) == (1, 2)


def test_malformed_line_report(spark):
    header = ",".join(TRIP_COLUMNS)
    good = "1,2015-01-01 10:00:00,2015-01-01 10:10:00,1,1.5,-73.9,40.7,1,N,-73.9,40.7,1,5.0,0,0.5,1,0,0.3,6.8"
    lines, listing = lines_frame(
        spark,
        {"f.csv": [header, good, good.replace(",1,1.5,", ",1.0,1.5,"), "1,2", good + ",extra",
                   good.replace("N", '"N"')]},
    )
    rows = sorted(
        (r.line_no, r.n_cells, r.bad_columns)
        for r in landing_checks.malformed_trip_lines(lines, listing).collect()
    )
    assert rows == [(3, 19, ["passenger_count"]), (4, 2, ["tpep_pickup_datetime"]), (5, 20, [])]


def test_sample_file_keeps_line_order_blank_lines_and_header(spark, scratch):
    from tripclock.plans.sample import head_sample, write_sample

    header = ",".join(TRIP_COLUMNS)
    body = [f"1,2015-01-01 {h:02d}:00:00" for h in range(24)] * 3
    lines, _ = lines_frame(spark, {"dump.csv": [header, ""] + body, "other.csv": [header, "9,x"]})
    sample = head_sample(lines, "dump.csv", n=30)
    path = os.path.join(scratch, "sample")
    write_sample(sample, path)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as f:
        text = f.read().split("\n")[:-1]
    assert text == ([header, ""] + body)[:30]


def test_quarantine_outcome_keeps_every_trip_line_once(spark):
    header = ",".join(TRIP_COLUMNS)
    lines, listing = lines_frame(
        spark,
        {"f.csv": [header, "1,2015-01-01 10:00:00,x", "1,,x", "1,junk,x", "1", '1,"2015-01-01 11:00:00"']},
    )
    tagged = landing_checks.quarantine_outcome(landing.trip_lines(lines, listing))
    rows = sorted((r.line_no, r.outcome, r.reason, r.tpep_pickup_datetime is not None) for r in tagged.collect())
    assert rows == [
        (2, "clean", None, True),
        (3, "quarantine", "missing", False),
        (4, "quarantine", "invalid", False),
        (5, "quarantine", "missing", False),
        (6, "clean", None, True),
    ]


def test_redelivered_files(spark):
    header = ",".join(TRIP_COLUMNS)
    trips = [f"1,2015-01-01 {h:02d}:00:00" for h in (1, 2, 2, 3)]
    rows = {
        "a.csv": [header] + trips,
        "b.csv": ["", header] + trips[::-1],  # same trips, other order and a blank line
        "c.csv": [header] + trips[:3] + ["1,2015-01-01 04:00:00"],  # one trip differs
        "d.csv": [header] + trips + [""],
        "e.csv": [header],
        "f.csv": [header],
    }
    lines = spark.createDataFrame(
        [(p, i + 1, line) for p, ls in rows.items() for i, line in enumerate(ls)],
        "file_path string, line_no bigint, line string",
    )
    arrivals = {"a.csv": 3, "b.csv": 1, "c.csv": 2, "d.csv": 4, "e.csv": 5, "f.csv": 6}
    listing = spark.createDataFrame(
        [(p, f"2015-01-0{d} 00:00:00") for p, d in arrivals.items()], "file_path string, arrived_at string"
    ).withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    got = sorted(tuple(r) for r in landing_checks.redelivered_landing_files(lines, listing).collect())
    assert got == [("a.csv", "b.csv", 4), ("d.csv", "b.csv", 4)]


def test_trip_lines_with_a_header_far_down_a_file(spark):
    header = ",".join(TRIP_COLUMNS)
    lines, listing = lines_frame(
        spark,
        {"a.csv": [header, "1,2015-01-01 10:00:00", *["1,x"] * 8], "b.csv": [header], "c.csv": [*["  "] * 6, header, "2,y"]},
    )
    got = landing.trip_lines(lines, listing)
    want = [("a.csv", 2, "1,2015-01-01 10:00:00"), *[("a.csv", n, "1,x") for n in range(3, 11)], ("c.csv", 8, "2,y")]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_reports_neither_shuffle_nor_sort_raw_lines(spark):
    from tests.support import tables_dir
    from tripclock.plans import jobs

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    branch = plan(jobs.parse_landing_csv(spark, tables_dir("sf0.001"))).split("\n   :- ")[1]
    operators = [step.split()[0] for step in re.findall(r"^ {3}: +\+- (.+)", branch, re.MULTILINE)]
    assert set(operators[: operators.index("FileScan")]) <= {"Project", "Filter"}
    assert "SortAggregate" not in plan(jobs.count_landing_trips(spark, tables_dir("sf0.001")))


def test_files_and_line_tables_follow_the_same_pickup_rules(spark, scratch):
    cells = {"2015-01-08": 0, "2015-01-08T13:39:20": 13, '"2015-01-08 14:39:20.5"': 14, "2015": None, "2015-01": None,
             "2015-1-8 13:39:20": None, "2015-01-08 13:39": None, " 2015-01-08 13:39:20": None, "2015-01-08 13:39:20Z": None}
    trips = ["1," + cell for cell in cells] + ['"1,x",2015-01-08 13:39:20']
    lines = spark.createDataFrame([(line,) for line in trips], "line string")
    landing.write_landing_files(lines, f"{scratch}/landing")
    want = sorted([*cells.values(), None], key=str)
    files = landing.read_landing_csv(spark, f"{scratch}/landing")
    assert sorted((r[0] for r in files.select(F.hour("tpep_pickup_datetime")).collect()), key=str) == want


def test_files_and_line_tables_count_odd_lines_alike(spark, scratch):
    """Lines corrupted for the test: carriage returns, control characters and very many cells."""
    from tripclock.operators.landing_checks import hourly_counts_from_lines
    from tripclock.plans.batch import run_hourly_batch
    from tripclock.sources.results import read_results

    odd = ["1,2015-01-08 13:39:20\r", "1,2015-01-08 13:39:20\r2,2015-01-08 14:39:20", "1,2015-01-08 15:39:20,\u0001",
           "1\u0001,2015-01-08 15:39:20", "1,2015-01-08 16:39:20" + "," * 30_000, "\u0000,2015-01-08 17:39:20", '",\u0000"',
           '"1,2015-01-08 18:39:20', "#,2015-01-08 19:39:20", " \t,2015-01-08 20:39:20", "\\", "1,2015-01-08 21:39:20,é\u2028"]
    lines, listing = lines_frame(spark, {"a.csv": ["a,b", *odd]})
    want = {13: 0, 14: 0, 15: 2, 16: 1, 17: 1, 18: 1, 19: 1, 20: 1, 21: 1, None: 4}
    by_line = {r.pickup_hour: r.trip_count for r in hourly_counts_from_lines(lines, listing).collect()}
    assert by_line == {hour: n for hour, n in want.items() if n}

    os.makedirs(f"{scratch}/given")
    with open(f"{scratch}/given/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in ["", "a,b", *odd]))
    landing.write_landing_files(landing.trip_lines(lines, listing), f"{scratch}/written")
    for folder in ("given", "written"):
        report = run_hourly_batch(spark, f"{scratch}/{folder}", f"{scratch}/results-{folder}")
        stored = read_results(spark, report.result_path)
        assert {r.pickup_hour: r.trip_count for r in stored.collect()} == by_line


def test_a_cell_with_a_carriage_return_has_no_form(spark):
    from tripclock.functions.timestamps import flexible_timestamp, strict_timestamp

    row = spark.createDataFrame([("2015-01-08 13:39:20\r",)], "t string")
    assert tuple(row.select(flexible_timestamp("t"), strict_timestamp("t")).first()) == (None, None)


def test_checked_batch_rejects_misnamed_headers(spark, scratch):
    from tripclock.plans.batch import run_checked_batch
    from tripclock.sources.results import read_results

    header = ",".join(TRIP_COLUMNS)
    swapped = header.replace("tpep_pickup_datetime,tpep_dropoff_datetime", "tpep_dropoff_datetime,tpep_pickup_datetime")
    lines, listing = lines_frame(
        spark, {"good.csv": [header, "1,2015-01-01 10:00:00"], "bad.csv": [swapped, "1,2015-01-01 11:00:00"]}
    )
    report = run_checked_batch(spark, lines, listing, os.path.join(scratch, "results"))
    assert [r.file_path for r in report.rejected_files.collect()] == ["bad.csv"]
    stored = {(r.pickup_hour, r.trip_count) for r in read_results(spark, report.batch.result_path).collect()}
    assert stored == {(10, 1)}

    only_bad = lines.where(F.col("file_path") == "bad.csv")
    with pytest.raises(EmptyInputError):
        run_checked_batch(spark, only_bad, listing, os.path.join(scratch, "none"))
    assert not os.path.exists(os.path.join(scratch, "none"))


def test_file_reader_with_a_strict_pattern(spark, scratch):
    write_file(scratch, "t.csv", [",".join(TRIP_COLUMNS), "1,2015-01-15 19:05:39", "1,2015-01-15T19:05:39",
                                  "1,2015-01-15", "1,2015-01-15 19:05:39.5"])
    df = landing.read_landing_csv(spark, scratch, timestamp_pattern="yyyy-MM-dd HH:mm:ss")
    hours = sorted((r.h is None, r.h) for r in df.select(F.hour("tpep_pickup_datetime").alias("h")).collect())
    assert hours == [(False, 19), (True, None), (True, None), (True, None)]


def test_reports_on_lines_read_their_text_at_most_twice(spark):
    from tests.support import tables_dir
    from tripclock.plans import jobs

    for job in (jobs.parse_landing_csv, jobs.list_malformed_lines, jobs.parse_pickup_times, jobs.list_redelivered_files):
        plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert 1 <= len(re.findall(r"ReadSchema: struct<[^>]*\bline:string", plan)) <= 2
