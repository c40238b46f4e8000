"""Physical plans: column pruning, shuffles, broadcasts, and no Python in any job."""

import re

import pytest

from tests.support import tables_dir
from tripclock.plans import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRING_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_JOBS = [
    jobs.parse_landing_csv, jobs.list_malformed_lines, jobs.list_header_mismatches, jobs.count_landing_trips,
    jobs.parse_pickup_times, jobs.zoned_trip_counts, jobs.pattern_trip_counts, jobs.trips_per_hour,
    jobs.trips_with_hour, jobs.count_trips, jobs.trips_per_hour_with_input_rows, jobs.missing_values,
    jobs.client_rows, jobs.hour_history, jobs.newest_run, jobs.newest_count_per_hour, jobs.summarize_runs,
    jobs.validate_lookup_hours, jobs.answer_lookups, jobs.replay_lookups_as_of, jobs.pickup_hours,
    jobs.list_redelivered_files, jobs.trips_per_hour_without_redeliveries, jobs.list_late_files,
]


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_reads_one_column_and_shuffles_once(spark, capsys):
    plan = plan_of(jobs.trips_per_hour(spark, tables_dir("sf0.01")), capsys)
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<tpep_pickup_datetime:timestamp_ntz>"]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "HashAggregate" in plan
    df = jobs.trips_per_hour(spark, tables_dir("sf0.01"))
    df.collect()
    executed = plan_of(df, capsys)
    assert re.search(r"HashAggregate \[codegen id : \d+\]", executed)


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_and_no_pairing_joins(spark, capsys, job):
    plan = plan_of(job(spark, tables_dir("sf0.01")), capsys)
    for name in PYTHON_OPERATORS + PAIRING_JOINS:
        assert name not in plan


def test_landing_counts_scan_lines_once_without_shuffling_them(spark, capsys):
    plan = plan_of(jobs.zoned_trip_counts(spark, tables_dir("sf0.01")), capsys)
    assert len(re.findall(r"ReadSchema: struct<file_path:string,line_no:bigint,line:string>", plan)) == 1


def test_lookup_answers_broadcast_the_newest_counts(spark, capsys):
    plan = plan_of(jobs.answer_lookups(spark, tables_dir("sf0.01")), capsys)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"hashpartitioning\(hour", plan)


def test_as_of_windows_are_keyed_by_hour_and_bucket(spark, capsys):
    plan = plan_of(jobs.replay_lookups_as_of(spark, tables_dir("sf0.01")), capsys)
    assert re.search(r"hashpartitioning\(hour#\d+, bucket#\d+L?, salt#\d+", plan)


def test_newest_run_prunes_other_runs(spark, capsys, scratch):
    import os

    from tripclock.operators.stored import latest_run_results
    from tripclock.sources.results import read_results, write_run

    path = os.path.join(scratch, "results")
    counts = spark.createDataFrame([(h, h + 1) for h in range(24)], "pickup_hour int, trip_count bigint")
    for run_id in (1, 2, 3):
        write_run(counts, path, run_id, "append")
    newest = latest_run_results(read_results(spark, path))
    plan = plan_of(newest, capsys)
    assert re.search(r"PartitionFilters: \[.*run_id#\d+L = Subquery", plan)
    assert {r.run_id for r in newest.collect()} == {3}

