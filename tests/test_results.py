"""The result store and the lookups over it."""

import os

import pytest
from pyspark.sql import functions as F

from tripclock.errors import InvalidHourError, NotFoundError
from tripclock.operators import stored
from tripclock.plans.serve import serve_all_results, serve_hour_lookup
from tripclock.schema import RESULT_SCHEMA
from tripclock.sources.results import next_run_id, read_results, write_run


def counts(spark, pairs):
    return spark.createDataFrame(pairs, "pickup_hour int, trip_count bigint")


DAY = [(h, 10 + h) for h in range(24)]


def test_two_appends_keep_both_runs(spark, scratch):
    path = os.path.join(scratch, "results")
    write_run(counts(spark, DAY), path, 1, "append")
    write_run(counts(spark, DAY), path, 2, "append")
    df = read_results(spark, path)
    assert df.count() == 48
    assert sorted(r.run_id for r in df.select("run_id").distinct().collect()) == [1, 2]
    assert next_run_id(spark, path) == 3


def test_two_overwrites_leave_one_run(spark, scratch):
    path = os.path.join(scratch, "results")
    write_run(counts(spark, DAY), path, 1, "overwrite")
    write_run(counts(spark, DAY), path, 2, "overwrite")
    df = read_results(spark, path)
    assert df.count() == 24
    assert [r.run_id for r in df.select("run_id").distinct().collect()] == [2]


def test_rerun_replaces_only_its_own_run(spark, scratch):
    path = os.path.join(scratch, "results")
    write_run(counts(spark, DAY), path, 1, "append")
    write_run(counts(spark, [(0, 1)]), path, 2, "replace_run")
    write_run(counts(spark, [(0, 5), (None, 2)]), path, 2, "replace_run")
    df = read_results(spark, path)
    assert df.where("run_id = 1").count() == 24
    assert sorted((-1 if r.pickup_hour is None else r.pickup_hour, r.trip_count) for r in df.where("run_id = 2").collect()) == [(-1, 2), (0, 5)]


def test_document_ids(spark, scratch):
    path = os.path.join(scratch, "results")
    write_run(counts(spark, DAY + [(None, 3)]), path, 1, "append")
    write_run(counts(spark, DAY + [(None, 3)]), path, 1, "append")
    ids = [r.doc_id for r in read_results(spark, path).select("doc_id").collect()]
    assert len(ids) == len(set(ids)) == 50
    assert all(len(i) == 24 and int(i, 16) >= 0 for i in ids)


def test_next_run_id_of_missing_table(spark, scratch):
    assert next_run_id(spark, os.path.join(scratch, "none")) == 1


def history(spark):
    # A stored history made up for the test: three runs, one retried append.
    rows = [
        ("a1", 1, "2015-02-01 10:00:00", 19, 100),
        ("a2", 1, "2015-02-01 10:00:00", None, 4),
        ("b1", 2, "2015-02-02 10:00:00", 19, 200),
        ("b2", 2, "2015-02-02 10:00:00", 7, 70),
        ("b3", 2, "2015-02-02 10:05:00", 19, 201),  # retried append of run 2
        ("c1", 3, "2015-02-03 10:00:00", 7, 71),
    ]
    df = spark.createDataFrame(rows, "doc_id string, run_id bigint, written_at string, pickup_hour int, trip_count bigint")
    return df.withColumn("written_at", F.col("written_at").cast("timestamp_ntz")).select(RESULT_SCHEMA.fieldNames())


def test_lookup_hour_newest_wins(spark):
    rows = stored.lookup_hour(history(spark), 19).collect()
    assert [(r.pickup_hour, r.trip_count) for r in rows] == [(19, 201)]


@pytest.mark.parametrize("hour", [-1, 24, 99, True, "19"])
def test_lookup_rejects_bad_hours_before_reading(spark, hour):
    with pytest.raises(InvalidHourError):
        stored.lookup_hour(history(spark), hour)
    with pytest.raises(ValueError):
        serve_hour_lookup(history(spark), hour)


def test_lookup_of_absent_hour_is_not_found(spark):
    with pytest.raises(NotFoundError):
        stored.lookup_hour(history(spark), 3)
    with pytest.raises(LookupError):
        serve_hour_lookup(history(spark), 3)


def test_serve_all_on_empty_table_is_not_found(spark):
    with pytest.raises(NotFoundError):
        serve_all_results(history(spark).where("run_id > 99"))


def test_serve_hour_document(spark):
    assert [r.document for r in serve_hour_lookup(history(spark), 7).collect()] == [
        '{"pickup_hour":7,"trip_count":71}'
    ]


def test_latest_count_per_hour_and_run(spark):
    per_hour = sorted(
        (r.pickup_hour if r.pickup_hour is not None else -1, r.run_id, r.trip_count)
        for r in stored.latest_count_per_hour(history(spark)).collect()
    )
    assert per_hour == [(-1, 1, 4), (7, 3, 71), (19, 2, 201)]
    latest = [(r.run_id, r.pickup_hour, r.trip_count) for r in stored.latest_run_results(history(spark)).collect()]
    assert latest == [(3, 7, 71)]


def test_run_history_summary(spark):
    rows = {r.run_id: r for r in stored.run_history_summary(history(spark)).collect()}
    assert (rows[1].documents, rows[1].distinct_hours, rows[1].has_null_hour, rows[1].repeated_hours) == (2, 1, True, 0)
    assert (rows[2].documents, rows[2].distinct_hours, rows[2].has_null_hour, rows[2].repeated_hours) == (3, 2, False, 1)
    assert str(rows[2].last_written_at) == "2015-02-02 10:05:00"


def test_run_drift(spark):
    rows = sorted(
        (r.pickup_hour, r.newest_count, r.previous_count, r.change, r.run_id, r.previous_run_id)
        for r in stored.run_drift(history(spark)).collect()
    )
    assert rows == [(7, 71, 70, 1, 3, 2), (19, None, 201, None, 3, 2)]
