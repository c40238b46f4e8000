"""Validated runs, replaced documents and the trip table on small rows made up for the tests."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tripclock.errors import EmptyInputError, UnusableTripsError
from tripclock.operators.stored import latest_count_per_hour, worth_keeping
from tripclock.plans.batch import run_validated_batch
from tripclock.plans.upkeep import compact_history, load_new_trips, replace_documents
from tripclock.schema import RESULT_SCHEMA, TRIP_COLUMNS
from tripclock.sources.results import read_results
from tripclock.sources.tables import read_table
from tests.support import tables_dir

HEADER = ",".join(TRIP_COLUMNS)
DAY = dt.datetime(2015, 1, 8)


def landing(spark, **texts):
    """The given files, each a list of lines, arriving an hour apart."""
    lines = [(name, i, line) for name, text in texts.items() for i, line in enumerate(text)]
    files = [(name, DAY + dt.timedelta(hours=i)) for i, name in enumerate(texts)]
    return (
        spark.createDataFrame(lines, "file_path string, line_no long, line string"),
        spark.createDataFrame(files, "file_path string, arrived_at timestamp_ntz"),
    )


def test_validated_run_skips_files_and_sets_lines_aside(spark, scratch):
    good = [HEADER, "1,2015-01-08 13:39:20", "1,2015-01-08 13:39:20", "1,junk"]
    lines, files = landing(spark, a=good, b=[HEADER, *reversed(good[1:])], c=["x,y", good[1]], d=[])
    report = run_validated_batch(spark, lines, files, f"{scratch}/results", f"{scratch}/unusable")
    assert sorted(map(tuple, report.skipped_files.collect())) == [
        ("b", "redelivered"), ("c", "wrong_header"), ("d", "no_header"),
    ]
    assert [tuple(r) for r in report.unusable_lines.collect()] == [("a", 3, "1,junk", "invalid")]
    stored = read_results(spark, f"{scratch}/results").select("pickup_hour", "trip_count")
    assert [tuple(r) for r in stored.collect()] == [(13, 2)]


@pytest.mark.parametrize("strict,cells,error", [
    (False, ["1,junk"], EmptyInputError), (True, ["1,junk", "1,2015-01-08"], UnusableTripsError),
])
def test_refused_validated_run_writes_nothing(spark, scratch, strict, cells, error):
    with pytest.raises(error):
        run_validated_batch(
            spark, *landing(spark, a=[HEADER, *cells]), f"{scratch}/results", f"{scratch}/unusable", strict=strict
        )
    assert os.listdir(scratch) == []


def test_compacted_history_keeps_its_name_and_its_old_files(spark, scratch):
    rows = [(f"{run}", run, DAY + dt.timedelta(days=10 * run), hour, run) for run, hour in [(1, 3), (1, 4), (2, 4), (3, 4)]]
    spark.createDataFrame(rows, "doc_id string, run_id long, written_at timestamp_ntz, pickup_hour int, trip_count long").select(
        *[F.col(f.name).cast(f.dataType) for f in RESULT_SCHEMA]
    ).write.parquet(f"{scratch}/old")
    table = f"history_{uuid.uuid4().hex}"
    spark.catalog.createTable(table, path=f"{scratch}/old", source="parquet", schema=RESULT_SCHEMA)
    try:
        compact_history(spark, table, f"{scratch}/new")
        kept = {(r.run_id, r.pickup_hour) for r in spark.table(table).collect()}
    finally:
        spark.sql(f"DROP TABLE {table}")
    assert kept == {(1, 3), (3, 4)}
    assert spark.read.parquet(f"{scratch}/old").count() == 4


def test_documents_stay_when_there_are_no_trips(spark, scratch):
    counts = spark.createDataFrame([(None, 2)], "pickup_hour int, trip_count long")
    replace_documents(spark, counts, "json", f"{scratch}/documents")
    with pytest.raises(EmptyInputError):
        replace_documents(spark, counts.limit(0), "json", f"{scratch}/documents")
    found = spark.read.text(f"{scratch}/documents").collect()
    assert [r.value for r in found] == ['{"pickup_hour":null,"trip_count":2}']


def test_compaction_keeps_newest_counts_and_is_stable(spark):
    results = read_table(spark, tables_dir("sf0.01"), "result_docs", RESULT_SCHEMA)
    kept = worth_keeping(results)
    assert kept.count() < results.count()
    assert sorted(latest_count_per_hour(kept).collect(), key=str) == sorted(
        latest_count_per_hour(results).collect(), key=str
    )
    assert sorted(worth_keeping(kept).collect()) == sorted(kept.collect())


def test_failed_load_is_repeated_in_place(spark, scratch):
    lines, files = landing(spark, a=[HEADER, "1,2015-01-08 13:39:20", "1,"], b=[HEADER, "2,2015-01-08"])
    first = files.where("file_path = 'a'")
    load_new_trips(spark, lines, first, f"{scratch}/trips", f"{scratch}/lost")  # its list of files gets lost
    assert load_new_trips(spark, lines, files, f"{scratch}/trips", f"{scratch}/loaded") == 2
    assert load_new_trips(spark, lines, files, f"{scratch}/trips", f"{scratch}/loaded") == 0
    assert spark.read.parquet(f"{scratch}/trips").count() == 3
