"""Streaming hourly counts equal batch counts, also across a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tripclock.operators.hourly import hourly_counts
from tripclock.operators.stored import latest_run_results
from tripclock.schema import TRIP_SCHEMA
from tripclock.sources.results import read_results
from tripclock.streaming.refresh import start_hourly_refresh, typed_trip_stream


def write_part(spark, folder, name, hours, stamp):
    rows = [(None, dt.datetime(2015, 1, 1 + i % 3, h, 0, i % 60) if h is not None else None) + (None,) * 17
            for i, h in enumerate(hours)]
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            target = os.path.join(folder, f"{name}.parquet")
            os.rename(os.path.join(path, f), target)
            os.utime(target, (stamp, stamp))


def newest(spark, results):
    return {r.pickup_hour: r.trip_count for r in latest_run_results(read_results(spark, results)).collect()}


def test_stream_equals_batch_across_restart(spark, scratch):
    source = os.path.join(scratch, "trips")
    os.makedirs(source)
    parts = [[1, 2, 2, None], [19, 19, 23], [0, 1, None, None, 5]]
    write_part(spark, source, "p0", parts[0], 1_000_000)
    write_part(spark, source, "p1", parts[1], 1_000_100)
    results, checkpoint = os.path.join(scratch, "results"), os.path.join(scratch, "checkpoint")

    def run():
        query = start_hourly_refresh(
            typed_trip_stream(spark, source, "p*.parquet", max_files_per_trigger=1),
            results, checkpoint, trigger={"availableNow": True},
        )
        query.awaitTermination()

    run()
    runs_before = read_results(spark, results).select("run_id").distinct().count()
    assert runs_before == 2
    write_part(spark, source, "p2", parts[2], 1_000_200)
    run()
    assert read_results(spark, results).select("run_id").distinct().count() == 3
    batch = {r.pickup_hour: r.trip_count for r in hourly_counts(spark.read.parquet(source)).collect()}
    assert newest(spark, results) == batch
    assert sum(batch.values()) == 12
    first_run = {r.pickup_hour: r.trip_count for r in read_results(spark, results).where(F.col("run_id") == 0).collect()}
    assert first_run == {1: 1, 2: 2, None: 1}


def test_refresh_keeps_state_small_and_restores_the_session(spark, scratch):
    source = os.path.join(scratch, "trips")
    os.makedirs(source)
    write_part(spark, source, "p0", [3, 3, 4, None], 1_000_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = start_hourly_refresh(
        typed_trip_stream(spark, source, "p*.parquet"),
        os.path.join(scratch, "results"), os.path.join(scratch, "checkpoint"),
        trigger={"availableNow": True}, state_partitions=2,
    )
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == 3
    assert state["numShufflePartitions"] == 2
    assert newest(spark, os.path.join(scratch, "results")) == {3: 2, 4: 1, None: 1}


def test_refresh_without_history_keeps_only_the_newest_run(spark, scratch):
    source = os.path.join(scratch, "trips")
    os.makedirs(source)
    write_part(spark, source, "p0", [5, 5], 1_000_000)
    write_part(spark, source, "p1", [6, None], 1_000_100)
    results = os.path.join(scratch, "results")
    query = start_hourly_refresh(
        typed_trip_stream(spark, source, "p*.parquet", max_files_per_trigger=1),
        results, os.path.join(scratch, "checkpoint"), trigger={"availableNow": True}, keep_history=False,
    )
    query.awaitTermination()
    stored = read_results(spark, results)
    assert [r.run_id for r in stored.select("run_id").distinct().collect()] == [1]
    assert newest(spark, results) == {5: 2, 6: 1, None: 1}
