"""Answers to logged lookups, checked against a brute-force replay."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tripclock.operators.lookups import answer_logged_lookups, answer_lookups_as_of, dated_answers
from tripclock.schema import RESULT_SCHEMA


def make_history(spark, rng, n_rows):
    """Random stored rows made up for the test, with ties in write time and invalid hours."""
    base = dt.datetime(2015, 2, 1)
    rows = []
    for i in range(n_rows):
        hour = rng.choice([None, 0, 5, 19, 19, 19, 23, 30])
        written = base + dt.timedelta(minutes=rng.choice([0, 30, 60, 61, 600, 1440, 3000]))
        rows.append((f"{i:024x}", rng.randint(1, 4), written, hour, rng.randint(1, 500)))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def make_requests(spark, rng, n_rows):
    """Random logged requests made up for the test, some logged twice."""
    base = dt.datetime(2015, 2, 1)
    rows = []
    for i in range(n_rows):
        hour = rng.choice([None, -1, 0, 5, 19, 19, 19, 19, 23, 24, 30])
        at = base + dt.timedelta(minutes=rng.choice([-60, 0, 29, 30, 60, 61, 599, 600, 2000, 5000]))
        rows.append((i, at, hour))
        if rng.random() < 0.2:
            rows.append((i, at, hour))  # a request logged twice
    return spark.createDataFrame(rows, "request_id bigint, requested_at timestamp_ntz, hour int")


def brute_force(history_rows, request_rows, as_of):
    answers = {}
    for request_id, at, hour in request_rows:
        if hour is None or not 0 <= hour <= 23:
            answers[request_id] = ("invalid", None, None)
            continue
        candidates = [
            r for r in history_rows if r[3] == hour and (not as_of or r[2] <= at)
        ]
        if not candidates:
            answers[request_id] = ("not_found", None, None)
            continue
        best = max(candidates, key=lambda r: (r[1], r[2], r[0]))
        answers[request_id] = ("ok", best[1], best[4])
    return answers


def test_as_of_replay_matches_brute_force(spark):
    rng = random.Random(7)
    hist = make_history(spark, rng, 60)
    reqs = make_requests(spark, rng, 200)
    want = brute_force([tuple(r) for r in hist.collect()], [tuple(r) for r in reqs.collect()], as_of=True)
    for bucket_hours, salts in ((1, 16), (24, 1), (24, 3)):
        got = {
            r.request_id: (r.status, r.run_id, r.trip_count)
            for r in dated_answers(reqs, hist, bucket_hours=bucket_hours, salts=salts).collect()
        }
        assert got == want


def test_current_answers_match_brute_force(spark):
    rng = random.Random(11)
    hist = make_history(spark, rng, 40)
    reqs = make_requests(spark, rng, 150)
    want = brute_force([tuple(r) for r in hist.collect()], [tuple(r) for r in reqs.collect()], as_of=False)
    got = {r.request_id: (r.status, r.trip_count) for r in answer_logged_lookups(reqs, hist).collect()}
    assert got == {k: (v[0], v[2]) for k, v in want.items()}
    assert answer_logged_lookups(reqs, hist).count() == reqs.select("request_id").distinct().count()


def test_requests_before_any_write_are_not_found(spark):
    hist = spark.createDataFrame(
        [("x", 1, dt.datetime(2015, 2, 1, 10), 19, 9)], RESULT_SCHEMA
    )
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2015, 2, 1, 9), 19), (2, dt.datetime(2015, 2, 1, 10), 19)],
        "request_id bigint, requested_at timestamp_ntz, hour int",
    )
    got = sorted((r.request_id, r.status, r.trip_count) for r in answer_lookups_as_of(reqs, hist).collect())
    assert got == [(1, "not_found", None), (2, "ok", 9)]
    assert answer_lookups_as_of(reqs, hist).where(F.col("status") == "ok").count() == 1
