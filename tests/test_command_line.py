"""The command line runs a batch and answers both requests."""

import json
import os

from tests.test_landing import write_file
from tripclock.__main__ import parser, run
from tripclock.schema import TRIP_COLUMNS


def call(spark, capsys, *argv):
    status = run(parser().parse_args(list(argv)), spark)
    out = capsys.readouterr()
    return status, out.out.splitlines(), out.err


def test_batch_then_lookups(spark, scratch, capsys):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    write_file(landing, "a.csv", [",".join(TRIP_COLUMNS), "1,2015-01-01 19:00:00", "1,2015-01-02 19:30:00", "2,junk"])
    results = os.path.join(scratch, "results")

    status, out, _ = call(spark, capsys, "batch", "--landing", landing, "--results", results, "--mode", "append")
    assert status == 0 and json.loads(out[0])["input_rows"] == 3

    status, out, _ = call(spark, capsys, "results", "--results", results)
    assert status == 0
    assert sorted(out) == ['{"pickup_hour":19,"trip_count":2}', '{"pickup_hour":null,"trip_count":1}']

    assert call(spark, capsys, "hour", "--results", results, "--hour", "19")[1] == ['{"pickup_hour":19,"trip_count":2}']
    assert call(spark, capsys, "hour", "--results", results, "--hour", "24")[0] == 2
    assert call(spark, capsys, "hour", "--results", results, "--hour", "3")[0] == 3


def test_empty_landing_fails(spark, scratch, capsys):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    write_file(landing, "a.csv", [",".join(TRIP_COLUMNS)])
    status, _, err = call(spark, capsys, "batch", "--landing", landing, "--results", os.path.join(scratch, "r"))
    assert status == 2 and "no trip" in err


def test_refresh_once_stores_the_counts(spark, scratch, capsys):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    write_file(landing, "a.csv", [",".join(TRIP_COLUMNS), "1,2015-01-01 08:00:00", "1,2015-01-01 08:10:00"])
    results = os.path.join(scratch, "results")
    status, _, _ = call(spark, capsys, "refresh", "--landing", landing, "--results", results,
                        "--checkpoint", os.path.join(scratch, "checkpoint"), "--once", "--latest-only")
    assert status == 0
    assert call(spark, capsys, "hour", "--results", results, "--hour", "8")[1] == ['{"pickup_hour":8,"trip_count":2}']
