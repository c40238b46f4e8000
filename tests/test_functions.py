"""Column functions: cell typing, timestamp parsing, hours and documents."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from tripclock.functions import (
    cell_at,
    cell_is_valid,
    count_document,
    flexible_timestamp,
    hour_of_day,
    is_valid_hour,
    new_york_hour,
    split_cells,
    strict_timestamp,
    typed_cell,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_int_cells(spark):
    values = ["1", "+5", "-3", "007", "1.0", " 1", "99999999999", "", None, "x"]
    rows = one_column(spark, values).select(typed_cell(F.col("v"), IntegerType()).alias("t")).collect()
    assert [r.t for r in rows] == [1, 5, -3, 7, None, None, None, None, None, None]


def test_double_cells(spark):
    values = ["1.5", "1e5", "5.", ".5", "-0.25", "NaN", " 1.5", "1d", "Infinity", "0x1p3", ""]
    rows = one_column(spark, values).select(typed_cell(F.col("v"), DoubleType()).alias("t")).collect()
    assert [r.t for r in rows] == [1.5, 100000.0, 5.0, 0.5, -0.25, None, None, None, None, None, None]


def test_timestamp_cells(spark):
    values = [
        "2015-01-15 19:05:39",
        "2015-01-15T23:00:00",
        "2015-01-15",
        "2015-01-15 05:00:00.25",
        "2015-01-15T19:05:39-05:00",
        "2015-01-08T04:19:37+00:00",
        "01/15/2015 07:05:39 PM",
        "0000-00-00 00:00:00",
        "2015-02-30 10:00:00",
        "2015-01-15 24:00:00",
        " 2015-01-15 19:05:39",
        "2015-1-8 13:39:20",
        "junk",
    ]
    rows = one_column(spark, values).select(typed_cell(F.col("v"), TimestampNTZType()).alias("t")).collect()
    assert [r.t for r in rows] == [
        dt.datetime(2015, 1, 15, 19, 5, 39),
        dt.datetime(2015, 1, 15, 23, 0, 0),
        dt.datetime(2015, 1, 15, 0, 0, 0),
        dt.datetime(2015, 1, 15, 5, 0, 0, 250000),
    ] + [None] * 9


def test_string_cells_keep_white_space(spark):
    rows = one_column(spark, [" N ", "y", ""]).select(typed_cell(F.col("v"), StringType()).alias("t")).collect()
    assert [r.t for r in rows] == [" N ", "y", None]


def test_split_and_quotes(spark):
    df = one_column(spark, ['1,"N",,x,', "only"], "line string")
    cells = split_cells("line")
    rows = df.select(
        F.size(cells).alias("n"), cell_at(cells, 1).alias("c1"), cell_at(cells, 2).alias("c2"),
        cell_at(cells, 7).alias("missing"),
    ).collect()
    assert [(r.n, r.c1, r.c2, r.missing) for r in rows] == [(5, "N", "", None), (1, None, None, None)]


def test_cell_is_valid(spark):
    df = one_column(spark, ["", "3", "3.5", None])
    rows = df.select(cell_is_valid(F.col("v"), IntegerType()).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, True, False, True]


def test_strict_and_flexible_parsing(spark):
    values = ["2015-01-08 13:39:20", "2015-01-08 13:39:20.250", "2015-01-08T13:39:20", "2015-01-08",
              "12015-01-08 13:39:20", "2015-01-08 13:39:20Z"]
    rows = one_column(spark, values).select(
        strict_timestamp("v").alias("s"), flexible_timestamp("v").alias("f")
    ).collect()
    assert [r.s for r in rows] == [dt.datetime(2015, 1, 8, 13, 39, 20)] + [None] * 5
    assert [r.f for r in rows][:4] == [
        dt.datetime(2015, 1, 8, 13, 39, 20),
        dt.datetime(2015, 1, 8, 13, 39, 20, 250000),
        dt.datetime(2015, 1, 8, 13, 39, 20),
        dt.datetime(2015, 1, 8),
    ]
    assert [r.f for r in rows][4:] == [None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hour_of_day_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = one_column(spark, ["2015-03-08 02:30:00", "2015-01-01 00:00:00", "2015-01-01 23:59:59", None])
        rows = df.select(hour_of_day(F.col("v").cast("timestamp_ntz")).alias("h")).collect()
        assert [r.h for r in rows] == [2, 0, 23, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_new_york_hour(spark):
    values = [
        "2015-01-08T04:19:37+00:00",  # 23:19 the evening before in New York
        "2015-01-08T13:46:59-05:00",
        "2015-01-08 13:46:59",
        "2015-01-08",
        "2015-07-01T12:00:00Z",  # summer time: UTC-4
        "2015-01-08T13:46:59+05:30",
        "junk",
        None,
    ]
    rows = one_column(spark, values).select(new_york_hour("v").alias("h")).collect()
    assert [r.h for r in rows] == [23, 13, 13, 0, 8, 3, None, None]


def test_is_valid_hour(spark):
    df = spark.createDataFrame([(h,) for h in [-24, -1, 0, 23, 24, 99, None]], "h int")
    assert [r.ok for r in df.select(is_valid_hour("h").alias("ok")).collect()] == [
        False, False, True, True, False, False, False
    ]


def test_count_document(spark):
    df = spark.createDataFrame([(19, 452), (None, 7)], "pickup_hour int, trip_count bigint")
    docs = [r.d for r in df.select(count_document().alias("d")).collect()]
    assert docs == ['{"pickup_hour":19,"trip_count":452}', '{"pickup_hour":null,"trip_count":7}']
