"""Typed trip records: Parquet input and a lossless CSV staging format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripclock.schema import TRIP_SCHEMA

# Writes every microsecond of a TIMESTAMP_NTZ, so a CSV round trip is exact.
STAGING_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# What the reader makes of a quoted empty cell before it becomes the empty string.
EMPTY_MARK = "\u0000"


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read typed trips from Parquet with the fixed schema."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path).select(*TRIP_SCHEMA.fieldNames())


def write_trips_csv(trips: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Stage typed trips as a CSV folder with a header line, losing nothing.

    White space in strings is kept, an empty string is written quoted so it
    reads back as empty rather than NULL, and timestamps keep microseconds.
    """
    (
        trips.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", STAGING_TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_trips_csv` with the fixed schema.

    An unquoted empty cell is NULL and a quoted empty cell is the empty string:
    the reader marks quoted empty cells with a NUL character and turns them
    back into empty strings (so the one string made of a single NUL character
    also reads back empty). Cells may span lines, so each file is parsed as a
    whole; the writer's part files keep the read parallel.
    """
    df = (
        spark.read.schema(TRIP_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", EMPTY_MARK)
        .option("timestampNTZFormat", STAGING_TIMESTAMP_FORMAT)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in TRIP_SCHEMA.fields
        ]
    )
