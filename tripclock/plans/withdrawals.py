"""Hourly counts that can give back what a faulty delivery added.

The store keeps each landing file's own counts (``files``), the files taken back (``withdrawn``) and
the counts of all others (``counts``), a result table. Taking files back reads the
small per-file counts only, never the files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.timestamps import flexible_timestamp, hour_of_day
from tripclock.plans.workspace import ensure_checkpoint_dir
from tripclock.schema import COUNT_COLUMN, HOUR_COLUMN
from tripclock.sources.landing import LANDING_TRIP_LINES_SQL, pickup_cell, trip_lines_per_file
from tripclock.sources.results import next_run_id, write_run

# Test SQL of the counts without the files that arrived from 10 to 19 January 2015.
COUNTS_AFTER_WITHDRAWAL_SQL = (
    LANDING_TRIP_LINES_SQL
    + r"""SELECT CAST(hour(CASE WHEN regexp_full_match(regexp_replace(cells[2], '^"(.*)"$', '\1'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                   THEN TRY_CAST(regexp_replace(cells[2], '^"(.*)"$', '\1') AS TIMESTAMP) END) AS INTEGER) AS pickup_hour,
         count(*) AS trip_count
FROM trip_lines JOIN landing_files USING (file_path)
WHERE arrived_at < '2015-01-10' OR arrived_at >= '2015-01-20' GROUP BY 1"""
)


def store_file_counts(spark: SparkSession, lines: DataFrame, files: DataFrame, store: str) -> None:
    """Count all landing files into a new store."""
    hour = hour_of_day(flexible_timestamp(pickup_cell()))
    trip_lines_per_file(lines, files, hour, HOUR_COLUMN).write.parquet(f"{store}/files")
    _publish(spark, store)


def withdraw_files(spark: SparkSession, store: str, files: DataFrame) -> int:
    """Take the files of column ``file_path`` out of the stored counts; return how many were newly taken out.

    Files that are unknown or already out change nothing. The files are recorded before the counts are
    replaced, so a repeated call completes one that failed in between.
    """
    ensure_checkpoint_dir(spark)
    known = spark.read.parquet(f"{store}/files").select("file_path").distinct()
    new = known.join(files.select("file_path"), "file_path", "left_semi")
    new = new.join(_withdrawn(spark, store), "file_path", "left_anti").checkpoint(eager=True)
    stamped = new.withColumn("withdrawn_at", F.current_timestamp())
    stamped.coalesce(1).write.mode("append").parquet(f"{store}/withdrawn")
    _publish(spark, store)
    return new.count()


def _withdrawn(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema("file_path string, withdrawn_at timestamp").parquet(f"{store}/withdrawn").select("file_path")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file_path string")


def _publish(spark: SparkSession, store: str) -> None:
    """Replace the result table by the counts of the files that are not withdrawn."""
    left = spark.read.parquet(f"{store}/files").join(_withdrawn(spark, store), "file_path", "left_anti")
    counts = left.groupBy(HOUR_COLUMN).agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
    write_run(counts, f"{store}/counts", next_run_id(spark, f"{store}/counts"), mode="overwrite")
