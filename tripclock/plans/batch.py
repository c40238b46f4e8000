"""The batch run: read landing CSV files, count trips per hour, store the counts.

One run reads its input once. The hourly counts (at most 25 rows) are
checkpointed into the shared checkpoint folder, so the empty-input check, the
reported row counts and the write all use that small table and never re-read
the input. An input without trips raises EmptyInputError and writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.errors import EmptyInputError, UnusableTripsError
from tripclock.functions.timestamps import flexible_timestamp, hour_of_day
from tripclock.operators.hourly import hourly_counts
from tripclock.operators.landing_checks import (
    checked_hourly_counts,
    header_mismatches,
    quarantine_outcome,
    skipped_landing_files,
)
from tripclock.plans.workspace import ensure_checkpoint_dir
from tripclock.schema import COUNT_COLUMN, HOUR_COLUMN
from tripclock.sources.landing import pickup_cell, read_landing_csv, trip_lines
from tripclock.sources.results import next_run_id, write_run


@dataclass(frozen=True)
class BatchReport:
    """What a batch run did: its run id, input trips, result rows and table path."""

    run_id: int
    input_rows: int
    result_rows: int
    result_path: str


def store_hourly_counts(
    spark: SparkSession,
    counts: DataFrame,
    result_path: str,
    mode: str = "overwrite",
    run_id: int | None = None,
) -> BatchReport:
    """Check and store hourly counts as one run; raise EmptyInputError when they hold no trip."""
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint(eager=True)
    totals = counts.agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.coalesce(F.sum(COUNT_COLUMN), F.lit(0)).alias("input_rows"),
    ).first()
    if totals["input_rows"] == 0:
        raise EmptyInputError("the input holds no trip; nothing was written")
    if run_id is None:
        run_id = 1 if mode == "overwrite" else next_run_id(spark, result_path)
    write_run(counts, result_path, run_id, mode)
    return BatchReport(run_id, int(totals["input_rows"]), int(totals["result_rows"]), result_path)


def run_hourly_batch(
    spark: SparkSession,
    landing_path: str | list[str],
    result_path: str,
    mode: str = "overwrite",
    run_id: int | None = None,
) -> BatchReport:
    """Run once: CSV files with header and fixed schema, hourly counts, one stored run.

    ``mode`` is ``overwrite`` (replace the table), ``append`` (add a run, by
    default numbered one above the newest) or ``replace_run`` (store run
    ``run_id`` exactly once, as a retry does).
    """
    trips = read_landing_csv(spark, landing_path)
    return store_hourly_counts(spark, hourly_counts(trips), result_path, mode, run_id)


@dataclass(frozen=True)
class CheckedBatchReport:
    """A checked run's report plus the files it rejected (``file_path, header``)."""

    batch: BatchReport
    rejected_files: DataFrame


def run_checked_batch(
    spark: SparkSession, lines: DataFrame, files: DataFrame, result_path: str
) -> CheckedBatchReport:
    """Count only files whose header names the trip columns in order, then replace the table.

    Files with another header are rejected instead of being loaded by position;
    they are listed in the report. With no accepted trip the run fails and
    writes nothing.
    """
    rejected = header_mismatches(lines, files)
    report = store_hourly_counts(spark, checked_hourly_counts(lines, files), result_path, "overwrite")
    return CheckedBatchReport(report, rejected)


@dataclass(frozen=True)
class ValidatedBatchReport:
    """A validated run's report, the files it skipped and the trip lines it set aside."""

    batch: BatchReport
    skipped_files: DataFrame
    unusable_lines: DataFrame


def run_validated_batch(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    result_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> ValidatedBatchReport:
    """Count usable trips of correct files, each delivery once, then replace the result table.

    Skipped files are reported with a reason, unusable trip lines are written to a new table at
    ``quarantine_path``. Without a usable trip, or with ``strict`` at any unusable one,
    the run raises and writes neither table.
    """
    ensure_checkpoint_dir(spark)
    skipped = skipped_landing_files(lines, files).checkpoint(eager=True)
    trips = trip_lines(lines, files).join(skipped, "file_path", "left_anti")
    hour = hour_of_day(flexible_timestamp(pickup_cell()))
    counts = trips.groupBy(hour.alias(HOUR_COLUMN)).agg(F.count("*").alias(COUNT_COLUMN)).checkpoint(eager=True)
    usable = counts.where(F.col(HOUR_COLUMN).isNotNull())
    if usable.isEmpty():
        raise EmptyInputError("no usable trip is left; nothing was written")
    if strict and not counts.where(F.col(HOUR_COLUMN).isNull()).isEmpty():
        raise UnusableTripsError("some trips have no usable pickup time; nothing was written")
    unusable = quarantine_outcome(trips).where(F.col("reason").isNotNull())
    unusable = unusable.select("file_path", "line_no", "line", "reason")
    unusable.write.parquet(quarantine_path)
    report = store_hourly_counts(spark, usable, result_path, "overwrite")
    return ValidatedBatchReport(report, skipped, spark.read.schema(unusable.schema).parquet(quarantine_path))
