"""Operators over the stored result history.

"Newest" is fixed by an order, not by storage position: among rows for the same
hour, the greatest ``run_id`` wins, then the latest ``written_at``, then the
greatest ``doc_id``. Every operator here is an aggregation or a filter over the
result table, which holds about 25 rows per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.errors import InvalidHourError, NotFoundError
from tripclock.functions.documents import count_document
from tripclock.functions.timestamps import is_valid_hour
from tripclock.schema import COUNT_COLUMN, FIRST_HOUR, HOUR_COLUMN, LAST_HOUR

# Test SQL of the stored rows as clients see them.
HIDE_INTERNAL_COLUMNS_SQL = "SELECT pickup_hour, trip_count FROM result_docs"

# Test SQL of one hour's stored history (hour 19).
FILTER_BY_HOUR_SQL = "SELECT * FROM result_docs WHERE pickup_hour = 19"

# Test SQL of the newest stored row of hour 19.
LOOKUP_HOUR_SQL = """
SELECT pickup_hour, trip_count FROM result_docs WHERE pickup_hour = 19
ORDER BY run_id DESC, written_at DESC, doc_id DESC LIMIT 1
"""

# Test SQL of the newest run's counts, one row per hour.
LATEST_RUN_RESULTS_SQL = """
SELECT run_id, pickup_hour, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY written_at DESC, doc_id DESC) AS rn
  FROM result_docs WHERE run_id = (SELECT max(run_id) FROM result_docs)
) WHERE rn = 1
"""

# Test SQL of the newest stored count of every hour.
LATEST_COUNT_PER_HOUR_SQL = """
SELECT run_id, pickup_hour, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_hour
                               ORDER BY run_id DESC, written_at DESC, doc_id DESC) AS rn
  FROM result_docs
) WHERE rn = 1
"""

# Test SQL of the per-run summary.
RUN_HISTORY_SUMMARY_SQL = """
SELECT run_id, count(*) AS documents,
       CAST(count(DISTINCT pickup_hour) AS INTEGER) AS distinct_hours,
       bool_or(pickup_hour IS NULL) AS has_null_hour,
       CAST((SELECT count(*) FROM (SELECT 1 FROM result_docs r2 WHERE r2.run_id = r.run_id
             GROUP BY pickup_hour HAVING count(*) > 1)) AS INTEGER) AS repeated_hours,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM result_docs r GROUP BY run_id
"""

# Test SQL of the newest run's counts next to the run before it.
RUN_DRIFT_SQL = """
WITH runs AS (SELECT max(run_id) AS newest,
                     (SELECT max(run_id) FROM result_docs
                      WHERE run_id < (SELECT max(run_id) FROM result_docs)) AS previous
              FROM result_docs),
latest AS (
  SELECT run_id, pickup_hour, trip_count FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, pickup_hour ORDER BY written_at DESC, doc_id DESC) AS rn
    FROM result_docs WHERE run_id IN (SELECT newest FROM runs) OR run_id IN (SELECT previous FROM runs))
  WHERE rn = 1)
SELECT (SELECT newest FROM runs) AS run_id, (SELECT previous FROM runs) AS previous_run_id, pickup_hour,
       max(CASE WHEN run_id = (SELECT newest FROM runs) THEN trip_count END) AS newest_count,
       max(CASE WHEN run_id = (SELECT previous FROM runs) THEN trip_count END) AS previous_count,
       max(CASE WHEN run_id = (SELECT newest FROM runs) THEN trip_count END)
         - max(CASE WHEN run_id = (SELECT previous FROM runs) THEN trip_count END) AS change
FROM latest GROUP BY pickup_hour
"""

# Test SQL of the stored rows that a compacted history keeps.
WORTH_KEEPING_SQL = """
WITH latest AS (
  SELECT * FROM result_docs
  QUALIFY row_number() OVER (PARTITION BY run_id, pickup_hour ORDER BY written_at DESC, doc_id DESC) = 1),
marked AS (
  SELECT *, max(written_at) OVER (PARTITION BY run_id) AS run_end, max(written_at) OVER () AS table_end,
         max(run_id) OVER (PARTITION BY pickup_hour) AS newest_run
  FROM latest)
SELECT doc_id, run_id, written_at, pickup_hour, trip_count FROM marked
WHERE run_end >= table_end - INTERVAL 168 HOUR OR run_id = newest_run
"""

# Test SQL of the stored rows as JSON documents.
SERVE_ALL_RESULTS_SQL = """
SELECT '{"pickup_hour":' || coalesce(CAST(pickup_hour AS VARCHAR), 'null')
       || ',"trip_count":' || CAST(trip_count AS VARCHAR) || '}' AS document
FROM result_docs
"""

# Test SQL of the newest stored row of hour 19 as a JSON document.
SERVE_HOUR_LOOKUP_SQL = """
SELECT '{"pickup_hour":' || CAST(pickup_hour AS VARCHAR)
       || ',"trip_count":' || CAST(trip_count AS VARCHAR) || '}' AS document
FROM (SELECT * FROM result_docs WHERE pickup_hour = 19
      ORDER BY run_id DESC, written_at DESC, doc_id DESC LIMIT 1)
"""


def newest_first() -> list[Column]:
    """Sort order that puts the newest stored row first."""
    return [F.col("run_id").desc(), F.col("written_at").desc(), F.col("doc_id").desc()]


def newness() -> Column:
    """A struct that orders stored rows from oldest to newest."""
    return F.struct("run_id", "written_at", "doc_id")


def hide_internal_columns(results: DataFrame) -> DataFrame:
    """Stored rows as clients see them: ``pickup_hour, trip_count``."""
    return results.select(HOUR_COLUMN, COUNT_COLUMN)


def check_hour(hour: int) -> int:
    """Validate a requested hour before any read; returns it or raises InvalidHourError."""
    if isinstance(hour, bool) or not isinstance(hour, int):
        raise InvalidHourError(f"hour must be an integer, not {hour!r}")
    if not FIRST_HOUR <= hour <= LAST_HOUR:
        raise InvalidHourError(f"hour must be between {FIRST_HOUR} and {LAST_HOUR}, not {hour}")
    return hour


def mark_valid_hours(lookups: DataFrame, hour: str = "hour") -> DataFrame:
    """Each logged request with ``is_valid``: its hour lies in 0 to 23 (false for NULL)."""
    return lookups.select("request_id", hour, is_valid_hour(hour).alias("is_valid"))


def filter_by_hour(results: DataFrame, hour: int) -> DataFrame:
    """Every stored row of one hour across all runs; a NULL hour never matches."""
    return results.where(F.col(HOUR_COLUMN) == F.lit(hour))


def newest_for_hour(results: DataFrame, hour: int) -> DataFrame:
    """The newest stored row of ``hour`` (all columns), at most one row.

    A top-1 by the newest-first order: each task keeps one candidate, so the
    plan never sorts the history.
    """
    return filter_by_hour(results, check_hour(hour)).orderBy(*newest_first()).limit(1)


def lookup_hour(results: DataFrame, hour: int) -> DataFrame:
    """The newest stored count of an hour: one row ``pickup_hour, trip_count``.

    Raises InvalidHourError for an hour outside 0 to 23 before reading, and
    NotFoundError when no row is stored for the hour.
    """
    newest = newest_for_hour(results, hour).select(HOUR_COLUMN, COUNT_COLUMN)
    if newest.isEmpty():
        raise NotFoundError(f"no stored count for hour {hour}")
    return newest


def latest_count_per_hour(results: DataFrame) -> DataFrame:
    """For every stored hour (NULL one group) the newest row's ``run_id, pickup_hour, trip_count``.

    One aggregation with map-side combine: each task keeps one best row per hour.
    """
    best = (
        results.groupBy(HOUR_COLUMN)
        .agg(F.max_by(F.struct("run_id", COUNT_COLUMN), newness()).alias("best"))
    )
    return best.select(F.col("best.run_id").alias("run_id"), HOUR_COLUMN, F.col(f"best.{COUNT_COLUMN}").alias(COUNT_COLUMN))


def latest_run_results(results: DataFrame) -> DataFrame:
    """The newest run's counts, one row per hour; a retried hour keeps its latest write.

    The newest run id is a scalar subquery in the filter: on a table
    partitioned by run it becomes a partition filter evaluated when the query
    runs, so only the newest run's files are read.
    """
    newest_run = results.select(F.max("run_id")).scalar()
    newest_rows = results.where(F.col("run_id") == newest_run)
    return (
        newest_rows.groupBy("run_id", HOUR_COLUMN)
        .agg(F.max_by(COUNT_COLUMN, F.struct("written_at", "doc_id")).alias(COUNT_COLUMN))
        .select("run_id", HOUR_COLUMN, COUNT_COLUMN)
    )


def run_drift(results: DataFrame) -> DataFrame:
    """Per pickup hour, the newest run's count next to the run before it, and the change.

    Returns ``run_id, previous_run_id, pickup_hour, newest_count,
    previous_count, change``, one row per hour (NULL a group) present in either
    run; a retried hour counts once, with its latest write. An hour missing from
    one run has a NULL count there and a NULL change, never a zero. Both run ids
    are scalar subqueries, so on a table partitioned by run only the two runs'
    files are read.
    """
    newest = results.select(F.max("run_id")).scalar()
    previous = results.where(F.col("run_id") < newest).select(F.max("run_id")).scalar()
    two_runs = results.where((F.col("run_id") == newest) | (F.col("run_id") == previous))
    per_run = two_runs.groupBy("run_id", HOUR_COLUMN).agg(
        F.max_by(COUNT_COLUMN, F.struct("written_at", "doc_id")).alias(COUNT_COLUMN)
    )
    newest_count = F.max(F.when(F.col("run_id") == newest, F.col(COUNT_COLUMN)))
    previous_count = F.max(F.when(F.col("run_id") == previous, F.col(COUNT_COLUMN)))
    return per_run.groupBy(HOUR_COLUMN).agg(
        newest_count.alias("newest_count"), previous_count.alias("previous_count")
    ).select(
        newest.alias("run_id"),
        previous.alias("previous_run_id"),
        HOUR_COLUMN,
        "newest_count",
        "previous_count",
        (F.col("newest_count") - F.col("previous_count")).alias("change"),
    )


def worth_keeping(results: DataFrame, recent_days: int = 7) -> DataFrame:
    """The stored rows that a compacted history keeps, unchanged.

    A retried hour keeps its latest write. Runs whose last write is at most ``recent_days``
    before the table's last write stay whole; of older runs, only rows that are still
    their hour's newest count stay. A second pass over the result changes nothing.
    """
    latest_write = F.max_by(F.struct(*results.columns), F.struct("written_at", "doc_id"))
    latest = results.groupBy("run_id", HOUR_COLUMN).agg(latest_write.alias("row")).select("row.*")
    oldest_recent = results.select(F.max("written_at") - F.make_dt_interval(F.lit(recent_days))).scalar()
    recent = results.groupBy("run_id").agg((F.max("written_at") >= oldest_recent).alias("recent"))
    newest = results.groupBy(F.col(HOUR_COLUMN).alias("newest_hour")).agg(F.max("run_id").alias("newest_run"))
    return (
        latest.join(recent, "run_id")
        .join(newest, F.col(HOUR_COLUMN).eqNullSafe(F.col("newest_hour")))
        .where(F.col("recent") | (F.col("run_id") == F.col("newest_run")))
        .select(*results.columns)
    )


def run_history_summary(results: DataFrame) -> DataFrame:
    """Per run: documents, distinct non-NULL hours, NULL-hour presence, hours written
    more than once (NULL counted as one value), and the first and last write time."""
    per_hour = results.groupBy("run_id", HOUR_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("written_at").alias("first_at"),
        F.max("written_at").alias("last_at"),
    )
    return per_hour.groupBy("run_id").agg(
        F.sum("rows").cast("bigint").alias("documents"),
        F.count(HOUR_COLUMN).cast("int").alias("distinct_hours"),
        F.bool_or(F.col(HOUR_COLUMN).isNull()).alias("has_null_hour"),
        F.count_if(F.col("rows") > 1).cast("int").alias("repeated_hours"),
        F.min("first_at").alias("first_written_at"),
        F.max("last_at").alias("last_written_at"),
    )


def to_documents(counts: DataFrame) -> DataFrame:
    """Encode count rows as ``document`` JSON strings: ``{"pickup_hour":H,"trip_count":N}``."""
    return counts.select(count_document().alias("document"))


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, or raise NotFoundError when it has no row."""
    if df.isEmpty():
        raise NotFoundError(message)
    return df
