"""Jobs over a table folder.

Each job takes a ``SparkSession`` and a folder holding the service's tables as
``<name>.parquet`` (``trip_csv_lines``, ``landing_files``, ``taxi_trips``,
``result_docs``, ``hour_lookups``) and returns a DataFrame. Jobs that write
(stored runs, staged CSV, reports, stream checkpoints) write into a fresh
folder under the shared ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.errors import EmptyInputError
from tripclock.operators import hourly, landing_checks, lookups, stored, trips
from tripclock.plans import batch, sample, serve
from tripclock.plans.workspace import ensure_checkpoint_dir, fresh_dir
from tripclock.functions.timestamps import hour_of_day
from tripclock.schema import (
    COUNT_COLUMN,
    HOUR_COLUMN,
    PICKUP_COLUMN,
    LANDING_FILES_SCHEMA,
    LINES_SCHEMA,
    LOOKUP_SCHEMA,
    TRIP_SCHEMA,
)
from tripclock.sources import landing
from tripclock.sources.results import read_results, write_documents, write_run
from tripclock.sources.tables import read_table, stream_location, table_path
from tripclock.sources.trips import read_trips, read_trips_csv, write_trips_csv
from tripclock.streaming.lookups import lookup_stream, start_lookup_answers
from tripclock.streaming.refresh import start_hourly_refresh, typed_trip_stream

# The hour the single-hour jobs look up unless told otherwise: the evening peak.
DEFAULT_LOOKUP_HOUR = 19

# Test SQL (DuckDB) of the hourly counts stored twice by appending, as runs 1 and 2.
APPEND_TWICE_SQL = """
WITH counts AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count
  FROM taxi_trips GROUP BY 1)
SELECT CAST(1 AS BIGINT) AS run_id, pickup_hour, trip_count FROM counts
UNION ALL
SELECT CAST(2 AS BIGINT) AS run_id, pickup_hour, trip_count FROM counts
"""

# Test SQL of the hourly counts of the typed trips as JSON documents.
HOURLY_DOCUMENTS_SQL = """
SELECT '{"pickup_hour":' || coalesce(CAST(pickup_hour AS VARCHAR), 'null')
       || ',"trip_count":' || CAST(trip_count AS VARCHAR) || '}' AS document
FROM (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count
      FROM taxi_trips GROUP BY 1)
"""

# Test SQL of the pickup hour of every typed trip.
PICKUP_HOURS_SQL = """
SELECT tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour FROM taxi_trips
"""

# Test SQL of the logged lookups marked valid or not.
VALID_LOOKUP_HOURS_SQL = """
SELECT request_id, hour, coalesce(hour BETWEEN 0 AND 23, false) AS is_valid FROM hour_lookups
"""

# Test SQL of the per-column NULL counts of the typed trips.
MISSING_VALUES_SQL = (
    " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE \"{name}\" IS NULL) AS null_count, "
        "count(*) AS row_count FROM taxi_trips"
        for name in TRIP_SCHEMA.fieldNames()
    )
)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trip_csv_lines", LINES_SCHEMA)


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "landing_files", LANDING_FILES_SCHEMA)


def _trips(spark: SparkSession, tables: str) -> DataFrame:
    return read_trips(spark, table_path(tables, "taxi_trips"))


def _results(spark: SparkSession, tables: str) -> DataFrame:
    return read_results(spark, table_path(tables, "result_docs"))


def _lookups(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "hour_lookups", LOOKUP_SCHEMA)


# Landing files -------------------------------------------------------------------------


def parse_landing_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Every trip line of the landing files typed by the fixed schema, with its position."""
    return landing.parse_trip_lines(landing.trip_lines(_lines(spark, tables), _files(spark, tables)))


def list_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Trip lines with a wrong cell count or cells not of their column's form."""
    return landing_checks.malformed_trip_lines(_lines(spark, tables), _files(spark, tables))


def list_header_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files whose header would bind columns wrongly by position."""
    return landing_checks.header_mismatches(_lines(spark, tables), _files(spark, tables))


def list_empty_landing_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files without trips; raises EmptyInputError when no file has any.

    The per-file report (one row per file) is checkpointed, so the lines are
    read once for both the check and the list.
    """
    ensure_checkpoint_dir(spark)
    report = landing_checks.file_trip_report(_lines(spark, tables), _files(spark, tables)).checkpoint(eager=True)
    if report.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0] == 0:
        raise EmptyInputError("no landing file holds a trip")
    return landing_checks.without_trips(report)


def list_redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files whose trips repeat an earlier-arrived file, with the file they repeat."""
    return landing_checks.redelivered_landing_files(_lines(spark, tables), _files(spark, tables))


def trips_per_hour_without_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per pickup hour over the landing files, re-delivered files counted once."""
    return landing_checks.hourly_counts_without_redeliveries(_lines(spark, tables), _files(spark, tables))


def list_late_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files that arrive a day or more after their newest pickup, with the lag in hours."""
    return landing_checks.late_landing_files(_lines(spark, tables), _files(spark, tables))


def count_landing_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trip lines per landing file, 0 for files without trips."""
    return landing_checks.landing_trip_counts(_lines(spark, tables), _files(spark, tables))


def cut_head_sample(spark: SparkSession, tables: str) -> DataFrame:
    """The header and next 10,000 lines of the full dump, also written as one CSV file.

    The sample (at most 10,001 rows) is checkpointed once, then written and returned.
    """
    ensure_checkpoint_dir(spark)
    head = sample.head_sample(_lines(spark, tables)).checkpoint(eager=True)
    sample.write_sample(head, fresh_dir(spark, "head-sample"))
    return head


def parse_pickup_times(spark: SparkSession, tables: str) -> DataFrame:
    """Each trip line's pickup text parsed by the fixed pattern yyyy-MM-dd HH:mm:ss."""
    return landing_checks.parsed_pickup_times(_lines(spark, tables), _files(spark, tables))


def validate_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Write the per-file quality report as a table and return it; no trip is dropped."""
    report = landing_checks.validate_landing_files(_lines(spark, tables), _files(spark, tables))
    path = fresh_dir(spark, "landing-report")
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def quarantine_landing_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write trip lines to one table partitioned into clean trips and quarantine; return the quarantine.

    The clean partition holds the trips typed by the fixed schema, the quarantine each
    unusable line with its reason. Either may be empty.
    """
    tagged = landing_checks.quarantine_outcome(landing.trip_lines(_lines(spark, tables), _files(spark, tables)))
    path = fresh_dir(spark, "quarantine")
    tagged.write.partitionBy("outcome").parquet(path)
    unusable = spark.read.schema(tagged.schema).parquet(path).where(F.col("outcome") == "quarantine")
    return unusable.select("file_path", "line_no", "line", "reason")


def summarize_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file and reason, how many trip lines the quarantine sets aside."""
    return landing_checks.quarantine_summary(_lines(spark, tables), _files(spark, tables))


def zoned_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per New York pickup hour, with stated UTC offsets honoured."""
    return landing_checks.zoned_hourly_counts(_lines(spark, tables), _files(spark, tables))


def pattern_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per pickup hour with pickups parsed strictly as yyyy-MM-dd HH:mm:ss."""
    return landing_checks.pattern_hourly_counts(_lines(spark, tables), _files(spark, tables))


def sample_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Cut the small dataset into one CSV file and count its trips per pickup hour."""
    return sample.sample_hourly_counts(spark, _lines(spark, tables), fresh_dir(spark, "small-sample"))


def checked_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Replace a result table with counts over files with a correct header only; return it."""
    report = batch.run_checked_batch(
        spark, _lines(spark, tables), _files(spark, tables), fresh_dir(spark, "checked-results")
    )
    return stored.hide_internal_columns(read_results(spark, report.batch.result_path))


def store_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the landing hourly counts into a document collection and read it back.

    The collection here is JSON-lines files; a MongoDB connector takes the same
    call with ``fmt="mongodb"`` and its connection options.
    """
    counts = landing_checks.hourly_counts_from_lines(_lines(spark, tables), _files(spark, tables))
    path = fresh_dir(spark, "documents")
    write_documents(counts, fmt="json", mode="append", path=path)
    return spark.read.schema("pickup_hour INT, trip_count BIGINT").json(path)


# Typed trips -------------------------------------------------------------------------


def trips_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per pickup hour of day over the typed trips, all dates pooled."""
    return hourly.hourly_counts(_trips(spark, tables))


def pickup_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Each typed trip's pickup time and its hour of day (NULL for a NULL pickup)."""
    trips = _trips(spark, tables)
    return trips.select(PICKUP_COLUMN, hour_of_day(PICKUP_COLUMN).alias(HOUR_COLUMN))


def trips_with_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Every typed trip with its pickup hour."""
    return hourly.with_pickup_hour(_trips(spark, tables))


def count_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The typed trip row count."""
    return hourly.row_count(_trips(spark, tables))


def trips_per_hour_with_input_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly counts and the input row count from a single read of the trips."""
    return hourly.hourly_counts_with_input_rows(_trips(spark, tables))


def missing_values(spark: SparkSession, tables: str) -> DataFrame:
    """NULL counts per trip column next to the row count."""
    return hourly.missing_value_report(_trips(spark, tables))


def state_vendor_days(spark: SparkSession, tables: str) -> DataFrame:
    """Each vendor's daily trips and amounts, with the trips whose total is off."""
    return trips.vendor_statement(_trips(spark, tables))


def csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the typed trips as a CSV folder with a header and read it back losslessly."""
    path = fresh_dir(spark, "trips-csv")
    write_trips_csv(_trips(spark, tables), path)
    return read_trips_csv(spark, path)


def hourly_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly counts of the typed trips as JSON documents, also written as JSON lines."""
    documents = stored.to_documents(hourly.hourly_counts(_trips(spark, tables)))
    path = fresh_dir(spark, "hourly-documents")
    documents.write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "document")


def append_twice(spark: SparkSession, tables: str) -> DataFrame:
    """Append the hourly counts as two runs to an empty result table; return it."""
    ensure_checkpoint_dir(spark)
    counts = hourly.hourly_counts(_trips(spark, tables)).checkpoint(eager=True)
    path = fresh_dir(spark, "appended-results")
    write_run(counts, path, run_id=1, mode="append")
    write_run(counts, path, run_id=2, mode="append")
    return read_results(spark, path).select("run_id", HOUR_COLUMN, COUNT_COLUMN)


def overwrite_twice(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite a result table twice with the hourly counts; return what is left."""
    ensure_checkpoint_dir(spark)
    counts = hourly.hourly_counts(_trips(spark, tables)).checkpoint(eager=True)
    path = fresh_dir(spark, "overwritten-results")
    write_run(counts, path, run_id=1, mode="overwrite")
    write_run(counts, path, run_id=2, mode="overwrite")
    return stored.hide_internal_columns(read_results(spark, path))


def stream_typed_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the typed trips, republish complete hourly counts per micro-batch, return the newest run."""
    work = fresh_dir(spark, "typed-refresh")
    folder, name_glob = stream_location(spark, table_path(tables, "taxi_trips"))
    query = start_hourly_refresh(
        typed_trip_stream(spark, folder, name_glob),
        f"{work}/results",
        f"{work}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return stored.latest_run_results(read_results(spark, f"{work}/results")).select(HOUR_COLUMN, COUNT_COLUMN)


# Stored results ---------------------------------------------------------------------


def scan_results(spark: SparkSession, tables: str) -> DataFrame:
    """All stored count rows of all runs with the declared result schema."""
    return _results(spark, tables)


def client_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Stored count rows without storage id, run id and write time."""
    return stored.hide_internal_columns(_results(spark, tables))


def hour_history(spark: SparkSession, tables: str, hour: int = DEFAULT_LOOKUP_HOUR) -> DataFrame:
    """Every stored row of one hour across runs."""
    return stored.filter_by_hour(_results(spark, tables), hour)


def newest_hour_row(spark: SparkSession, tables: str, hour: int = DEFAULT_LOOKUP_HOUR) -> DataFrame:
    """The newest stored count of one hour; invalid and absent hours raise different errors."""
    return stored.lookup_hour(_results(spark, tables), hour)


def newest_run(spark: SparkSession, tables: str) -> DataFrame:
    """The complete result of the newest stored run."""
    return stored.latest_run_results(_results(spark, tables))


def newest_count_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The newest stored count of every stored hour."""
    return stored.latest_count_per_hour(_results(spark, tables))


def compare_newest_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Per pickup hour, the newest stored run's count next to the run before it, and the change."""
    return stored.run_drift(_results(spark, tables))


def summarize_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored run: documents, hours, NULL hour, repeated hours and write window."""
    return stored.run_history_summary(_results(spark, tables))


def serve_all(spark: SparkSession, tables: str) -> DataFrame:
    """The all-results response: every stored row as a JSON document."""
    return serve.serve_all_results(_results(spark, tables))


def serve_hour(spark: SparkSession, tables: str, hour: int = DEFAULT_LOOKUP_HOUR) -> DataFrame:
    """The single-hour response: the newest stored count of an hour as a JSON document."""
    return serve.serve_hour_lookup(_results(spark, tables), hour)


# Logged lookups ---------------------------------------------------------------------


def validate_lookup_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Each logged lookup marked valid or not by the hour range 0 to 23."""
    return stored.mark_valid_hours(_lookups(spark, tables))


def answer_lookups(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct logged lookup answered against the current stored results."""
    return lookups.answer_logged_lookups(_lookups(spark, tables), _results(spark, tables))


def replay_lookups_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct logged lookup answered against the results stored at its request time."""
    return lookups.answer_lookups_as_of(_lookups(spark, tables), _results(spark, tables))


def report_service_days(spark: SparkSession, tables: str) -> DataFrame:
    """Runs, requests, failures and the age of answers, day by day."""
    return lookups.daily_service_report(_lookups(spark, tables), _results(spark, tables))


def stream_lookups(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the lookup log, append one answer per row to a table, and return that table."""
    work = fresh_dir(spark, "lookup-answers")
    folder, name_glob = stream_location(spark, table_path(tables, "hour_lookups"))
    query = start_lookup_answers(
        lookup_stream(spark, folder, name_glob),
        _results(spark, tables),
        f"{work}/answers",
        f"{work}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return spark.read.schema(
        "request_id BIGINT, hour INT, status STRING, trip_count BIGINT"
    ).parquet(f"{work}/answers")
