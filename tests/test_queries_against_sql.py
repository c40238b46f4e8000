"""Every job over a table folder against its test SQL in DuckDB."""

import pytest

from tests.support import assert_same_rows, tables_dir
from tripclock.operators import crowds, demand, fleet, hourly, landing_checks, lookups, resent_trips, stored, trips
from tripclock.plans import analyses, jobs, sample, upkeep, withdrawals
from tripclock.sources import landing
from tripclock.sources.results import read_results
from tripclock.sources.tables import table_path
from tripclock.streaming.lookups import STREAM_LOOKUP_ANSWERS_SQL

def history_worth_keeping(spark, tables):
    return stored.worth_keeping(read_results(spark, table_path(tables, "result_docs")))


CASES = [
    (jobs.parse_landing_csv, landing.CSV_SCAN_SQL),
    (jobs.list_malformed_lines, landing_checks.CSV_PERMISSIVE_SQL),
    (jobs.list_header_mismatches, landing_checks.HEADER_NAME_CHECK_SQL),
    (jobs.list_empty_landing_files, landing_checks.REQUIRE_ROWS_SQL),
    (jobs.count_landing_trips, landing_checks.LANDING_TRIP_COUNTS_SQL),
    (jobs.list_redelivered_files, landing_checks.REDELIVERED_LANDING_FILES_SQL),
    (jobs.trips_per_hour_without_redeliveries, landing_checks.HOURLY_COUNTS_WITHOUT_REDELIVERIES_SQL),
    (jobs.list_late_files, landing_checks.LATE_LANDING_FILES_SQL),
    (jobs.cut_head_sample, sample.HEAD_SAMPLE_SQL),
    (jobs.parse_pickup_times, landing_checks.PARSE_TIMESTAMP_SQL),
    (jobs.validate_landing, landing_checks.VALIDATE_LANDING_FILES_SQL),
    (jobs.quarantine_landing_lines, landing_checks.QUARANTINE_BAD_LINES_SQL),
    (jobs.summarize_quarantine, landing_checks.QUARANTINE_SUMMARY_SQL),
    (jobs.zoned_trip_counts, landing_checks.ZONED_HOURLY_COUNTS_SQL),
    (jobs.pattern_trip_counts, landing_checks.PATTERN_HOURLY_COUNTS_SQL),
    (jobs.sample_trip_counts, sample.SMALL_SAMPLE_COUNTS_SQL),
    (jobs.checked_trip_counts, landing_checks.CHECKED_HOURLY_COUNTS_SQL),
    (jobs.store_documents, landing_checks.LANDING_HOURLY_COUNTS_SQL),
    (jobs.trips_per_hour, hourly.HOURLY_COUNTS_SQL),
    (jobs.trips_with_hour, hourly.WITH_PICKUP_HOUR_SQL),
    (jobs.pickup_hours, jobs.PICKUP_HOURS_SQL),
    (jobs.count_trips, hourly.ROW_COUNT_SQL),
    (jobs.trips_per_hour_with_input_rows, hourly.HOURLY_WITH_INPUT_ROWS_SQL),
    (jobs.missing_values, jobs.MISSING_VALUES_SQL),
    (jobs.csv_roundtrip, "SELECT * FROM taxi_trips"),
    (jobs.hourly_documents, jobs.HOURLY_DOCUMENTS_SQL),
    (jobs.append_twice, jobs.APPEND_TWICE_SQL),
    (jobs.overwrite_twice, hourly.HOURLY_COUNTS_SQL),
    (jobs.stream_typed_trip_counts, hourly.HOURLY_COUNTS_SQL),
    (jobs.scan_results, "SELECT * FROM result_docs"),
    (jobs.client_rows, stored.HIDE_INTERNAL_COLUMNS_SQL),
    (jobs.hour_history, stored.FILTER_BY_HOUR_SQL),
    (jobs.newest_hour_row, stored.LOOKUP_HOUR_SQL),
    (jobs.newest_run, stored.LATEST_RUN_RESULTS_SQL),
    (jobs.newest_count_per_hour, stored.LATEST_COUNT_PER_HOUR_SQL),
    (jobs.summarize_runs, stored.RUN_HISTORY_SUMMARY_SQL),
    (jobs.compare_newest_runs, stored.RUN_DRIFT_SQL),
    (jobs.serve_all, stored.SERVE_ALL_RESULTS_SQL),
    (jobs.serve_hour, stored.SERVE_HOUR_LOOKUP_SQL),
    (jobs.validate_lookup_hours, jobs.VALID_LOOKUP_HOURS_SQL),
    (jobs.answer_lookups, lookups.ANSWER_LOGGED_LOOKUPS_SQL),
    (jobs.replay_lookups_as_of, lookups.ANSWER_LOOKUPS_AS_OF_SQL),
    (jobs.stream_lookups, STREAM_LOOKUP_ANSWERS_SQL),
    (upkeep.validated_trip_counts, landing_checks.VALIDATED_HOURLY_COUNTS_SQL),
    (history_worth_keeping, stored.WORTH_KEEPING_SQL),
    (upkeep.trip_table, upkeep.TRIP_TABLE_SQL),
    (upkeep.cleaned_trips, trips.DISTINCT_TRIPS_SQL),
    (jobs.report_service_days, lookups.DAILY_SERVICE_REPORT_SQL),
    (jobs.state_vendor_days, trips.VENDOR_STATEMENT_SQL),
    (analyses.unusual_vendor_periods, demand.UNUSUAL_PERIODS_SQL),
    (analyses.taxis_under_way, fleet.TRIPS_ON_THE_ROAD_SQL),
    (analyses.travel_times, fleet.AREA_TRAVEL_TIMES_SQL),
    (analyses.trips_sent_again, resent_trips.NEAR_COPY_TRIPS_SQL),
    (analyses.published_flows, crowds.PRIVATE_FLOWS_SQL),
    (analyses.counts_after_withdrawal, withdrawals.COUNTS_AFTER_WITHDRAWAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_test_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


SESSION_SENSITIVE = [
    (jobs.parse_landing_csv, landing.CSV_SCAN_SQL),
    (jobs.zoned_trip_counts, landing_checks.ZONED_HOURLY_COUNTS_SQL),
    (jobs.trips_per_hour, hourly.HOURLY_COUNTS_SQL),
    (jobs.replay_lookups_as_of, lookups.ANSWER_LOOKUPS_AS_OF_SQL),
    (analyses.unusual_vendor_periods, demand.UNUSUAL_PERIODS_SQL),
    (analyses.taxis_under_way, fleet.TRIPS_ON_THE_ROAD_SQL),
]


@pytest.mark.parametrize("job,sql", SESSION_SENSITIVE, ids=[job.__name__ for job, _ in SESSION_SENSITIVE])
def test_results_do_not_depend_on_session_zone_or_ansi_mode(spark, job, sql):
    folder = tables_dir("sf0.01")
    saved = {key: spark.conf.get(key) for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(job(spark, folder), sql, folder)
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
