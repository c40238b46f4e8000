"""Checks of landing CSV files before and while counting.

Per-file reports come from one aggregation over the lines (map-side combined,
so a file holding a large share of all lines costs no more than others) and a
join with the landing listing, which also brings in files with no lines.
Per-line reports type each trip line with built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripclock.functions.cells import cell_at, cell_is_valid, split_cells
from tripclock.functions.timestamps import (
    flexible_timestamp,
    hour_of_day,
    new_york_hour,
    strict_timestamp,
)
from tripclock.plans.workspace import stored
from tripclock.schema import TRIP_SCHEMA
from tripclock.sources import landing
from tripclock.sources.landing import (
    count_trip_lines_by,
    file_headers,
    header_names_match,
    per_file_line_stats,
    pickup_cell,
    pickup_text,
    trip_lines,
)

EXPECTED_CELLS = len(TRIP_SCHEMA.fields)


def landing_trip_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Trip lines per listed file: ``file_path, trips`` (0 for files without trips)."""
    stats = per_file_line_stats(lines, {})
    return files.select("file_path").join(stats, "file_path", "left").select(
        "file_path", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")
    )


def file_trip_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file: ``file_path, trips, has_header`` (0 trips and no header for empty files)."""
    stats = per_file_line_stats(lines, {})
    return files.select("file_path").join(stats, "file_path", "left").select(
        "file_path",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.col("trips").isNotNull().alias("has_header"),
    )


def empty_landing_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Listed files with no trip line: ``file_path, has_header``.

    ``has_header`` is false for a zero-byte file or one with only blank lines.
    """
    return without_trips(file_trip_report(lines, files))


def without_trips(report: DataFrame) -> DataFrame:
    """The files of a :func:`file_trip_report` that hold no trip: ``file_path, has_header``."""
    return report.where(F.col("trips") == 0).select("file_path", "has_header")


def header_mismatches(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Listed files whose header does not name the 19 trip columns in order: ``file_path, header``."""
    headers = landing.listed_only(file_headers(lines), files)
    return headers.where(~header_names_match("header")).select("file_path", "header")


def validate_landing_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data-quality report per listed file, dropping nothing.

    ``trips``; ``missing_pickup``: trip lines whose second cell is absent or
    empty; ``bad_pickup``: other trip lines whose second cell is not a
    timestamp of the accepted form; ``wrong_cells``: trip lines with other than
    19 cells; ``header_ok``: the header names the columns in order.
    """
    cells = F.col("_cells")
    pickup = cell_at(cells, 1)
    missing = pickup.isNull() | (pickup == F.lit(""))
    stats = per_file_line_stats(
        lines.withColumn("_cells", split_cells("line")),
        {
            "missing_pickup": missing,
            "bad_pickup": ~missing & flexible_timestamp(pickup).isNull(),
            "wrong_cells": F.size(cells) != F.lit(EXPECTED_CELLS),
        },
    )
    headers = file_headers(lines).select("file_path", "header")
    joined = files.select("file_path").join(stats, "file_path", "left").join(headers, "file_path", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "file_path",
        F.coalesce("trips", zero).alias("trips"),
        F.coalesce("missing_pickup", zero).alias("missing_pickup"),
        F.coalesce("bad_pickup", zero).alias("bad_pickup"),
        F.coalesce("wrong_cells", zero).alias("wrong_cells"),
        header_names_match("header").alias("header_ok"),
    )


def malformed_trip_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Trip lines that permissive reading keeps although malformed.

    A line is malformed when it has other than 19 cells or a non-empty cell
    among the first 19 is not of its column's form. ``n_cells`` counts its
    cells; ``bad_columns`` names the failing columns in schema order.
    """
    cells = landing.with_cells(trip_lines(lines, files), ["file_path", "line_no"], count_cells=True)
    # Passing cells become "" and are removed with array_remove, which keeps the
    # expression inside generated code (a lambda filter would be interpreted).
    failing = F.array(
        *[
            F.when(cell_is_valid(F.col(f"{landing.CELL_PREFIX}{i}"), f.dataType, F.col(landing.FORMS_KNOWN)), F.lit(""))
            .otherwise(F.lit(f.name))
            for i, f in enumerate(TRIP_SCHEMA.fields)
        ]
    )
    checked = cells.select("file_path", "line_no", "n_cells", F.array_remove(failing, "").alias("bad_columns"))
    malformed = (F.col("n_cells") != F.lit(EXPECTED_CELLS)) | (F.size("bad_columns") > 0)
    # Malformed lines are emitted by a generator of zero or one rows rather than
    # kept by a filter: the optimizer would push a filter below the projections
    # and re-evaluate every cell check inside it, without sharing subexpressions.
    report = F.struct("file_path", "line_no", "n_cells", "bad_columns")
    return checked.select(F.inline(F.when(malformed, F.array(report)).otherwise(F.array())))


def parsed_pickup_times(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each trip line's pickup text and its parse by ``yyyy-MM-dd HH:mm:ss``.

    ``pickup_text`` is the second cell as written (NULL when missing or empty);
    ``pickup_ts`` is NULL unless the text has exactly that form and is a valid time.
    """
    text = pickup_text()
    text = F.when(text != F.lit(""), text)
    return trip_lines(lines, files).select(
        "file_path",
        "line_no",
        text.alias("pickup_text"),
        strict_timestamp(text).alias("pickup_ts"),
    )


def quarantine_outcome(trips: DataFrame) -> DataFrame:
    """Type trip lines and tag each ``clean`` or ``quarantine``, with the quarantine reason.

    A line is usable when its second cell is a timestamp of the accepted form;
    otherwise the reason is ``missing`` (cell absent or empty) or ``invalid``.
    Returns ``file_path, line_no, line, reason, outcome`` and the typed trip columns.
    """
    cells = landing.with_cells(trips, ["file_path", "line_no", "line"])
    typed = cells.select("file_path", "line_no", "line", f"{landing.CELL_PREFIX}1", *landing.typed_trip_columns())
    pickup = F.col(f"{landing.CELL_PREFIX}1")
    reason = (
        F.when(pickup.isNull() | (pickup == F.lit("")), F.lit("missing"))
        .when(F.col("tpep_pickup_datetime").isNull(), F.lit("invalid"))
    )
    tagged = typed.withColumn("reason", reason).drop(f"{landing.CELL_PREFIX}1")
    return tagged.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def hourly_counts_from_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Trips per pickup hour over landing lines, pickup cells of the accepted form."""
    hour = hour_of_day(flexible_timestamp(pickup_cell()))
    return count_trip_lines_by(lines, files, hour, "pickup_hour")


def pattern_hourly_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Trips per pickup hour with pickups that read exactly ``yyyy-MM-dd HH:mm:ss``; others are NULL."""
    return count_trip_lines_by(lines, files, hour_of_day(strict_timestamp(pickup_cell())), "pickup_hour")


def zoned_hourly_counts(lines: DataFrame, files: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Trips per pickup hour with pickups read as instants and hours taken in ``zone``.

    A stated offset is honoured; text without one is ``zone`` local time.
    """
    hour = new_york_hour(pickup_cell(), zone)
    return count_trip_lines_by(lines, files, hour, "pickup_hour")


def checked_hourly_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Trips per pickup hour over files whose header names the columns in order only."""
    hour = hour_of_day(flexible_timestamp(pickup_cell()))
    return count_trip_lines_by(lines, files, hour, "pickup_hour", accept=header_names_match("header"))


def redelivered_landing_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landing files that re-deliver the trips of an earlier-arrived file: ``file_path,
    original_path, trips``.

    A file is a re-delivery when its trip lines, as a multiset, equal those of
    the earliest-arrived file (then least path) with the same content; a run
    over the folder counts those trips twice. Files without trips are left out.

    Each file gets a fingerprint (trip count and two independent hash sums) from
    one map-side-combined aggregation over its lines, the header's share taken
    out. The files that share a fingerprint are stored as candidates, then compared line
    by line with their group's earliest file; no other file's lines are shuffled.
    """
    modulus = F.lit(2147483647)
    non_blank = lines.where(~landing.is_blank("line")).select(
        "file_path",
        "line_no",
        "line",
        F.pmod(F.xxhash64("line"), modulus).alias("_line_h1"),
        F.pmod(F.hash("line"), modulus).alias("_line_h2"),
    )
    # One aggregation over all non-blank lines; the header (first such line) is
    # then taken out of the count and of both hash sums.
    per_file = non_blank.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("line_no").alias("header_no"),
        F.sum(F.col("_line_h1").cast("decimal(28,0)")).alias("_sum_h1"),
        F.sum(F.col("_line_h2").cast("decimal(28,0)")).alias("_sum_h2"),
        F.min_by("_line_h1", "line_no").alias("_head_h1"),
        F.min_by("_line_h2", "line_no").alias("_head_h2"),
    )
    fingerprints = (
        landing.listed_only(per_file, files)
        .select(
            "file_path",
            "header_no",
            (F.col("_lines") - 1).alias("trips"),
            (F.col("_sum_h1") - F.col("_head_h1")).alias("_h1"),
            (F.col("_sum_h2") - F.col("_head_h2")).alias("_h2"),
        )
        .where(F.col("trips") > 0)
        .join(files.select("file_path", "arrived_at"), "file_path")
    )
    same_content = Window.partitionBy("trips", "_h1", "_h2")
    candidates = (
        fingerprints.withColumn("_files", F.count(F.lit(1)).over(same_content))
        .where(F.col("_files") > 1)
        .withColumn(
            "original_path",
            F.first("file_path").over(same_content.orderBy("arrived_at", "file_path")),
        )
        .select("file_path", "original_path", "trips", "header_no")
    )
    candidates = stored(candidates, "possible-redeliveries")
    candidate_lines = (
        non_blank.select("file_path", "line_no", "line")
        .join(
            candidates.select("file_path", "original_path", "header_no"),
            "file_path",
        )
        .where(F.col("line_no") > F.col("header_no"))
    )
    counts = candidate_lines.groupBy("file_path", "original_path", "line").agg(F.count(F.lit(1)).alias("_n"))
    originals = counts.where(F.col("file_path") == F.col("original_path")).select(
        "original_path", "line", F.col("_n").alias("_original_n")
    )
    differing = (
        counts.where(F.col("file_path") != F.col("original_path"))
        .join(originals, ["original_path", "line"], "left")
        .where(F.col("_original_n").isNull() | (F.col("_original_n") != F.col("_n")))
        .select("file_path")
        .distinct()
    )
    return (
        candidates.where(F.col("file_path") != F.col("original_path"))
        .join(differing, "file_path", "left_anti")
        .select("file_path", "original_path", F.col("trips").cast("bigint").alias("trips"))
    )


def skipped_landing_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landing files that a validated run leaves out: ``file_path, reason``.

    Reasons are ``no_header``, ``wrong_header`` and, among the other files, ``redelivered``.
    """
    headed = files.join(landing.file_headers(lines), "file_path", "left")
    correct = landing.header_names_match("header")
    reason = F.when(F.col("header").isNull(), "no_header").otherwise("wrong_header")
    rejected = headed.where(~correct).select("file_path", reason.alias("reason"))
    accepted = headed.where(correct).select(*files.columns)
    redelivered = redelivered_landing_files(lines, accepted)
    return rejected.unionByName(redelivered.select("file_path", F.lit("redelivered").alias("reason")))


def hourly_counts_without_redeliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Trips per pickup hour over the landing files, each re-delivered file left out.

    The count a run gives when it skips files that repeat an earlier-arrived
    file's trips; the files kept are the listing minus the re-deliveries (an
    anti join of two per-file tables), and counting is the usual one scan.
    """
    redelivered = redelivered_landing_files(lines, files).select("file_path")
    return hourly_counts_from_lines(lines, files.join(redelivered, "file_path", "left_anti"))


def late_landing_files(lines: DataFrame, files: DataFrame, min_lag_hours: int = 24) -> DataFrame:
    """Landing files that arrive at least ``min_lag_hours`` whole hours after their newest pickup.

    Returns ``file_path, arrived_at, newest_pickup, lag_hours``; files without a
    usable pickup are left out. A streaming refresh adds such a file's trips to
    hours whose counts had long looked complete.
    """
    newest = trip_lines(lines, files).groupBy("file_path").agg(
        F.max(flexible_timestamp(pickup_cell())).alias("newest_pickup")
    )
    lag = F.timestamp_diff("HOUR", F.col("newest_pickup"), F.col("arrived_at"))
    return (
        newest.where(F.col("newest_pickup").isNotNull())
        .join(files.select("file_path", "arrived_at"), "file_path")
        .select("file_path", "arrived_at", "newest_pickup", lag.alias("lag_hours"))
        .where(F.col("lag_hours") >= F.lit(min_lag_hours))
    )


def quarantine_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing file and quarantine reason, the trip lines set aside: ``file_path, reason, lines``.

    Reasons are those of :func:`quarantine_outcome` (``missing``, ``invalid``);
    only non-zero counts appear. One aggregation over the lines, the header's
    share subtracted, so nothing is joined or shuffled as lines.
    """
    pickup = cell_at(split_cells("line"), 1)
    missing = pickup.isNull() | (pickup == F.lit(""))
    stats = per_file_line_stats(
        lines, {"missing": missing, "invalid": ~missing & flexible_timestamp(pickup).isNull()}
    )
    listed = landing.listed_only(stats, files)
    return (
        listed.unpivot("file_path", ["missing", "invalid"], "reason", "lines")
        .where(F.col("lines") > 0)
        .select("file_path", "reason", F.col("lines").cast("bigint").alias("lines"))
    )


# Test SQL (DuckDB) pieces shared by the landing checks.
_PICKUP_CELL_SQL = """regexp_replace(cells[2], '^"(.*)"$', '\\1')"""
_FLEXIBLE_FORM_SQL = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?'"
_FLEXIBLE_PICKUP_SQL = (
    f"CASE WHEN regexp_full_match({_PICKUP_CELL_SQL}, {_FLEXIBLE_FORM_SQL}) "
    f"THEN TRY_CAST({_PICKUP_CELL_SQL} AS TIMESTAMP) END"
)
_HEADER_OK_SQL = (
    "coalesce(list_transform(string_split(regexp_replace(header, '^\ufeff', ''), ','), "
    r"lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) = ["
    + ", ".join(f"'{c.lower()}'" for c in TRIP_SCHEMA.fieldNames())
    + "], false)"
)

# Test SQL of the malformed trip lines.
CSV_PERMISSIVE_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + ", checked AS (SELECT file_path, line_no, CAST(len(cells) AS INTEGER) AS n_cells, list_filter(["
    + ", ".join(
        f"CASE WHEN NULLIF(regexp_replace(cells[{i + 1}], '^\"(.*)\"$', '\\1'), '') IS NOT NULL "
        f"AND ({landing._typed_cell_sql(i + 1, kind)}) IS NULL THEN '{name}' END"
        for i, (name, kind) in enumerate(
            (f.name, f.dataType.simpleString().replace("timestamp_ntz", "timestamp"))
            for f in TRIP_SCHEMA.fields
        )
    )
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM trip_lines)"
    + " SELECT * FROM checked WHERE n_cells <> 19 OR len(bad_columns) > 0"
)

# Test SQL of the landing files whose header names the columns wrongly.
HEADER_NAME_CHECK_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + f"SELECT file_path, header FROM headers WHERE NOT {_HEADER_OK_SQL}"
)

# Test SQL of the trip lines per landing file.
LANDING_TRIP_COUNTS_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + "SELECT f.file_path, count(t.line_no) AS trips FROM landing_files f "
    "LEFT JOIN trip_lines t ON f.file_path = t.file_path GROUP BY f.file_path"
)

# Test SQL of the landing files without trips.
REQUIRE_ROWS_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + "SELECT f.file_path, h.header IS NOT NULL AS has_header FROM landing_files f "
    "LEFT JOIN headers h ON f.file_path = h.file_path "
    "WHERE f.file_path NOT IN (SELECT file_path FROM trip_lines)"
)

# Test SQL of each trip line's pickup text parsed by yyyy-MM-dd HH:mm:ss.
PARSE_TIMESTAMP_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + "SELECT file_path, line_no, NULLIF(cells[2], '') AS pickup_text, "
    r"CASE WHEN regexp_full_match(cells[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(cells[2] AS TIMESTAMP) END AS pickup_ts FROM trip_lines"
)

# Test SQL of the per-file quality report.
VALIDATE_LANDING_FILES_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + ", per_file AS (SELECT file_path, count(*) AS trips, "
    f"count(*) FILTER (WHERE NULLIF({_PICKUP_CELL_SQL}, '') IS NULL) AS missing_pickup, "
    f"count(*) FILTER (WHERE NULLIF({_PICKUP_CELL_SQL}, '') IS NOT NULL AND ({_FLEXIBLE_PICKUP_SQL}) IS NULL) AS bad_pickup, "
    "count(*) FILTER (WHERE len(cells) <> 19) AS wrong_cells FROM trip_lines GROUP BY file_path) "
    "SELECT f.file_path, coalesce(p.trips, 0) AS trips, coalesce(p.missing_pickup, 0) AS missing_pickup, "
    "coalesce(p.bad_pickup, 0) AS bad_pickup, coalesce(p.wrong_cells, 0) AS wrong_cells, "
    f"{_HEADER_OK_SQL} AS header_ok "
    "FROM landing_files f LEFT JOIN per_file p ON f.file_path = p.file_path "
    "LEFT JOIN headers h ON f.file_path = h.file_path"
)

# Test SQL of the quarantined trip lines.
QUARANTINE_BAD_LINES_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + f"SELECT file_path, line_no, line, CASE WHEN NULLIF({_PICKUP_CELL_SQL}, '') IS NULL "
    "THEN 'missing' ELSE 'invalid' END AS reason FROM trip_lines "
    f"WHERE ({_FLEXIBLE_PICKUP_SQL}) IS NULL"
)

# Test SQL of the trips per pickup hour over the landing lines.
LANDING_HOURLY_COUNTS_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + f"SELECT CAST(hour({_FLEXIBLE_PICKUP_SQL}) AS INTEGER) AS pickup_hour, count(*) AS trip_count "
    "FROM trip_lines GROUP BY 1"
)

# Test SQL of the trips per pickup hour over files with a correct header.
CHECKED_HOURLY_COUNTS_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + f"SELECT CAST(hour({_FLEXIBLE_PICKUP_SQL}) AS INTEGER) AS pickup_hour, count(*) AS trip_count "
    f"FROM trip_lines t JOIN headers h ON t.file_path = h.file_path WHERE {_HEADER_OK_SQL} GROUP BY 1"
)

# Test SQL of the trips per pickup hour parsed strictly by yyyy-MM-dd HH:mm:ss.
PATTERN_HOURLY_COUNTS_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + "SELECT CAST(hour(CASE WHEN regexp_full_match(cells[2], "
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(cells[2] AS TIMESTAMP) END) AS INTEGER) AS pickup_hour, count(*) AS trip_count "
    "FROM trip_lines GROUP BY 1"
)

# Test SQL of the trips per New York pickup hour, stated offsets honoured.
ZONED_HOURLY_COUNTS_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + r""", instants AS (
  SELECT regexp_extract(c, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) AS local_text,
         regexp_extract(c, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) AS offset_text
  FROM (SELECT regexp_replace(cells[2], '^"(.*)"$', '\1') AS c FROM trip_lines)),
utc AS (
  SELECT CASE WHEN offset_text = '' THEN timezone('America/New_York', TRY_CAST(NULLIF(local_text, '') AS TIMESTAMP))
              WHEN offset_text = 'Z' THEN timezone('UTC', TRY_CAST(local_text AS TIMESTAMP))
              ELSE timezone('UTC', TRY_CAST(local_text AS TIMESTAMP)
                   - (CASE WHEN offset_text[1] = '-' THEN -1 ELSE 1 END)
                     * (CAST(offset_text[2:3] AS INTEGER) * INTERVAL 1 HOUR + CAST(offset_text[5:6] AS INTEGER) * INTERVAL 1 MINUTE))
         END AS instant
  FROM instants)
SELECT CAST(hour(timezone('America/New_York', instant)) AS INTEGER) AS pickup_hour, count(*) AS trip_count
FROM utc GROUP BY 1"""
)

# Test SQL of the re-delivered landing files.
REDELIVERED_LANDING_FILES_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + """, content AS (SELECT file_path, list(line ORDER BY line) AS lines FROM trip_lines GROUP BY 1),
ranked AS (
  SELECT c.file_path, CAST(len(c.lines) AS BIGINT) AS trips,
         first_value(c.file_path) OVER (PARTITION BY c.lines ORDER BY f.arrived_at, c.file_path) AS original_path
  FROM content c JOIN landing_files f ON c.file_path = f.file_path)
SELECT file_path, original_path, trips FROM ranked WHERE file_path <> original_path"""
)

# Test SQL of the trips per pickup hour with re-delivered files left out.
HOURLY_COUNTS_WITHOUT_REDELIVERIES_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + """, content AS (SELECT file_path, list(line ORDER BY line) AS lines FROM trip_lines GROUP BY 1),
ranked AS (
  SELECT c.file_path,
         first_value(c.file_path) OVER (PARTITION BY c.lines ORDER BY f.arrived_at, c.file_path) AS original_path
  FROM content c JOIN landing_files f ON c.file_path = f.file_path)
"""
    + f"SELECT CAST(hour({_FLEXIBLE_PICKUP_SQL}) AS INTEGER) AS pickup_hour, count(*) AS trip_count "
    "FROM trip_lines WHERE file_path NOT IN (SELECT file_path FROM ranked WHERE file_path <> original_path) "
    "GROUP BY 1"
)

# Test SQL of the trips per pickup hour over correct files, each delivered once, and usable trips.
VALIDATED_HOURLY_COUNTS_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + f""", content AS (
  SELECT file_path, list(line ORDER BY line) AS lines FROM trip_lines
  WHERE file_path IN (SELECT file_path FROM headers WHERE {_HEADER_OK_SQL}) GROUP BY 1),
ranked AS (
  SELECT c.file_path, row_number() OVER (PARTITION BY c.lines ORDER BY f.arrived_at, c.file_path) AS delivery
  FROM content c JOIN landing_files f ON c.file_path = f.file_path)
SELECT CAST(hour({_FLEXIBLE_PICKUP_SQL}) AS INTEGER) AS pickup_hour, count(*) AS trip_count
FROM trip_lines
WHERE file_path IN (SELECT file_path FROM ranked WHERE delivery = 1) AND ({_FLEXIBLE_PICKUP_SQL}) IS NOT NULL
GROUP BY 1"""
)

# Test SQL of the landing files that arrive a day or more after their newest pickup.
LATE_LANDING_FILES_SQL = (
    landing.LANDING_TRIP_LINES_SQL
    + f""", newest AS (SELECT file_path, max({_FLEXIBLE_PICKUP_SQL}) AS newest_pickup FROM trip_lines GROUP BY 1)
SELECT file_path, arrived_at, newest_pickup, lag_hours FROM (
  SELECT n.file_path, f.arrived_at, n.newest_pickup,
         CAST(trunc((epoch_us(f.arrived_at) - epoch_us(n.newest_pickup)) / 3600000000) AS BIGINT) AS lag_hours
  FROM newest n JOIN landing_files f ON n.file_path = f.file_path
  WHERE n.newest_pickup IS NOT NULL)
WHERE lag_hours >= 24"""
)

# Test SQL of the quarantined trip lines per file and reason.
QUARANTINE_SUMMARY_SQL = (
    "SELECT file_path, reason, count(*) AS lines FROM ("
    + QUARANTINE_BAD_LINES_SQL
    + ") GROUP BY file_path, reason"
)
