"""Landing CSV files, as a folder of files or as a table of their text lines.

A landing file is its lines in ``line_no`` order. Lines that are empty or only
white space are skipped, the first remaining line is the header, and every later
line is one trip, repeated and malformed lines included.

Two readers are offered:

* :func:`read_landing_csv` reads a folder of CSV files with Spark's CSV source,
  a header and the fixed schema (never inferred), in ``PERMISSIVE`` mode;
* the line-table functions work on ``(file_path, line_no, line)`` rows, keep the
  position of every trip line, and type cells exactly by their written form.

Scale notes: a single file may hold a large share of all lines, so nothing here
partitions the lines by file. Per-file facts (the header line, trip counts) come
from aggregations of numbers whose map-side combine emits one row per file per
task. Only lines up to the last header's position can be headers: those few are
joined with the per-file positions, and every later line passes straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from tripclock.functions.cells import cell_at, line_form, split_cells, typed_cell
from tripclock.plans.workspace import stored
from tripclock.schema import TRIP_COLUMNS, TRIP_SCHEMA

BLANK_LINE = r"^\s*$"
BYTE_ORDER_MARK = "\ufeff"


#: Spark's CSV source takes each file's header off and gives every later line whole: neither the separator nor the
#: quote can occur in a line, so carriage returns, control characters and any number of cells leave it as it is.
LINE_OPTIONS = {
    "header": True, "enforceSchema": True, "mode": "PERMISSIVE",
    "lineSep": "\n", "sep": "\n", "quote": "\n", "escape": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_landing_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType = TRIP_SCHEMA,
    timestamp_pattern: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Read landing CSV files with a header and the fixed schema, keeping malformed rows.

    Cells bind by position; header names are not checked. A malformed cell is
    NULL, a short row is padded with NULLs and extra cells are dropped. With
    ``timestamp_pattern`` the timestamp cells must match that pattern exactly.
    Lines are typed as those of a line table are, but one made of control characters
    only counts as blank.
    """
    reader = spark.read.schema("line string").options(**LINE_OPTIONS).option("recursiveFileLookup", recursive)
    return typed_lines(reader.csv(path), schema, timestamp_pattern)


def typed_lines(
    lines: DataFrame, schema: StructType = TRIP_SCHEMA, timestamp_pattern: str | None = None
) -> DataFrame:
    """The trip lines in column ``line`` typed by the fixed schema; unread columns cost nothing."""

    def typed(cell: Column, data_type: DataType) -> Column:
        if timestamp_pattern is None or not isinstance(data_type, (TimestampNTZType, TimestampType)):
            return typed_cell(cell, data_type)
        options = {"timestampFormat": timestamp_pattern, "timestampNTZFormat": timestamp_pattern}
        return F.from_csv(cell, f"t {data_type.simpleString()}", options)["t"]

    split = lines.select(split_cells("line").alias("_cells"))
    cells = split.select(*[cell_at(F.col("_cells"), i).alias(f.name) for i, f in enumerate(schema.fields)])
    return cells.select(*[typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def write_landing_files(trips: DataFrame, path: str) -> None:
    """Add trip lines to a landing folder as CSV files that each start with the header.

    Spark writes one file per partition, so a large file of origin becomes several.
    """
    # One text column named like the whole header.
    trips.select(F.col("line").alias(",".join(TRIP_COLUMNS))).write.mode("append").options(**LINE_OPTIONS).csv(path)


def is_blank(line: Column | str = "line") -> Column:
    """True for a line that is empty or only white space."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(BLANK_LINE)


def header_names_match(header: Column | str = "header") -> Column:
    """True when a header names the 19 trip columns in order, case and padding ignored.

    A leading byte-order mark is removed first; a NULL header is false.
    """
    header = F.col(header) if isinstance(header, str) else header
    unmarked = F.regexp_replace(header, "^" + BYTE_ORDER_MARK, "")
    names = F.transform(
        F.split(unmarked, ",", -1), lambda n: F.lower(F.regexp_replace(n, r"^\s+|\s+$", ""))
    )
    expected = F.array(*[F.lit(c.lower()) for c in TRIP_COLUMNS])
    return F.coalesce(names == expected, F.lit(False))


def header_positions(lines: DataFrame) -> DataFrame:
    """One row per file with a header: ``file_path, header_no``, its first line that is not blank, and ``end_no``, its last.

    The lines are read at once and the rows stored, so what is derived from them does not read the lines again.
    """
    filled = lines.where(~is_blank("line")).groupBy("file_path")
    return stored(filled.agg(F.min("line_no").alias("header_no"), F.max("line_no").alias("end_no")), "header-positions")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header: ``file_path, header_no, header``, stored like :func:`header_positions`.

    The texts are fetched from the lines up to the last header position only.
    """
    positions = header_positions(lines)
    early = lines.where(F.col("line_no") <= F.lit(positions.agg(F.max("header_no")).first()[0]))
    headers = (
        early.select("file_path", F.col("line_no").alias("header_no"), "line")
        .where(~is_blank("line"))
        .join(positions.drop("end_no"), ["file_path", "header_no"])
        .groupBy("file_path", "header_no")
        .agg(F.min("line").alias("header"))
    )
    return stored(headers, "headers")


def listed_only(per_file: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the rows of an aggregated per-file table whose file is listed.

    An inner join on the listing's unique paths, applied after aggregation: a
    semi join would be pushed below the aggregate onto the raw lines, which
    shuffles every line whenever the listing is too large to broadcast.
    """
    return per_file.join(files.select("file_path"), "file_path")


def trip_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every trip line of the listed files: ``file_path, line_no, line``.

    Blank lines and each file's header line are left out; repeated and malformed lines
    stay. Lines after the last header position of all files are trips and are never
    shuffled; only the lines up to it are compared with their own file's header position.
    Files that are not listed are left out: all their lines count as such early ones.
    """
    filled = lines.where(~is_blank("line")).select("file_path", "line_no", "line")
    positions = header_positions(lines)
    known = positions.join(files.select("file_path", F.lit(True).alias("listed")), "file_path", "left")
    last = known.agg(F.max(F.when(F.col("listed"), F.col("header_no")).otherwise(F.col("end_no"))))
    last = F.lit(last.first()[0])
    early = (
        filled.where(F.col("line_no") <= last)
        .join(listed_only(positions.drop("end_no"), files), "file_path")
        .where(F.col("line_no") > F.col("header_no"))
        .select("file_path", "line_no", "line")
    )
    return filled.where(F.col("line_no") > last).unionByName(early)


CELL_PREFIX = "_cell"
FORMS_KNOWN = "_forms_known"


def with_cells(
    trips: DataFrame, keep: list[str], schema: StructType = TRIP_SCHEMA, count_cells: bool = False
) -> DataFrame:
    """Project ``keep``, a forms flag, one unquoted cell column per schema field and,
    with ``count_cells``, ``n_cells``.

    The line is split once and each cell is unquoted once, in projections of
    their own: a cell is then read by several checks without being recomputed,
    even inside conditional expressions where common-subexpression elimination
    does not reach. Only requested columns are passed on, which lets Spark
    generate each projection as its own small method.
    """
    form = line_form([f.dataType for f in schema.fields])
    split = trips.select(
        *keep, split_cells("line").alias("_cells"), F.col("line").rlike(form).alias(FORMS_KNOWN)
    )
    counted = [F.size("_cells").cast("int").alias("n_cells")] if count_cells else []
    return split.select(
        *keep,
        FORMS_KNOWN,
        *counted,
        *[cell_at(F.col("_cells"), i).alias(f"{CELL_PREFIX}{i}") for i in range(len(schema.fields))],
    )


def typed_trip_columns(schema: StructType = TRIP_SCHEMA) -> list[Column]:
    """The trip columns typed by the fixed schema from the cell columns of :func:`with_cells`.

    Lines whose every cell already has its form (one regular expression over
    the line, true for almost all lines) skip the per-cell form checks.
    """
    return [
        typed_cell(F.col(f"{CELL_PREFIX}{i}"), field.dataType, F.col(FORMS_KNOWN)).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]


def parse_trip_lines(trips: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Type trip lines into ``file_path, line_no`` plus the trip columns of ``schema``."""
    cells = with_cells(trips, ["file_path", "line_no"], schema)
    return cells.select("file_path", "line_no", *typed_trip_columns(schema))


def pickup_text(line: Column | str = "line") -> Column:
    """The second cell of a line as written, or NULL when absent."""
    return F.get(split_cells(line), 1)


def pickup_cell(line: Column | str = "line") -> Column:
    """The second cell of a line with surrounding quotes removed, or NULL when absent."""
    return cell_at(split_cells(line), 1)


def trip_lines_per_file(
    lines: DataFrame, files: DataFrame, key: Column, key_name: str, accept: Column | None = None
) -> DataFrame:
    """Count each file's trip lines per value of ``key`` (a per-line expression), NULL a group.

    The lines are scanned once and never shuffled or joined as lines: counts
    are taken per ``(file_path, key)`` with map-side combine, and each file's
    header line is subtracted from the group it fell into. ``accept``, a per-file
    condition on the ``header`` column, keeps only the files it holds for. Returns
    ``file_path``, the key and ``trip_count``, which is never zero.
    """
    per_file_key = (
        lines.where(~is_blank("line"))
        .select("file_path", "line_no", key.alias(key_name))
        .groupBy("file_path", key_name)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("line_no").alias("first_no"),
        )
    )
    per_file_key = listed_only(per_file_key, files)
    if accept is not None:
        per_file_key = listed_only(per_file_key, file_headers(lines).where(accept))
    per_file = Window.partitionBy("file_path")
    is_header = F.col("first_no") == F.min("first_no").over(per_file)
    counts = per_file_key.select("file_path", key_name, (F.col("n") - is_header.cast("int")).alias("trip_count"))
    return counts.where(F.col("trip_count") > 0)


def count_trip_lines_by(
    lines: DataFrame, files: DataFrame, key: Column, key_name: str, accept: Column | None = None
) -> DataFrame:
    """Count the trip lines of all files per value of ``key``, as :func:`trip_lines_per_file` does per file."""
    per_file = trip_lines_per_file(lines, files, key, key_name, accept)
    return per_file.groupBy(key_name).agg(F.sum("trip_count").cast("bigint").alias("trip_count"))


def per_file_line_stats(lines: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Per file: trip lines and, for each flag, the trip lines it holds for.

    One aggregation over the non-blank lines; the header line's own flag values
    are subtracted, so the counts cover trip lines only. Files with no
    non-blank line have no row.
    """
    non_blank = lines.where(~is_blank("line")).select(
        "file_path", "line_no", *[c.cast("int").alias(n) for n, c in flags.items()]
    )
    aggs = [F.count(F.lit(1)).alias("_lines")]
    for name in flags:
        aggs.append(F.sum(name).alias(f"_all_{name}"))
        aggs.append(F.min_by(name, "line_no").alias(f"_head_{name}"))
    stats = non_blank.groupBy("file_path").agg(*aggs)
    out = [F.col("file_path"), (F.col("_lines") - 1).cast("bigint").alias("trips")]
    for name in flags:
        out.append((F.col(f"_all_{name}") - F.col(f"_head_{name}")).cast("bigint").alias(name))
    return stats.select(*out)


def _typed_cell_sql(position: int, kind: str) -> str:
    cell = f"""regexp_replace(cells[{position}], '^"(.*)"$', '\\1')"""
    form = {
        "int": r"[+-]?[0-9]+",
        "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
        "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?",
    }.get(kind)
    if form is None:
        return f"NULLIF({cell}, '')"
    sql_type = {"int": "INTEGER", "double": "DOUBLE", "timestamp": "TIMESTAMP"}[kind]
    return f"CASE WHEN regexp_full_match({cell}, '{form}') THEN TRY_CAST({cell} AS {sql_type}) END"


# Test SQL (DuckDB) of the trip lines of every landing file: blank lines and
# each file's first non-blank line (its header) left out, ``cells`` split at commas.
LANDING_TRIP_LINES_SQL = r"""
WITH non_blank AS (
  SELECT l.file_path, l.line_no, l.line FROM trip_csv_lines l
  WHERE NOT regexp_full_match(l.line, '\s*')
    AND l.file_path IN (SELECT file_path FROM landing_files)),
headers AS (
  SELECT file_path, min(line_no) AS header_no, arg_min(line, line_no) AS header
  FROM non_blank GROUP BY file_path),
trip_lines AS (
  SELECT n.file_path, n.line_no, n.line, string_split(n.line, ',') AS cells
  FROM non_blank n JOIN headers h ON n.file_path = h.file_path
  WHERE n.line_no > h.header_no)
"""

# Test SQL of every trip line typed by the fixed 19-column schema.
CSV_SCAN_SQL = (
    LANDING_TRIP_LINES_SQL
    + "SELECT file_path, line_no, "
    + ", ".join(
        f"{_typed_cell_sql(i + 1, kind)} AS {name}"
        for i, (name, kind) in enumerate(
            (f.name, f.dataType.simpleString().replace("timestamp_ntz", "timestamp"))
            for f in TRIP_SCHEMA.fields
        )
    )
    + " FROM trip_lines"
)
