"""The small dataset: the header and first lines of the full dump file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators.hourly import hourly_counts
from tripclock.sources.landing import read_landing_csv

FULL_DUMP = "landing/trips/yellow_full_dump.csv"
SAMPLE_LINES = 10_001

# Test SQL (DuckDB) of the sample lines.
HEAD_SAMPLE_SQL = """
SELECT line_no, line FROM trip_csv_lines
WHERE file_path = 'landing/trips/yellow_full_dump.csv' ORDER BY line_no LIMIT 10001
"""

# Test SQL of the sample's trips per pickup hour.
SMALL_SAMPLE_COUNTS_SQL = r"""
WITH sample AS (
  SELECT line_no, line FROM trip_csv_lines
  WHERE file_path = 'landing/trips/yellow_full_dump.csv' ORDER BY line_no LIMIT 10001),
non_blank AS (SELECT * FROM sample WHERE NOT regexp_full_match(line, '\s*')),
trip_lines AS (
  SELECT regexp_replace(string_split(line, ',')[2], '^"(.*)"$', '\1') AS c FROM non_blank
  WHERE line_no > (SELECT min(line_no) FROM non_blank))
SELECT CAST(hour(CASE WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                      THEN TRY_CAST(c AS TIMESTAMP) END) AS INTEGER) AS pickup_hour,
       count(*) AS trip_count
FROM trip_lines GROUP BY 1
"""


def head_sample(lines: DataFrame, file_path: str = FULL_DUMP, n: int = SAMPLE_LINES) -> DataFrame:
    """The ``n`` lines of a file with the smallest ``line_no``, blank lines and header counted.

    A top-``n`` by position: each task keeps at most ``n`` candidates, and the
    filter on the file reaches the scan.
    """
    return (
        lines.where(F.col("file_path") == F.lit(file_path))
        .select("line_no", "line")
        .orderBy("line_no")
        .limit(n)
    )


def write_sample(sample: DataFrame, path: str) -> None:
    """Write sample lines, in line order, as one CSV text file in folder ``path``."""
    sample.orderBy("line_no").coalesce(1).select("line").write.mode("errorifexists").text(path)


def sample_hourly_counts(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Cut the sample into one CSV file at ``path``, read it back as trips and count per hour."""
    write_sample(head_sample(lines), path)
    return hourly_counts(read_landing_csv(spark, path))
