"""Answer hour lookups as they stream in, against the stored results.

The stream of requests is joined with the newest stored count per hour, a
static table of at most 24 rows that is broadcast to every micro-batch. Each
incoming log row gets one answer, appended to the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripclock.operators.lookups import answer_requests, answerable_counts
from tripclock.schema import LOOKUP_SCHEMA

# Test SQL (DuckDB) of one answer per logged request row, repeats answered again.
STREAM_LOOKUP_ANSWERS_SQL = """
WITH newest AS (
  SELECT pickup_hour, trip_count FROM (
    SELECT *, row_number() OVER (PARTITION BY pickup_hour
                                 ORDER BY run_id DESC, written_at DESC, doc_id DESC) AS rn
    FROM result_docs WHERE pickup_hour IS NOT NULL) WHERE rn = 1)
SELECT r.request_id, r.hour,
       CASE WHEN r.hour IS NULL OR r.hour NOT BETWEEN 0 AND 23 THEN 'invalid'
            WHEN n.pickup_hour IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status,
       CASE WHEN r.hour BETWEEN 0 AND 23 THEN n.trip_count END AS trip_count
FROM hour_lookups r LEFT JOIN newest n ON r.hour = n.pickup_hour
"""


def lookup_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream logged lookups from Parquet files of ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(LOOKUP_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_lookup_answers(
    requests: DataFrame,
    results: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending one answer per incoming request to the Parquet table ``output_path``."""
    answers = answer_requests(requests, answerable_counts(results))
    return (
        answers.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
