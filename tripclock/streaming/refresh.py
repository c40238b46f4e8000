"""Keep the hourly counts current with Structured Streaming.

New files in the landing folder are read once each, oldest first; the running
count per hour lives in the state store (at most 25 keys, so no watermark is
needed) and after every micro-batch the complete counts so far are stored as
one run whose id is the micro-batch id. A retried micro-batch overwrites only
its own run, so after a restart from the checkpoint nothing is stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripclock.operators.hourly import hourly_counts
from tripclock.schema import TRIP_SCHEMA
from tripclock.sources.landing import LINE_OPTIONS, typed_lines
from tripclock.sources.results import write_run

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def landing_trip_stream(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landing CSV files with a header and the fixed schema, oldest file first."""
    reader = spark.readStream.schema("line string").options(**LINE_OPTIONS).option("latestFirst", False)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed_lines(reader.csv(landing_path))


def typed_trip_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream typed trip Parquet files of ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(TRIP_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_hourly_refresh(
    trips: DataFrame,
    result_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int = 1,
    keep_history: bool = True,
) -> StreamingQuery:
    """Start republishing complete hourly counts of a trip stream as one run per micro-batch.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``; the default
    refreshes every 10 seconds, ``{"availableNow": True}`` consumes what is
    there and stops.

    Each task pre-aggregates its rows to at most 25 counts before the shuffle,
    and the state holds at most 25 counters, so it is kept in
    ``state_partitions`` partitions instead of one per shuffle partition of
    the session. A stream captures the session's settings when it starts (and
    keeps the state layout in its checkpoint), so the setting is applied for
    the start only and the caller's value is restored right after.

    With ``keep_history`` every micro-batch adds its run and a retried
    micro-batch replaces only its own; without it each micro-batch overwrites
    the table, which then holds only the newest run (for frequent refreshes,
    where one run per micro-batch would pile up small files).
    """
    mode = "replace_run" if keep_history else "overwrite"

    def publish(counts: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's complete counts as run ``batch_id``."""
        write_run(counts, result_path, run_id=batch_id, mode=mode)

    writer = (
        hourly_counts(trips)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    conf = trips.sparkSession.conf
    previous = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, previous)
