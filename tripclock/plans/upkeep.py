"""Upkeep of stored tables: the result history, the served documents and the trip table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripclock.errors import EmptyInputError
from tripclock.operators import stored, trips
from tripclock.plans import batch
from tripclock.plans.workspace import ensure_checkpoint_dir, fresh_dir
from tripclock.schema import LANDING_FILES_SCHEMA, LINES_SCHEMA, PICKUP_COLUMN, TRIP_COLUMNS, TRIP_SCHEMA
from tripclock.sources.landing import CSV_SCAN_SQL, parse_trip_lines, trip_lines
from tripclock.sources.results import read_results, write_documents
from tripclock.sources.tables import read_table, table_path
from tripclock.sources.trips import read_trips

#: Files that arrived before this time are in the first load of the trip table.
FIRST_LOAD_BEFORE = "2015-01-20 00:00:00"

# Test SQL of the trip table after all loads.
TRIP_TABLE_SQL = f"SELECT * EXCLUDE (line_no), CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM ({CSV_SCAN_SQL})"


def compact_history(spark: SparkSession, table: str, new_path: str, recent_days: int = 7) -> None:
    """Replace the result table named ``table`` in the catalog by its compacted history.

    The rows worth keeping are written to ``new_path`` in few files, then the table is pointed
    there in one step. If anything fails before that, the table is as it was; its old files are left
    for the owner to remove.
    """
    kept = stored.worth_keeping(spark.table(table), recent_days)
    kept.hint("rebalance").write.parquet(new_path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_path}'")


def replace_documents(
    spark: SparkSession, counts: DataFrame, fmt: str, path: str | None = None, options: dict[str, str] | None = None
) -> None:
    """Make ``counts`` the only documents of a collection; without trips, raise and leave it as it was."""
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint(eager=True)
    if counts.isEmpty():
        raise EmptyInputError("the input holds no trip; the collection was left as it was")
    write_documents(counts, fmt, mode="overwrite", path=path, options=options)


def validated_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run the validated batch over the landing lines; return the result table."""
    work = fresh_dir(spark, "validated-batch")
    report = batch.run_validated_batch(spark, *_landing(spark, tables), f"{work}/results", f"{work}/unusable")
    return stored.hide_internal_columns(read_results(spark, report.batch.result_path))


def load_new_trips(spark: SparkSession, lines: DataFrame, files: DataFrame, table: str, loaded: str) -> int:
    """Add the trips of files not yet loaded to the trip table at ``table``; return the number of files.

    The table at ``loaded`` lists the files of every load. A load writes its own partitions of
    each pickup date and is listed afterwards, so a load that failed midway is written again
    in place and no trip is stored twice. Files that arrived meanwhile join it.
    """
    ensure_checkpoint_dir(spark)
    try:
        before = spark.read.schema("file_path string, load int").parquet(loaded)
        load = (before.agg(F.max("load")).first()[0] or 0) + 1
        files = files.join(before, "file_path", "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        load = 1
    new = files.checkpoint(eager=True)
    if new.isEmpty():
        return 0
    only_new = lines.join(new.select("file_path"), "file_path", "left_semi")
    rows = parse_trip_lines(trip_lines(only_new, new)).drop("line_no").select(
        "*", F.to_date(PICKUP_COLUMN).alias("pickup_date"), F.lit(load).alias("load")
    )
    writer = rows.hint("rebalance", "pickup_date").write.partitionBy("pickup_date", "load")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
    new.select("file_path", F.lit(load).alias("load")).coalesce(1).write.mode("append").parquet(loaded)
    return new.count()


def trip_table(spark: SparkSession, tables: str) -> DataFrame:
    """Load the early landing files, then the rest, then nothing; return the trip table."""
    work = fresh_dir(spark, "trip-table")
    lines, files = _landing(spark, tables)
    early = files.where(F.col("arrived_at") < F.lit(FIRST_LOAD_BEFORE).cast("timestamp_ntz"))
    for arrived in (early, files, files):
        load_new_trips(spark, lines, arrived, f"{work}/trips", f"{work}/loaded")
    schema = StructType([*TRIP_SCHEMA.fields]).add("file_path", "string").add("pickup_date", "date").add("load", "integer")
    return spark.read.schema(schema).parquet(f"{work}/trips").select("file_path", *TRIP_COLUMNS, "pickup_date")


def cleaned_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Write distinct trips to a clean table and a quarantine table; return both together."""
    work = fresh_dir(spark, "cleaned-trips")
    ensure_checkpoint_dir(spark)
    found = trips.distinct_trips(read_trips(spark, table_path(tables, "taxi_trips"))).checkpoint(eager=True)
    flawed = F.size("problems") > 0
    found.where(~flawed).write.parquet(f"{work}/clean")
    found.where(flawed).write.parquet(f"{work}/quarantine")
    return spark.read.schema(found.schema).parquet(f"{work}/clean", f"{work}/quarantine")


def _landing(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, tables, "trip_csv_lines", LINES_SCHEMA),
        read_table(spark, tables, "landing_files", LANDING_FILES_SCHEMA),
    )
