"""Trips and takings per clock hour from a live feed that sends some records again.

The store has two parts: ``trips``, every distinct trip as it first came, and ``totals``, what each
micro-batch adds to the hours. A micro-batch compares its records only with the stored trips of
its own pickup days, so a copy is known however much later it comes, without state that
grows in memory. Each micro-batch writes under its own id and is compared with earlier ones only:
one that is repeated after a failure replaces itself and counts nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripclock.functions.timestamps import start_of_hour
from tripclock.schema import PICKUP_COLUMN, TRIP_COLUMNS, TRIP_SCHEMA
from tripclock.streaming.refresh import DEFAULT_TRIGGER

DAY = "pickup_day"
TOTALS_SCHEMA = "hour_start timestamp_ntz, trips bigint, records bigint, amount decimal(38,10), batch bigint"

def _day() -> Column:
    return F.coalesce(F.to_date(PICKUP_COLUMN).cast("string"), F.lit("none")).alias(DAY)


def _known_trips(spark: SparkSession, store: str, batch_id: int) -> DataFrame | None:
    """Trips of the micro-batches before ``batch_id``; None when nothing was stored yet."""
    schema = StructType([*TRIP_SCHEMA.fields]).add(DAY, "string").add("batch", "long")
    try:
        table = spark.read.schema(schema).parquet(f"{store}/trips")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return table.where(F.col("batch") < batch_id)


def add_trips(records: DataFrame, store: str, batch_id: int) -> None:
    """Add one micro-batch of trip records to the stored trips and totals.

    Records are the same trip if all columns are equal, NULL being equal to NULL.
    """
    spark = records.sparkSession
    distinct = records.select(*TRIP_COLUMNS, _day()).distinct()
    known = _known_trips(spark, store, batch_id)
    if known is not None:
        # At most one value per calendar day; it keeps all other days' files unread.
        days = [row[DAY] for row in records.select(_day()).distinct().collect()]
        known = known.where(F.col(DAY).isin(days)).alias("known")
        new_hash, known_hash = (F.xxhash64(*[F.col(f"{side}.{name}") for name in TRIP_COLUMNS]) for side in ("new", "known"))
        same = (F.col(f"new.{DAY}") == F.col(f"known.{DAY}")) & (new_hash == known_hash)
        for name in TRIP_COLUMNS:
            same &= F.col(f"new.{name}").eqNullSafe(F.col(f"known.{name}"))
        distinct = distinct.alias("new").join(known, same, "left_anti")
    new_trips = distinct.withColumn("batch", F.lit(batch_id)).hint("rebalance", DAY)
    writer = new_trips.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(DAY, "batch").parquet(f"{store}/trips")

    hour = start_of_hour(PICKUP_COLUMN).alias("hour_start")
    stored = _known_trips(spark, store, batch_id + 1).where(F.col("batch") == batch_id)
    amount = F.col("total_amount").try_cast("decimal(38,10)")
    found = stored.select(hour, F.lit(1).alias("trips"), F.lit(0).alias("records"), amount.alias("amount"))
    came = records.select(hour, F.lit(0).alias("trips"), F.lit(1).alias("records"), F.lit(None).cast("decimal(38,10)").alias("amount"))
    totals = found.unionByName(came).groupBy("hour_start").agg(
        F.sum("trips").alias("trips"), F.sum("records").alias("records"), F.sum("amount").cast("decimal(38,10)").alias("amount")
    )
    writer = totals.coalesce(1).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{store}/totals")


def start_trip_totals(
    trips: DataFrame, store: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start keeping the trips and totals at ``store`` up to date from a stream of trip records."""
    writer = trips.writeStream.option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(lambda rows, batch_id: add_trips(rows, store, batch_id)).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_trip_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored totals: ``hour_start, trips, resent, total_amount``, NULL hours being one group.

    ``trips`` are distinct trips, ``resent`` their further copies. Amounts are added up as decimals, so
    the order in which trips came does not matter.
    """
    stored = spark.read.schema(TOTALS_SCHEMA).parquet(f"{store}/totals")
    return stored.groupBy("hour_start").agg(
        F.sum("trips").alias("trips"),
        (F.sum("records") - F.sum("trips")).alias("resent"),
        F.round(F.coalesce(F.sum("amount"), F.lit(0)), 2).cast("double").alias("total_amount"),
    )
