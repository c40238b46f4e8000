"""Answers to logged single-hour lookups against the stored results.

A request gets ``invalid`` when its hour is NULL or outside 0 to 23, otherwise
``ok`` with the newest stored count for the hour, or ``not_found``.

Only hours 0 to 23 can be answered, so the table of newest counts that the
requests are joined with has at most 24 rows: it is broadcast, and the hot hour
(a quarter of all requests ask for hour 19) never meets a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.functions.timestamps import is_valid_hour
from tripclock.operators.stored import latest_count_per_hour
from tripclock.schema import COUNT_COLUMN, HOUR_COLUMN

# Test SQL of every logged request answered against the current results.
ANSWER_LOGGED_LOOKUPS_SQL = """
WITH requests AS (SELECT DISTINCT request_id, hour FROM hour_lookups),
newest AS (
  SELECT pickup_hour, trip_count FROM (
    SELECT *, row_number() OVER (PARTITION BY pickup_hour
                                 ORDER BY run_id DESC, written_at DESC, doc_id DESC) AS rn
    FROM result_docs WHERE pickup_hour IS NOT NULL) WHERE rn = 1)
SELECT r.request_id, r.hour,
       CASE WHEN r.hour IS NULL OR r.hour NOT BETWEEN 0 AND 23 THEN 'invalid'
            WHEN n.pickup_hour IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status,
       CASE WHEN r.hour BETWEEN 0 AND 23 THEN n.trip_count END AS trip_count
FROM requests r LEFT JOIN newest n ON r.hour = n.pickup_hour
"""

# Test SQL of every logged request replayed against the results stored by its time.
ANSWER_LOOKUPS_AS_OF_SQL = """
WITH requests AS (SELECT DISTINCT request_id, requested_at, hour FROM hour_lookups),
ranked AS (
  SELECT r.request_id, d.run_id, d.trip_count,
         row_number() OVER (PARTITION BY r.request_id
                            ORDER BY d.run_id DESC, d.written_at DESC, d.doc_id DESC) AS rn
  FROM requests r JOIN result_docs d
    ON d.pickup_hour = r.hour AND d.written_at <= r.requested_at AND r.hour BETWEEN 0 AND 23)
SELECT r.request_id, r.requested_at, r.hour,
       CASE WHEN r.hour IS NULL OR r.hour NOT BETWEEN 0 AND 23 THEN 'invalid'
            WHEN k.request_id IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status,
       k.run_id, k.trip_count
FROM requests r LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) k ON r.request_id = k.request_id
"""

# Anchor for time buckets; whole hours since it are never negative for real data.
_BUCKET_ANCHOR = "0001-01-01 00:00:00"


def distinct_requests(lookups: DataFrame) -> DataFrame:
    """One row per request id: a request logged twice repeats its whole row."""
    return lookups.dropDuplicates(["request_id"])


def answerable_counts(results: DataFrame) -> DataFrame:
    """Newest stored count per hour 0 to 23: at most 24 rows, safe to broadcast."""
    newest = latest_count_per_hour(results).where(is_valid_hour(HOUR_COLUMN))
    return newest.select(
        F.col(HOUR_COLUMN).alias("_answer_hour"),
        F.col(COUNT_COLUMN).alias("_answer_count"),
    )


def answer_requests(requests: DataFrame, answerable: DataFrame) -> DataFrame:
    """Answer each request row (batch or streaming) from the newest counts per hour.

    Returns ``request_id, hour, status, trip_count``; works on a streaming
    DataFrame too, as a stream-static join.
    """
    joined = requests.join(
        F.broadcast(answerable), requests["hour"] == F.col("_answer_hour"), "left"
    )
    status = (
        F.when(~is_valid_hour("hour"), F.lit("invalid"))
        .when(F.col("_answer_hour").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("not_found"))
    )
    return joined.select(
        "request_id",
        "hour",
        status.alias("status"),
        F.col("_answer_count").cast("bigint").alias(COUNT_COLUMN),
    )


def answer_logged_lookups(lookups: DataFrame, results: DataFrame) -> DataFrame:
    """Every distinct logged request answered against the current stored results."""
    return answer_requests(distinct_requests(lookups), answerable_counts(results))


def _bucket(ts: Column, bucket_hours: int) -> Column:
    hours = F.timestamp_diff("HOUR", F.lit(_BUCKET_ANCHOR).cast("timestamp_ntz"), ts)
    return F.floor(hours / F.lit(bucket_hours)).cast("bigint")


def answer_lookups_as_of(lookups: DataFrame, results: DataFrame) -> DataFrame:
    """Every distinct logged request with the answer it would have got when it was made."""
    return dated_answers(lookups, results).drop("written_at")


def dated_answers(
    lookups: DataFrame, results: DataFrame, bucket_hours: int = 1, salts: int = 16
) -> DataFrame:
    """Replay every distinct logged request against the rows stored by its request time.

    Only rows with ``written_at`` at or before ``requested_at`` count; among
    them the newest row of the hour answers. Returns ``request_id,
    requested_at, hour, status, run_id, trip_count, written_at``, the last three from the
    answering row.

    This is an as-of join computed without pairing requests with stored rows:

    1. stored rows of hours 0 to 23 become write events ``(hour, written_at,
       best row)``, the best of rows written at the same time;
    2. per hour and time bucket of ``bucket_hours`` hours, the best row
       written in earlier buckets is carried in, by a running maximum over
       the small table of per-bucket bests and requested buckets;
    3. carried rows, write events and requests are unioned, and a running
       maximum over each ``(hour, bucket)`` window, ordered by time with
       writes before requests at equal times, gives each request its answer.

    The windows are keyed by hour, bucket and a salt: requests are spread
    over ``salts`` sub-partitions by a hash of their id, and the few write and
    carried rows of the bucket are copied to every salt, so each sub-partition
    still sees every write it needs. A hot hour is spread over its buckets and
    a hot bucket over its salts; window partitions spill when large. A request
    logged twice repeats its whole row, so its copies share hour, bucket and
    salt and are reduced to one inside those partitions: the request log is
    shuffled once.
    """
    requests = lookups.select(
        "request_id",
        "requested_at",
        "hour",
        _bucket(F.col("requested_at"), bucket_hours).alias("bucket"),
        F.pmod(F.xxhash64("request_id"), F.lit(salts)).cast("int").alias("salt"),
    )
    every_salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")
    best = F.struct("run_id", "written_at", "doc_id", COUNT_COLUMN)
    writes = (
        results.where(is_valid_hour(HOUR_COLUMN))
        .select(F.col(HOUR_COLUMN).alias("hour"), F.col("written_at").alias("t"), best.alias("best"))
        .groupBy("hour", "t")
        .agg(F.max("best").alias("best"))
        .withColumn("bucket", _bucket(F.col("t"), bucket_hours))
    )
    no_best = F.lit(None).cast(writes.schema["best"].dataType)

    bucket_marks = (
        writes.groupBy("hour", "bucket")
        .agg(F.max("best").alias("best"))
        .withColumn("requested", F.lit(False))
        .unionByName(
            requests.where(is_valid_hour("hour"))
            .select("hour", "bucket")
            .distinct()
            .select("hour", "bucket", no_best.alias("best"), F.lit(True).alias("requested"))
        )
    )
    earlier = Window.partitionBy("hour").orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        bucket_marks.withColumn("carried", F.max("best").over(earlier))
        .where(F.col("requested") & F.col("carried").isNotNull())
        .select("hour", "bucket", "carried")
    )

    none_id = F.lit(None).cast("bigint")
    none_time = F.lit(None).cast("timestamp_ntz")
    events = (
        carried.select("hour", "bucket", every_salt, F.lit(0).alias("tag"), none_time.alias("t"),
                       F.col("carried").alias("best"), none_id.alias("request_id"))
        .unionByName(
            writes.select("hour", "bucket", every_salt, F.lit(1).alias("tag"), "t", "best",
                          none_id.alias("request_id"))
        )
        .unionByName(
            requests.select("hour", "bucket", "salt", F.lit(2).alias("tag"), F.col("requested_at").alias("t"),
                            no_best.alias("best"), "request_id")
        )
    )
    so_far = (
        Window.partitionBy("hour", "bucket", "salt")
        .orderBy(F.col("t").asc_nulls_first(), "tag")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = F.col("found")
    status = (
        F.when(~is_valid_hour("hour"), F.lit("invalid"))
        .when(found.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("not_found"))
    )
    valid = is_valid_hour("hour")
    copies = Window.partitionBy("hour", "bucket", "salt", "request_id").orderBy("t")
    return (
        events.withColumn("found", F.max("best").over(so_far))
        .where(F.col("tag") == 2)
        .withColumn("_copy", F.row_number().over(copies))
        .where(F.col("_copy") == 1)
        .select(
            "request_id",
            F.col("t").alias("requested_at"),
            "hour",
            status.alias("status"),
            F.when(valid, found.getField("run_id")).alias("run_id"),
            F.when(valid, found.getField(COUNT_COLUMN)).alias(COUNT_COLUMN),
            F.when(valid, found.getField("written_at")).alias("written_at"),
        )
    )


# Test SQL of the service's days.
DAILY_SERVICE_REPORT_SQL = """
WITH requests AS (SELECT DISTINCT request_id, requested_at, hour FROM hour_lookups),
ranked AS (
  SELECT r.request_id, d.written_at,
         row_number() OVER (PARTITION BY r.request_id
                            ORDER BY d.run_id DESC, d.written_at DESC, d.doc_id DESC) AS rn
  FROM requests r JOIN result_docs d ON d.pickup_hour = r.hour AND d.written_at <= r.requested_at),
asked AS (
  SELECT CAST(r.requested_at AS DATE) AS day, count(*) AS requests,
         count(*) FILTER (WHERE r.hour IS NULL OR r.hour NOT BETWEEN 0 AND 23) AS invalid,
         count(*) FILTER (WHERE r.hour BETWEEN 0 AND 23 AND k.request_id IS NULL) AS not_found,
         max(CASE WHEN r.hour BETWEEN 0 AND 23
                  THEN (epoch_us(r.requested_at) - epoch_us(k.written_at)) // 1000000 END) AS max_age_seconds
  FROM requests r LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) k ON r.request_id = k.request_id GROUP BY 1),
ran AS (
  SELECT day, count(*) AS runs
  FROM (SELECT CAST(min(written_at) AS DATE) AS day FROM result_docs GROUP BY run_id) GROUP BY 1),
span AS (SELECT min(day) AS a, max(day) AS b FROM (SELECT day FROM asked UNION ALL SELECT day FROM ran)),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT day, coalesce(runs, 0), coalesce(requests, 0), coalesce(invalid, 0), coalesce(not_found, 0), max_age_seconds
FROM days LEFT JOIN ran USING (day) LEFT JOIN asked USING (day)
"""


def daily_service_report(lookups: DataFrame, results: DataFrame) -> DataFrame:
    """Per calendar day: runs stored, requests, how many failed, and the oldest answer's age.

    A run belongs to the day of its first write. Quiet days between the first and the last
    day have zeros; ``max_age_seconds`` is NULL on days without an answer. Requests and runs
    are summed by day before they meet.
    """
    age = F.timestamp_diff("SECOND", F.col("written_at"), F.col("requested_at"))
    asked = dated_answers(lookups, results).groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status") == "invalid").alias("invalid"),
        F.count_if(F.col("status") == "not_found").alias("not_found"),
        F.max(age).alias("max_age_seconds"),
    )
    ran = (
        results.groupBy("run_id")
        .agg(F.to_date(F.min("written_at")).alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("runs"))
    )
    known = ran.unionByName(asked, allowMissingColumns=True)
    quiet = known.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return (
        known.unionByName(quiet, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("runs", "requests", "invalid", "not_found")],
            F.max("max_age_seconds").alias("max_age_seconds"),
        )
    )
