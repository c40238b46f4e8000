"""The result store: hourly counts kept as runs in a table.

Each stored row is one hour's count from one run, with a document id, the run
id and the write time, as a document collection would hold it. The default
store is a Parquet table partitioned by ``run_id``:

* ``append`` adds a run and keeps the history;
* ``overwrite`` replaces the whole table (reruns leave no duplicates);
* ``replace_run`` overwrites only the partition of its own run id, so a retried
  run is stored exactly once and other runs stay untouched.

Document stores are reached through Spark's data source API with a format name
and options (for example a MongoDB connector), see :func:`write_documents`.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.schema import COUNT_COLUMN, HOUR_COLUMN, RESULT_COLUMNS, RESULT_SCHEMA

WRITE_MODES = ("append", "overwrite", "replace_run")


def read_results(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read stored count rows of all runs with the declared result schema."""
    df = spark.read.schema(RESULT_SCHEMA).format(fmt).options(**(options or {})).load(path)
    return df.select(*RESULT_COLUMNS)


def stamp_run(counts: DataFrame, run_id: int, written_at: _dt.datetime | None = None) -> DataFrame:
    """Tag hourly counts with a run id, a write time and a unique document id.

    The document id is 24 hex digits: the write second (8 digits) followed by a
    64-bit hash of the run, the hour and a nonce drawn for this write, so a
    retried write of the same run gets new ids.
    """
    written_at = written_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    second = int(written_at.replace(tzinfo=_dt.timezone.utc).timestamp())
    nonce = uuid.uuid4().hex
    suffix = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(run_id), F.col(HOUR_COLUMN), F.lit(nonce))), 16, "0"))
    return counts.select(
        F.concat(F.lit(f"{second:08x}"), suffix).alias("doc_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(written_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("written_at"),
        F.col(HOUR_COLUMN).cast("int").alias(HOUR_COLUMN),
        F.col(COUNT_COLUMN).cast("bigint").alias(COUNT_COLUMN),
    )


def write_run(counts: DataFrame, path: str, run_id: int, mode: str = "append") -> None:
    """Store hourly counts as run ``run_id`` in the result table at ``path``."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    stamped = stamp_run(counts, run_id)
    writer = stamped.write.partitionBy("run_id")
    if mode == "append":
        writer = writer.mode("append")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def stored_run_ids(spark: SparkSession, path: str) -> DataFrame:
    """The distinct run ids in a result table (empty when there is no table yet)."""
    try:
        return read_results(spark, path).select("run_id").distinct()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], "run_id bigint")
        raise


def next_run_id(spark: SparkSession, path: str) -> int:
    """One more than the greatest stored run id, or 1 for an empty or missing table."""
    newest = stored_run_ids(spark, path).agg(F.max("run_id")).first()[0]
    return 1 if newest is None else int(newest) + 1


def write_documents(
    counts: DataFrame,
    fmt: str,
    mode: str = "append",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write count rows as documents through a Spark data source.

    ``fmt`` and ``options`` go to Spark unchanged, e.g. ``fmt="mongodb"`` with
    ``connection.uri``, ``database`` and ``collection`` options when a MongoDB
    connector is on the classpath, or ``fmt="json"`` with a ``path`` for
    JSON-lines files. NULL hours are written as explicit nulls.
    """
    writer = counts.write.format(fmt).mode(mode).options(**(options or {}))
    if fmt == "json":
        writer = writer.option("ignoreNullFields", False)
    if path is None:
        writer.save()
    else:
        writer.save(path)
