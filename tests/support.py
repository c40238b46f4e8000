"""Helpers: compare a Spark DataFrame with DuckDB test SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame


def tables_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` of ``folder`` as view ``name``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row: tuple) -> str:
    return repr(row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows (columns in order)."""
    got = normalized(df.collect())
    want = normalized(duckdb_rows(sql, folder))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
