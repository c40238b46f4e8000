"""Helpers shared by the corpus operators: rows and texts of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.plans.workspace import stored


def keep_one_each(docs: DataFrame, classes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` that stand for their class of copies, one row per class.

    ``classes`` has ``id`` and ``text_hash`` (``xxhash64`` of the text) naming each
    row of ``docs``, and ``keep`` telling whether that row stays. Rows that share
    both names are repeats of one row; one of them stays.
    """
    named = classes.groupBy("id", "text_hash").agg(
        F.max("keep").alias("keep"), F.count("*").alias("n")
    )
    odd = stored(named.where("NOT keep OR n > 1"), "copies")
    row = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_of(text_col)).alias("text_hash"),
    )

    def same(right: DataFrame):
        return row["id"].eqNullSafe(right["id"]) & (row["text_hash"] == right["text_hash"])

    single = row.join(odd, same(odd), "left_anti").select("row.*")
    repeated = odd.where("keep AND n > 1")
    first = (
        row.join(repeated, same(repeated), "left_semi")
        .groupBy("id", "text_hash")
        .agg(F.first("row").alias("row"))
        .select("row.*")
    )
    return single.unionByName(first)


def text_of(column: str):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
