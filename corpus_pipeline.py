"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)``: the documents that the stage before it kept, and
the folder with the other tables. ``run`` applies them in order, writing each result as
Parquet and reading it again, so a failed stage restarts from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripclock.llm import decontamination, exact_dedup, queries, simhash
from tripclock.plans.workspace import stored
from tripclock.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return queries.toxicity_model(spark, tables).below(docs, 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"), window_words=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of the kept documents lies in the packed training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
