"""Exact duplicates through content-defined chunks.

Every text is cut where its own content says so, each chunk gets an identifier,
and two texts are equal when their ordered identifier lists (recipes) are. Only
recipes are grouped and shuffled. The texts of chunks move once, and only for
documents whose recipe occurs more than once: there each identifier is verified
to stand for one chunk text, and an identifier that does not is split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.llm.tables import keep_one_each, text_of
from tripclock.plans.workspace import stored

#: A chunk ends after a line end or one of a few letter pairs, once it has
#: ``min_chars``; text without such a place is cut at ``max_chars``.
BOUNDARY = r"(?:\n|[,.;] |[aeiou]s )"


def chunks_of(text: Column, min_chars: int = 512, max_chars: int = 4096) -> Column:
    """The text as an array of content-defined chunks; joined they give the text again."""
    pattern = rf"(?s).{{{min_chars},{max_chars}}}?{BOUNDARY}|.{{1,{max_chars}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    identifier: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns ``id``, ``keep_id`` (greatest id of the group, NULL if all are), ``group_size``,
    ``kept`` (``id`` is ``keep_id``), ``text_sha256`` and ``text_hash``. A null text
    counts as empty; empty texts form a group like any other. Repeated rows are
    each returned. Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    named = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    recipes = stored(
        named.select(
            "id",
            F.transform(chunks_of(F.col("text")), lambda c: identifier(c)).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
            F.xxhash64("text").alias("text_hash"),
        ),
        "recipes",
    )
    shared = stored(
        recipes.groupBy(F.xxhash64("recipe").alias("recipe_hash"))
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select("recipe_hash"),
        "shared-recipes",
    )
    unclear = _ambiguous_identifiers(named, shared, identifier)
    if not unclear.isEmpty():
        recipes = _with_split_identifiers(named, unclear, identifier)
    groups = stored(
        recipes.groupBy("recipe")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "copy-groups",
    )
    return recipes.join(groups, "recipe", "left").select(
        "id",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(F.col("group_size").isNull(), True)
        .otherwise(F.col("id").eqNullSafe(F.col("keep_id")))
        .alias("kept"),
        "text_sha256",
        "text_hash",
    )


def _ambiguous_identifiers(named: DataFrame, shared: DataFrame, identifier) -> DataFrame:
    """Identifiers that stand for several chunk texts among documents with a shared recipe."""
    chunks = named.select(chunks_of(F.col("text")).alias("chunks")).withColumn(
        "recipe_hash", F.xxhash64(F.transform("chunks", lambda c: identifier(c)))
    )
    texts = (
        chunks.join(shared, "recipe_hash", "left_semi")
        .select(F.explode("chunks").alias("chunk"))
        .select(identifier(F.col("chunk")).alias("chunk_id"), "chunk")
        .distinct()
    )
    return stored(
        texts.groupBy("chunk_id").agg(F.count("*").alias("n")).where("n > 1").select("chunk_id"),
        "ambiguous-chunks",
    )


def _with_split_identifiers(named: DataFrame, unclear: DataFrame, identifier) -> DataFrame:
    """Recipes in which chunks with an ambiguous identifier are named by their whole text."""
    row = named.select(
        F.monotonically_increasing_id().alias("row_no"),
        "id",
        chunks_of(F.col("text")).alias("chunks"),
        F.sha2("text", 256).alias("text_sha256"),
        F.xxhash64("text").alias("text_hash"),
    )
    row = stored(row, "rows-to-split")
    placed = row.select("row_no", F.posexplode("chunks").alias("at", "chunk")).withColumn(
        "chunk_id", identifier(F.col("chunk"))
    )
    marked = placed.join(unclear.withColumn("unclear", F.lit(True)), "chunk_id", "left")
    named_chunk = F.struct("at", "chunk_id", F.when(F.col("unclear"), F.col("chunk")).alias("chunk"))
    lists = marked.groupBy("row_no").agg(F.sort_array(F.collect_list(named_chunk)).alias("recipe"))
    return stored(
        row.join(lists, "row_no", "left").select(
            "id",
            F.coalesce(
                F.transform("recipe", lambda c: F.struct(c["chunk_id"], c["chunk"])),
                F.array().cast("array<struct<chunk_id:bigint,chunk:string>>"),
            ).alias("recipe"),
            "text_sha256",
            "text_hash",
        ),
        "split-recipes",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns as they are."""
    groups = duplicate_groups(docs, id_col, text_col)
    return keep_one_each(
        docs, groups.select("id", "text_hash", F.col("kept").alias("keep")), id_col, text_col
    )
