"""The corpus operators applied to a folder of corpus tables.

Every function takes ``(spark, tables)``, the folder that holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``, and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.llm import (
    decontamination,
    exact_dedup,
    neighbours,
    packing,
    page_text,
    pii,
    ranked_search,
    resampling,
    secrets,
    sharding,
    simhash,
    toxicity,
    url_rules,
)
from tripclock.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Which parts of the web to crawl: the longest prefix that fits an address decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept for testing: a fifth of all ids, by their CRC-32 as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """The toxicity model fitted on the labelled documents that are not held out."""
    return toxicity.fit_toxicity(
        read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~held_out()
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and prediction of every document, marking those held out from learning."""
    scores = toxicity_model(spark, tables).scores(read_table(spark, tables, "documents"))
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    groups = exact_dedup.duplicate_groups(read_table(spark, tables, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    groups = simhash.near_copy_groups(read_table(spark, tables, "documents"), shingle_words=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = decontamination.test_passages(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), window_words=10
    )
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the packed training sequences."""
    return packed_pieces(read_table(spark, tables, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their token checksum, packed into sequences."""
    pieces = packing.token_pieces(docs, packing.default_tokenizer_file(), end_id=2, length=SEQUENCE_TOKENS)
    checked = pieces.select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack_pieces(checked, SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract_main_text(read_table(spark, tables, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to crawl the address of every web page."""
    return url_rules.judge_urls(read_table(spark, tables, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document; a source is an owner, and its texts of one language a repository."""
    found = secrets.find_secrets(read_table(spark, tables, "documents"), F.col("source"), F.col("lang"))

    def listed(spans):
        names = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    stated_or_live = F.filter("spans", lambda s: (s["kind"] < secrets.KINDS.index("random")) | s["live"])
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(stated_or_live).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and place of every document, with near equal bytes in each of eight shards."""
    placed = sharding.shard_documents(read_table(spark, tables, "documents"), shards=8)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def private_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with pseudonyms for the personal data in it."""
    found = pii.pseudonymize(read_table(spark, tables, "documents"))
    return found.select(F.col("id").alias("doc_id"), "text", "spans")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents most like each item of the benchmark by the words that they share."""
    found = ranked_search.search_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), k=10)
    return found.withColumnRenamed("id", "doc_id")


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    asked = F.col("vec_id") % 50 == 0
    return neighbours.nearest_neighbours(read_table(spark, tables, "embeddings"), asked, k=5).withColumnRenamed("id", "vec_id")


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the quarter of them drawn by it."""
    drawn = resampling.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), percent=25)
    return drawn.withColumnRenamed("id", "doc_id")
