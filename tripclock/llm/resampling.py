"""Importance resampling: draw the documents whose words are most like those of a target text collection.

Every text is a bag of hashed n-grams. An overlapped scan of a regular expression over the text with
single spaces gives each n-gram as one span, whose CRC-32 is its bucket. Documents with
n-grams that the target has more often than the corpus weigh more, and Gumbel noise makes the highest scores
a random draw by weight without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.llm.decontamination import words_of
from tripclock.llm.tables import text_of
from tripclock.plans.workspace import stored

_SPAN = methodcaller("group")


def ngram_pattern(n: int) -> regex.Pattern:
    """Matches ``n`` words of a text with single spaces, from the start of a word to the end of one."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def ngram_buckets(words: list[bytes], patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """Bucket of every n-gram of a text's words, repeats included; ``patterns`` has one pattern per length."""
    text = b" ".join(words)
    sums = [crc32(span) for pattern in patterns for span in map(_SPAN, pattern.finditer(text, overlapped=True))]
    return (np.array(sums, np.uint32) % buckets).astype(_number(buckets))


def _number(buckets: int) -> np.dtype:
    """The smallest type that holds a bucket's number."""
    return np.min_scalar_type(buckets - 1)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in column ``ngrams``: ``buckets`` numbers, however large the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for ngrams in batch["ngrams"]:
                total += np.bincount(np.frombuffer(ngrams.as_buffer(), _number(buckets)), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = features.select("ngrams").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in rows.collect():
        total[row["bucket"]] = row["n"]
    return total


def hashed_ngrams(docs: DataFrame, columns: list[Column], text_col: str, longest: int, buckets: int) -> DataFrame:
    """``columns`` of ``docs`` with ``n_words`` and ``ngrams``, the bucket of every n-gram as a packed number."""
    patterns = [ngram_pattern(n) for n in range(1, longest + 1)]

    @F.arrow_udf("n_words long, ngrams binary")
    def features(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for text in texts:
            words = words_of(text.as_py())
            counts.append(len(words))
            found.append(ngram_buckets(words, patterns, buckets).tobytes())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.binary())], names=["n_words", "ngrams"])

    found = docs.select(*columns, features.asNondeterministic()(text_of(text_col).cast("binary")).alias("found"))
    return found.select(*[c for c in found.columns if c != "found"], "found.*")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    seed: int = 7,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` percent of the longer ones.

    Returns one row per row of ``docs``: ``id, n_features`` (n-grams of up to ``longest`` words, repeats
    included), ``weight`` (1000 times the mean log ratio of its n-grams' smoothed shares in target and
    corpus, 0 without words), ``score`` (weight and noise from ``seed`` and id) and ``rank``, which is
    NULL for documents not drawn. Only documents of ``least_words`` words or more are drawn; ties go by
    ascending id. Null and empty texts have no words, a null id counts as an empty one, repeated
    rows are each weighed and drawn, and other columns are ignored. An empty target is no likeness at
    all: the smoothed shares alone decide.

    Texts are read once. Both passes after that read the stored buckets, and what reaches the
    driver is one number per bucket.
    """
    features = stored(hashed_ngrams(docs, [F.col(id_col).alias("id")], text_col, longest, buckets), "ngrams")
    corpus = bucket_counts(features, buckets)
    wanted = bucket_counts(hashed_ngrams(target, [], target_text_col, longest, buckets), buckets)
    all_corpus, all_wanted = int(corpus.sum()) + buckets, int(wanted.sum()) + buckets
    gains = np.array(
        [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_wanted))) for s, t in zip(corpus.tolist(), wanted.tolist())]
    )

    @F.arrow_udf("long")
    def mean_gain(ngrams: pa.Array) -> pa.Array:
        found = (np.frombuffer(n.as_buffer(), _number(buckets)) for n in ngrams)
        return pa.array([int(gains[f].sum()) // len(f) if len(f) else 0 for f in found], pa.int64())

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = features.select(
        "id", "n_words", (F.octet_length("ngrams") / _number(buckets).itemsize).cast("long").alias("n_features"), mean_gain("ngrams").alias("weight")
    )
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")
    return _ranked(scored, percent, least_words).select("id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` by descending score to the highest ``percent`` percent of the long enough documents.

    Scores are whole numbers of a narrow range, so the counts per score form a small table, and only
    documents of equal score are sorted together.
    """
    eligible = F.col("n_words") >= least_words
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(higher), F.lit(0))), "score-counts")
    drawn = percent * (counts.agg(F.sum("n")).first()[0] or 0) // 100
    reached = counts.where(F.col("before") < drawn).select("score", "before")
    placed = scored.where(eligible).join(reached, "score")
    within = F.row_number().over(Window.partitionBy("score").orderBy("id"))
    placed = placed.withColumn("rank", (F.col("before") + within).cast("long")).drop("before")
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~eligible).unionByName(scored.where(eligible).join(reached, "score", "left_anti"))
    return placed.unionByName(rest.withColumn("rank", F.lit(None).cast("long")))
