"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of word stems is learned from labelled texts. Per text, the features are the
densities of lexicon words, how near they stand to second-person words, and the rates of
capitals, punctuation and disguised words. Trees score the features, and isotonic
regression on labelled rows the trees have not seen turns scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.llm.tables import text_of
from tripclock.llm.toxic_words import FEATURES, Lexicon, features_of, letters_of, lexicon_of, stem_rows, stems_of
from tripclock.plans.workspace import stored

#: Stems that a task counts before it passes the counts on to be summed.
_HELD_STEMS = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, its trees and their calibration; without trees every score is ``prior``."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float

    def scores(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id``, ``text_hash`` and ``score`` (0 to 1, higher for likelier toxic) of every row.

        Null texts count as empty; empty texts get a score too. Other columns are ignored.
        """
        row = docs.select(
            F.struct(F.col(id_col).alias("id"), F.xxhash64(text_of(text_col)).alias("text_hash")).alias("row"),
            text_of(text_col).alias("text"),
        )
        return self._scored(row).select("row.*", "score")

    def below(self, docs: DataFrame, limit: float = 0.5, text_col: str = "text") -> DataFrame:
        """``docs`` without the rows that score ``limit`` or more, all columns as they are."""
        row = docs.select(F.struct("*").alias("row"), text_of(text_col).alias("text"))
        return self._scored(row).where(F.col("score") < limit).select("row.*")

    def _scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``score`` for ``text``."""
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.prior))
        features = _features({0: self.lexicon})(F.col("text"), F.lit(0)).alias("features")
        found = rows.select(*[c for c in rows.columns if c != "text"], features)
        return _calibrated(self.calibration, _raw_scores(self.trees, found))


def _features(lexicons: dict[int, Lexicon]):
    """Arrow function from a text and the number of its lexicon to its features."""
    heads = {fold: lexicon.heads() for fold, lexicon in lexicons.items()}

    @F.arrow_udf("array<double>")
    def read(texts: pa.Array, folds: pa.Array) -> pa.Array:
        rows = [features_of(t.as_py(), lexicons[f], heads[f]) for t, f in zip(texts, folds.to_pylist())]
        return pa.array(rows, pa.list_(pa.float64()))

    return read.asNondeterministic()  # so that the optimizer never runs it twice


def _vectors(found: DataFrame) -> DataFrame:
    columns = found.select("*", *[F.col("features")[i].alias(f"_{c}") for i, c in enumerate(FEATURES)])
    return VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="vector").transform(columns)


def _raw_scores(trees: GBTClassificationModel, found: DataFrame) -> DataFrame:
    return trees.transform(_vectors(found)).withColumn("raw", vector_to_array("probability")[1])


def _calibrated(calibration: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    return calibration.transform(scored).withColumn("score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "score")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learnable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_rows: int = 12_000,
    rounds: int = 20,
) -> ToxicityModel:
    """Fit on a sample of labelled texts: about ``most_rows``, at most half of them toxic.

    ``learnable`` is a condition on ``labels`` for the rows that may be learned from. Rows without
    a label, an id or a text row are left out. The sample is chosen by a hash of the id, so it is the
    same on every run. With labels of one kind only, all scores equal their smoothed share.
    """
    marked = labels.where(learnable) if learnable is not None else labels
    marked = marked.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(Lexicon({}), None, None, (toxic + 0.5) / (toxic + clean + 1))
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("label") == 1, most_rows / 2 / toxic).otherwise(most_rows / 2 / clean)
    named = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    sample = (
        named.join(F.broadcast(marked.where(place < share)), "id")
        .withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(2)).cast("int"))
        .withColumn("role", F.pmod(F.xxhash64("id", F.lit("role")), F.lit(4)).cast("int"))
        .withColumn("weight", F.when(F.col("label") == 1, max(1.0, toxic * 2 / most_rows)).otherwise(max(1.0, clean * 2 / most_rows)))
    )
    sample = stored(sample, "toxicity-sample")
    sizes = {(r["fold"], r["label"]): r["count"] for r in sample.groupBy("fold", "label").count().collect()}
    stems = [tuple(r) for r in _stem_counts(sample).collect()]

    def lexicon(folds: tuple[int, ...]) -> Lexicon:
        return lexicon_of(
            [(s, sum(c[2 * f] for f in folds), sum(c[2 * f + 1] for f in folds)) for s, *c in stems],
            sum(sizes.get((f, 1), 0) for f in folds),
            sum(sizes.get((f, 0), 0) for f in folds),
        )

    # A text's features come from the lexicon of the other half, as they will for new texts.
    features = _features({0: lexicon((1,)), 1: lexicon((0,))})("text", "fold").alias("features")
    found = stored(sample.select("label", "role", "weight", features), "toxicity-features").coalesce(4)
    trees = GBTClassifier(
        featuresCol="vector", labelCol="label", maxIter=rounds, maxDepth=3, stepSize=0.3, seed=7, minInstancesPerNode=3
    ).fit(_vectors(found.where("role > 0")))
    unseen = _raw_scores(trees, found.where("role = 0"))
    calibration = IsotonicRegression(
        featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="score"
    ).fit(unseen.select("raw", F.col("label").cast("double").alias("label"), "weight"))
    return ToxicityModel(lexicon((0, 1)), trees, calibration, (toxic + 0.5) / (toxic + clean + 1))


def _stem_counts(sample: DataFrame) -> DataFrame:
    """Stems of at least four toxic texts, with toxic and clean texts in each half of the sample.

    Only stems that toxic texts use at least four times as often are returned, so their number
    is bounded by the sample.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(4)]
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("text", "label", "fold"))):
                text, label, fold = (value.as_py() for value in row)
                counts[2 * fold + 1 - label].update({s for w in set(letters_of(text)) for s in stems_of(w)})
                if sum(map(len, counts)) >= _HELD_STEMS:
                    yield from stem_rows(counts)
                    counts = [Counter() for _ in range(4)]
        yield from stem_rows(counts)

    columns = ["toxic0", "clean0", "toxic1", "clean1"]
    counted = sample.select("text", "label", "fold").mapInArrow(
        read, "stem binary, toxic0 long, clean0 long, toxic1 long, clean1 long"
    )
    summed = counted.groupBy("stem").agg(*[F.sum(c).alias(c) for c in columns])
    return summed.where("toxic0 + toxic1 >= 4 AND toxic0 + toxic1 > (clean0 + clean1) * 0.1")
