"""Approximate nearest neighbours by cosine, with vantage-point trees.

The vectors are dealt into shards by their hash, and each shard gets a tree: a node splits its
vectors by their distance to one of them, the vantage point, into a nearer and a farther half. By
the triangle inequality, a half whose nearest possible vector is farther than the neighbours found so
far can be left out. How soon that happens can be tuned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.plans.workspace import stored


#: Rounding may make two equal distances differ by this much.
SLACK = 1e-6


class VantageTree:
    """A vantage-point tree over unit vectors, the rows of ``points``."""

    def __init__(self, points: np.ndarray, leaf: int = 256):
        self.order = np.arange(len(points))
        self.leaf = leaf
        #: Vantage point and radius of the inner nodes, by their range of ``order``.
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, float]] = {}
        open_ranges = [(0, len(points))]
        while open_ranges:
            low, high = open_ranges.pop()
            if high - low <= leaf:
                continue
            rows, middle = self.order[low:high], (high - low) // 2
            vantage = points[rows[0]]
            away = _distance(points[rows] @ vantage)
            split = np.argpartition(away, middle)
            self.order[low:high] = rows[split]
            self.nodes[low, high] = vantage, float(away[split[middle]])
            open_ranges += [(low, low + middle), (low + middle, high)]
        self.points = points[self.order]

    def search(self, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Rows of the ``k`` nearest points to each unit vector in ``queries``, -1 where there are fewer.

        A half is left out if it is farther than ``factor`` times the distance of the ``k``-th
        nearest point so far. With factor 1 nothing nearer is ever missed.
        """
        found = _Found(self, queries, k)
        # Down to the one leaf on each query's own side of every split, for a first radius.
        own_leaf = np.empty(len(queries), np.int64)
        open_ranges = [(0, len(self.points), np.arange(len(queries)))]
        while open_ranges:
            low, high, who = open_ranges.pop()
            if not len(who):
                continue
            if high - low <= self.leaf:
                own_leaf[who] = low
                found.scan(low, high, who)
                continue
            vantage, radius = self.nodes[low, high]
            near, middle = _distance(queries[who] @ vantage) <= radius, low + (high - low) // 2
            open_ranges += [(low, middle, who[near]), (middle, high, who[~near])]
        # Then every half that may hold a nearer point.
        open_ranges = [(0, len(self.points), np.arange(len(queries)))]
        while open_ranges:
            low, high, who = open_ranges.pop()
            if high - low <= self.leaf:
                who = who[own_leaf[who] != low]
                if len(who):
                    found.scan(low, high, who)
                continue
            vantage, radius = self.nodes[low, high]
            beyond, middle = _distance(queries[who] @ vantage) - radius, low + (high - low) // 2
            reach = factor * _distance(found.cosines[who, -1]) + SLACK
            open_ranges += [(low, middle, who[beyond <= reach]), (middle, high, who[-beyond <= reach])]
        return np.where(found.places < 0, -1, self.order[found.places])


class _Found:
    """The nearest points found so far: their cosines in descending order, and their places in the tree."""

    def __init__(self, tree: VantageTree, queries: np.ndarray, k: int):
        self.tree, self.queries = tree, queries
        self.cosines = np.full((len(queries), k), -np.inf)
        self.places = np.full((len(queries), k), -1)

    def scan(self, low: int, high: int, who: np.ndarray) -> None:
        cosines = np.hstack([self.cosines[who], self.queries[who] @ self.tree.points[low:high].T])
        places = np.hstack([self.places[who], np.broadcast_to(np.arange(low, high), (len(who), high - low))])
        k = self.cosines.shape[1]
        best = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if cosines.shape[1] > k else np.argsort(-cosines, axis=1)
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(cosines, best, 1), axis=1), 1)
        self.cosines[who] = np.take_along_axis(cosines, best, 1)
        self.places[who] = np.take_along_axis(places, best, 1)


def _distance(cosines: np.ndarray) -> np.ndarray:
    """Euclidean distance of unit vectors from their cosine; infinite where the cosine is minus infinity."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosines))


def usable_vector(vector: Column | str) -> Column:
    """``vector`` as doubles; NULL if it is empty, zero, or holds a null or non-finite component."""
    values = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)) & F.exists(values, lambda x: x != 0), values)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    factor: float = 0.2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 16_384,
    block_queries: int = 4_096,
) -> DataFrame:
    """The ``k`` rows nearest by cosine to each row for which ``is_query`` holds, among all other rows.

    Returns ``query_id, rank`` (from 1), ``id, score`` (the cosine in double precision of the vectors as
    they are); equal scores go by ascending id. ``factor`` 1 finds exactly the nearest rows; smaller
    ones leave out more of each tree and may miss some.

    Vectors that are null, empty, zero or not finite take no part, as queries or otherwise, nor do rows without
    an id. Vectors of different lengths are never compared. Rows that repeat an id and vector are one
    row; a query has fewer neighbours if there are fewer rows. Other columns are ignored.

    Equal vectors are one point of a tree that carries their smallest ids, so a vector shared by very many
    rows makes no shard large. Shards of about ``shard_rows`` points meet blocks of about
    ``block_queries`` queries, each pair in one task.
    """
    rows = vectors.select(F.col(id_col).alias("id"), usable_vector(vector_col).alias("vector"), is_query.alias("asks"))
    rows = stored(rows.where("id IS NOT NULL AND vector IS NOT NULL"), "vectors")
    # The query's own row may be one of the smallest ids.
    copies = Window.partitionBy("vector").orderBy("id")
    first = rows.select("id", "vector").withColumn("place", F.dense_rank().over(copies)).where(F.col("place") <= k + 1)
    points = stored(first.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "points")
    queries = rows.where("asks").select("id", "vector").distinct()
    shards, blocks = points.count() // shard_rows + 1, queries.count() // block_queries + 1

    def dealt(df: DataFrame, key: Column, own: str, parts: int, other: str, copies: int) -> DataFrame:
        number = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(own)
        return df.select("*", F.size("vector").alias("length"), number, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    keys = ["length", "shard", "block"]
    id_type = vectors.schema[id_col].dataType.simpleString()
    found = (
        dealt(points, F.col("vector"), "shard", shards, "block", blocks).groupBy(*keys)
        .cogroup(dealt(queries, F.col("id"), "block", blocks, "shard", shards).groupBy(*keys))
        .applyInArrow(_searcher(k, factor), f"query_id {id_type}, id {id_type}, score double")
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return pa.chunked_array(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _searcher(k: int, factor: float):
    """Function that finds, for a shard of points and a block of queries, each query's nearest rows of the shard."""

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if points.num_rows and queries.num_rows:
            vectors, asked = _matrix(points["vector"].chunks, points.num_rows), _matrix(queries["vector"].chunks, queries.num_rows)
            ids = points["ids"].to_pylist()
            length, asked_length = (np.sqrt((m * m).sum(axis=1)) for m in (vectors, asked))
            tree = VantageTree(vectors / length[:, None])
            # One more than asked for, since a query's own vector is the nearest.
            near = tree.search(asked / asked_length[:, None], min(k + 1, len(vectors)), factor)
            for own, vector, size, places in zip(queries["id"].to_pylist(), asked, asked_length, near):
                places = places[places >= 0]
                scores = (vectors[places] * vector).sum(axis=1) / (length[places] * size)
                rows = sorted((-score, i) for score, place in zip(scores.tolist(), places) for i in ids[place] if i != own)
                for score, i in rows[:k]:
                    for values, value in zip(out, (own, i, -score)):
                        values.append(value)
        types = [queries.schema.field("id").type] * 2 + [pa.float64()]
        return pa.table([pa.array(v, t) for v, t in zip(out, types)], names=["query_id", "id", "score"])

    return search
