"""Ranked search, nearest neighbours and importance resampling against plain versions on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, odd_documents, prose
from tripclock.llm import neighbours, ranked_search, resampling


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, id long, score string, rank int")


def plain_search(docs, searched, k):
    held = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    held = [(doc_id, counts, sum(counts.values())) for doc_id, counts in held if counts]
    n_docs, length = len(held), sum(n for *_, n in held)
    having = Counter(term for _, counts, _ in held for term in counts)
    found = []
    for item_id, text in searched:
        scores = []
        for doc_id, counts, n in held:
            m = 10 + 90 * n * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in set(words(text)) if counts[t]
            )
            scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return found


@pytest.mark.parametrize("block,pass_bytes", [(ranked_search.BLOCK_DOCS, 1 << 25), (7, 400)])
def test_ranked_search_matches_a_plain_one(spark, monkeypatch, block, pass_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    rare = " ".join(f"term{n}" for n in range(150))
    docs = [(i, t) for i, t, *_ in odd_documents()] + [(100 + n, prose(n, 3 + n % 40) + f" term{n % 9}" * (n % 4)) for n in range(300)]
    docs += [(500, rare), (501, rare + " more"), (502, rare[:400])]
    searched = [(1, prose(900, 12)), (2, "TERM3 term4, term8!"), (3, None), (4, "nowhere"), (None, "one"), (6, rare + " river"), (7, "river river"), (7, "Éclair señal")]
    got = ranked_search.search_documents(
        documents(spark, docs), items(spark, [(i, t, 1, "s", 2) for i, t in searched]), k=10, pass_bytes=pass_bytes
    )
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(plain_search(docs, searched, 10), key=key)


def test_ranked_search_without_documents_or_items(spark):
    assert ranked_search.search_documents(documents(spark, []), items(spark, [(1, "a", 1, "", 1)])).collect() == []
    assert ranked_search.search_documents(documents(spark, [(1, "a")]), items(spark, [])).collect() == []


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:1400] = vectors[7]  # one vector shared by many rows
    rows = [(n, v.tolist(), n) for n, v in enumerate(vectors)]
    odd = [(3000, None, 0), (3050, [], 0), (3100, [0.0] * 16, 0), (3150, [float("nan")] + [1.0] * 15, 0), (3200, [None] + [1.0] * 15, 0),
           (3250, [float("inf")] + [1.0] * 15, 0), (3300, [1.0, 2.0], 0), (3301, [2.0, 4.0], 0), (None, [1.0, 2.0], 0), (50, vectors[50].tolist(), 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    ask = table["vec_id"] % 50 == 0

    exact = vectors.astype(np.float64)
    length = np.sqrt((exact * exact).sum(axis=1))
    want = {}
    for q in range(0, 3000, 50):
        scores = (exact * exact[q]).sum(axis=1) / (length * length[q])
        want[q] = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
    want[3300] = [3301]

    def found(factor):
        got = {}
        for row in neighbours.nearest_neighbours(table, ask, factor=factor, shard_rows=700, block_queries=20).orderBy("query_id", "rank").collect():
            got.setdefault(row.query_id, []).append(row.id)
            assert row.rank == len(got[row.query_id]) and -1.000001 <= row.score <= 1.000001
        return got

    assert found(1.0) == want
    relaxed = found(0.2)
    assert relaxed.keys() == want.keys()
    assert sum(len(set(relaxed[q]) & set(want[q])) for q in want) >= 0.9 * sum(map(len, want.values()))


def test_a_smaller_factor_looks_at_less_of_the_tree():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = neighbours.VantageTree(points, leaf=50)
    exact = np.argsort(-(points[:40] @ points.T), axis=1)[:, :3]
    assert (tree.search(points[:40], 3, 1.0) == exact).all()
    assert (tree.search(points[:40], 3, 0.0) == exact).mean() > 0.5


def test_nearest_neighbours_of_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(table, table["vec_id"] == 0).collect() == []


def plain_resampling(docs, target, buckets=10_000):
    def grams(text):
        found = words(text)
        return found + [" ".join(pair) for pair in zip(found, found[1:])]

    def counted(texts):
        return Counter(zlib.crc32(g.encode()) % buckets for text in texts for g in grams(text))

    s, t = counted(text for _, text in docs), counted(target)
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in (zlib.crc32(g.encode()) % buckets for g in grams(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long = sorted((r for r, (_, text) in zip(rows, docs) if len(words(text)) >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(long[: 25 * len(long) // 100], 1):
        row[4] = rank
    return rows


def test_resampling_matches_a_plain_version(spark):
    docs = [(i, t) for i, t, *_ in odd_documents() if i != 10] + [(100 + n, prose(n, 5 + n % 60)) for n in range(400)]
    target = [prose(1000 + n, 30).replace("stone", "river") for n in range(9)] + [None, ""]
    got = resampling.resample(documents(spark, docs), items(spark, [(1, t, 1, "s", 2) for t in target]))
    assert got.columns == ["id", "n_features", "weight", "score", "rank"]
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted(map(list, got.collect()), key=key) == sorted(plain_resampling(docs, target), key=key)


def test_resampling_without_documents_or_target(spark):
    nothing = items(spark, [])
    assert resampling.resample(documents(spark, []), nothing).collect() == []
    assert resampling.resample(documents(spark, [(1, "a b"), (2, None)]), nothing).where("rank IS NULL").count() == 2
