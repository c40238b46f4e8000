"""Exact and near duplicates against brute-force versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from tripclock.llm import exact_dedup, simhash
from tripclock.operators import components
from tripclock.operators.components import component_roots
from tripclock.plans import workspace


@pytest.mark.parametrize("identifier", [F.xxhash64, lambda c: F.length(c).cast("long")], ids=["hash", "colliding"])
def test_exact_groups_match_grouping_by_text(spark, identifier):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_documents():
        groups[text or ""].append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    found = exact_dedup.duplicate_groups(documents(spark), identifier=identifier).drop("text_hash")
    assert Counter(map(tuple, found.collect())) == want


def test_dropping_exact_copies_keeps_one_whole_row_of_each_text(spark):
    docs = documents(spark)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.schema == docs.schema
    rows = kept.collect()
    assert Counter(r["text"] or "" for r in rows) == Counter({t or "": 1 for _, t, *_ in odd_documents()})
    assert {tuple(r) for r in rows} <= set(odd_documents())
    assert {r["doc_id"] for r in rows} >= {2, 3, 7, 9, 12}


def test_chunks_join_to_the_text_and_follow_the_content(spark):
    text = prose(8, 5000)
    rows = documents(spark, [(1, text), (2, "put in front " + text)]).select(exact_dedup.chunks_of(F.col("text"))).collect()
    assert ["".join(r[0]) for r in rows] == [text, "put in front " + text]
    assert len(set(rows[0][0]) & set(rows[1][0])) > len(rows[0][0]) / 2


def brute_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    """Smallest reachable node of each, by repeated search."""
    root, left = {}, sorted(nodes)
    while left:
        queue, first = [left.pop(0)], None
        while queue:
            one = queue.pop()
            first = one if first is None else first
            root[one] = first
            near = [n for n in left if linked(one, n)]
            left = [n for n in left if n not in near]
            queue += near
    return root


def test_near_copy_groups_match_brute_force(spark):
    changed = prose(5, 300).split(" ")
    changed[150] = "altered"
    rows = [(r[0], r[1]) for r in odd_documents()] + [(15, " ".join(changed)), (16, prose(6, 400))]
    prints = [brute_fingerprint(t, 3) for _, t in rows]
    roots = brute_components(set(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for (doc_id, _), p in zip(rows, prints):
        if doc_id is not None:
            first[roots[p]] = min(doc_id, first.get(roots[p], doc_id))
    want = Counter((i, f"{p:016x}", first.get(roots[p])) for (i, _), p in zip(rows, prints))
    docs = documents(spark, rows)
    found = simhash.near_copy_groups(docs).drop("text_hash")
    assert Counter(map(tuple, found.collect())) == want
    kept = simhash.drop_near_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == sorted(first.get(root, 0) for root in set(roots.values()))


def test_groups_that_share_an_id_or_have_none_each_keep_a_row(spark):
    texts = [prose(seed, 200) for seed in range(20, 24)]
    rows = [(None, texts[0]), (None, texts[1]), (10, texts[2]), (10, texts[3]), (11, texts[3])]
    kept = simhash.drop_near_copies(documents(spark, rows)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter(rows[:4])


def test_links_connect_all_close_fingerprints_also_in_split_cells(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(rng.randrange(12)):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
            prints.add(p)
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    links = [tuple(r) for r in simhash.close_links(table, 3, block=3).collect()]
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3
    assert links and all(near(a, b) for a, b in links)
    both = {*links, *((b, a) for a, b in links)}
    assert brute_components(signed, lambda a, b: (a, b) in both) == brute_components(signed, near)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = component_roots(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 130)}}


def test_a_long_ascending_chain_takes_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "stored", lambda df, label: steps.append(label) or workspace.stored(df, label))
    found = component_roots(spark.createDataFrame([(i, i + 1) for i in range(400)], "a long, b long"))
    assert {r["root"] for r in found.collect()} == {0} and found.count() == 401
    assert steps.count("nearest") <= 25


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, [])
    assert exact_dedup.duplicate_groups(none).isEmpty() and exact_dedup.drop_exact_copies(none).isEmpty()
    assert simhash.near_copy_groups(none).isEmpty() and simhash.drop_near_copies(none).isEmpty()
