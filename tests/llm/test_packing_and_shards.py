"""Packed sequences and shards: exact round trips, gapless places, and little waste."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_documents
from tripclock.llm import packing, sharding


def test_packed_sequences_hold_every_document_whole(spark):
    path = packing.default_tokenizer_file()
    exact = Tokenizer.from_file(path)
    rows = [*odd_documents(), (30, "<|endoftext|> don't  stop  ​\r\n x", "r", None, 0, 0.5), (31, "a <|endoftext|> b", "r", None, 0, 0.5)]
    docs = documents(spark, [(n, r[1]) for n, r in enumerate(rows)])
    pieces = packing.token_pieces(docs, path, end_id=2, length=256)
    packed = packing.pack_pieces(pieces, 256)
    placed, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        placed[r["id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for n, row in enumerate(rows):
        parts = sorted(placed[n])
        ids = [t for _, _, part in parts for t in part]
        assert ids == [*exact.encode(row[1] or "", add_special_tokens=False).ids, 2]
        assert [p for p, *_ in parts] == list(range(len(parts))) and all(len(part) == 256 for *_, part in parts[1:])
    assert [t for _, _, part in placed[len(rows) - 1] for t in part] == [64, 220, 50256, 275, 2]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_pieces(packing.token_pieces(documents(spark, []), path)).isEmpty()


def test_merging_underfull_sequences_comes_near_the_least_number(spark):
    rng = random.Random(3)
    sizes = [rng.randrange(1, 101) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "id long, length long").repartition(20)
    rows = packing.pack_pieces(pieces, 100, nearly_full=1, fan_in=4).collect()
    fill = defaultdict(int)
    for r in rows:
        fill[r["sequence_id"]] += r["length"]
    assert sorted(r["id"] for r in rows) == list(range(3000)) and max(fill.values()) <= 100
    assert len(fill) <= 1.05 * packing.best_fit(np.array(sizes), 100)[2].size


def test_shards_are_even_gapless_and_keep_rows_when_the_map_is_edited(spark, scratch):
    docs = documents(spark, [(i, "x" * (i % 90)) for i in range(4000)])
    first = sharding.shard_documents(docs, 8, map_path=f"{scratch}/map").collect()
    sizes, places = defaultdict(int), defaultdict(list)
    for r in first:
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["place"])
    assert len(sizes) == 8 and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    before = {r["id"]: r["shard"] for r in first}
    again = {r["id"]: r["shard"] for r in sharding.shard_documents(docs, 9, map_path=f"{scratch}/map").collect()}
    moved = [i for i in before if again[i] != before[i]]
    assert 0 < len(moved) < 0.2 * len(before) and sum(again[i] == 8 for i in moved) > len(moved) / 2
    odd = sharding.shard_documents(documents(spark)).collect()
    assert len(odd) == len(odd_documents()) and all(r["shard"] is not None for r in odd)
    assert sharding.shard_documents(documents(spark, [])).isEmpty()
