"""Near duplicates by SimHash fingerprints.

Distinct fingerprints are embedded as the bit counts of their two-bit segments. The
Manhattan distance of two embeddings never exceeds the number of differing bits,
so close fingerprints are close in that space. The space is a grid of bands of
segments: within distance ``d``, at least three of ``d + 3`` bands are at distance
zero, so joining on every triple of bands finds each close pair in some cell.
Candidates in a cell are checked by the Manhattan bound, then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.tables import keep_one_each, text_of
from tripclock.operators.components import component_roots
from tripclock.plans.workspace import stored

LOW_BITS = 0x5555555555555555
#: Fingerprints of one cell that a task compares at once; larger cells are split into blocks.
CELL_BLOCK = 4096
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, as a signed integer; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(42)))
    rows = np.frombuffer(digests, np.uint8).reshape(n, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        ones += np.unpackbits(rows[at : at + _SLICE], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_hash`` and ``print`` of every row."""
    named = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_of(text_col)).alias("text_hash"),
        text_of(text_col).cast("binary").alias("text"),
    )
    schema = named.drop("text").schema.add("print", "long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())],
                names=["id", "text_hash", "print"],
            )

    return named.mapInArrow(read, schema)


def band_masks(max_bits: int) -> list[int]:
    """Masks over the 64-bit embedding, one for each choice of three bands."""
    edges = [2 * round(32 * i / (max_bits + 3)) for i in range(max_bits + 4)]
    bands = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b | c for a, b, c in combinations(bands, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_bits: int, block: int = CELL_BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    Of a dense cell only a spanning forest is returned, so a large group of near
    copies costs as many links as it has members, not their square.
    """
    first = F.col("print").bitwiseAND(F.lit(LOW_BITS))
    second = F.shiftrightunsigned("print", 1).bitwiseAND(F.lit(LOW_BITS))
    # The sum of each segment's two bits: its low bit is their XOR, its high bit their AND.
    segment_bits = first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))
    cells = prints.select("print", segment_bits.alias("counts")).select(
        "print",
        F.posexplode(
            F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in band_masks(max_bits)])
        ).alias("bands", "cell"),
    )
    crowded = stored(
        cells.groupBy("bands", "cell").agg(F.count("*").alias("n")).where("n > 1"), "cells"
    )
    blocks = F.ceil(F.col("n") / block).cast("int")
    placed = (
        cells.join(crowded, ["bands", "cell"])
        .select("bands", "cell", "print", blocks.alias("blocks"))
        .withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "bands",
            "cell",
            F.least("own", "other").alias("i"),
            F.greatest("own", "other").alias("j"),
            "print",
        )
    )
    key = ["bands", "cell", "i", "j"]
    return (
        placed.repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(lambda batches: _cell_links(batches, max_bits), "a long, b long")
        .distinct()
    )


def _cell_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of the same cell; a run may cross batches."""
    rest: np.ndarray | None = None
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)])
        if rest is not None:
            rows = np.concatenate([rest, rows], axis=1)
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.any(rows[:4, 1:] != rows[:4, :-1], axis=0)) + 1
        last = int(starts[-1]) if len(starts) else 0
        yield _links_of(rows[4, :last].view(np.uint64), starts, max_bits)
        rest = rows[:, last:]
    if rest is not None:
        yield _links_of(rest[4].view(np.uint64), np.array([rest.shape[1]]), max_bits)


def _links_of(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> pa.RecordBatch:
    found: list[tuple[np.ndarray, np.ndarray]] = []
    begin = 0
    for end in ends:
        if end - begin == 2:
            a, b = prints[begin : begin + 1], prints[begin + 1 : end]
            if _close(a[0], b, max_bits)[0]:
                found.append((a, b))
        elif end - begin > 2:
            found.extend(_forest(prints[begin:end], max_bits))
        begin = end
    a = np.concatenate([x for x, _ in found]) if found else np.empty(0, np.uint64)
    b = np.concatenate([y for _, y in found]) if found else np.empty(0, np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])


def _close(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` differ from ``one`` in at most ``max_bits`` bits."""
    low = np.uint64(LOW_BITS)
    counts = others - ((others >> np.uint64(1)) & low)
    own = one - ((one >> np.uint64(1)) & low)
    # Two-bit counts 0, 1, 2 differ by 0, 1 or 2: the low bit tells an odd difference,
    # the high bit alone a difference of 2.
    change = counts ^ own
    odd = change & low
    two = (change >> np.uint64(1)) & low & ~odd
    near = np.bitwise_count(odd) + 2 * np.bitwise_count(two) <= max_bits
    near[near] = np.bitwise_count(others[near] ^ one) <= max_bits
    return near


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of a spanning forest: a search that compares each member only with those not yet reached."""
    left = prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = _close(one, left, max_bits)
            if near.any():
                reached, left = left[near], left[~near]
                yield np.full(len(reached), one, np.uint64), reached
                queue.extend(reached)


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs`` with its fingerprint and its group of near copies.

    Returns ``id``, ``text_hash``, ``fingerprint`` (16 hex digits) and ``component_id``:
    the smallest id reachable over fingerprints that differ in at most ``max_bits``
    bits. Texts without words (null and empty ones too) have fingerprint zero and link
    like others. Null ids are ignored for the smallest id. Repeated rows are each
    returned; other columns are ignored; an empty table gives no rows.
    """
    return _rooted_rows(docs, shingle_words, max_bits, id_col, text_col).select(
        "id",
        "text_hash",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _rooted_rows(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """Every row's ``id``, ``text_hash`` and ``print``, with its group's ``root`` fingerprint and ``component_id``.

    Only ``root`` tells groups apart: groups can share their smallest id, or have none.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-prints")
    roots = component_roots(close_links(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), "first_id"
    )
    rooted = stored(rooted, "rooted-prints")
    smallest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    labels = stored(rooted.join(smallest, "root").select("print", "root", "component_id"), "labels")
    return prints.join(labels, "print")


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one row of every group of near copies, the one with the smallest id."""
    rows = _rooted_rows(docs, shingle_words, max_bits, id_col, text_col)
    groups = stored(rows.select("id", "text_hash", "root", "component_id"), "near-copies")
    first = (
        groups.where(F.col("id").eqNullSafe(F.col("component_id")))
        .groupBy("root", F.col("component_id").alias("first_id"))
        .agg(F.min("text_hash").alias("first_hash"))
        .drop("root")
    )
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    marked = groups.join(first, same, "left").select("id", "text_hash", F.col("first_hash").isNotNull().alias("keep"))
    return keep_one_each(docs, marked, id_col, text_col)
