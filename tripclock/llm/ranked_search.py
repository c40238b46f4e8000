"""Ranked lexical search: the best documents for each of a set of texts, by weighted term frequencies.

Each task takes its documents in blocks. In a block, every document gets a bitmap of the terms that it
shares with an item, and documents with the same bitmap form a group. No document of a group can
score more than its terms at their highest frequency part, so groups are worked through from the
highest such bound down, until no group left can reach the item's best list.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripclock.llm.decontamination import words_of
from tripclock.llm.tables import text_of
from tripclock.plans.workspace import stored

#: A term's frequency part is this much times tf / (tf + length part), in whole numbers.
FREQUENCY_SCALE = 1_000_000_000
#: Share, in percent, of a document's length in what dampens its term frequencies.
LENGTH_PERCENT = 90
BLOCK_DOCS = 8_192
MASK_BITS = 64


class Item:
    """A searched text: its distinct terms, as numbers of the vocabulary, and its best documents so far."""

    def __init__(self, terms: list[int], k: int):
        self.terms = terms
        self.k = k
        #: A heap of (score, reversed place in the order of ids, id), the worst first.
        self.best: list[tuple] = []

    def least(self) -> int:
        """The score that a document must reach to be among the best."""
        return self.best[0][0] if len(self.best) == self.k else 1

    def offer(self, score: int, place: "_Reversed", doc: object) -> None:
        if score > 0:
            (heapq.heappush if len(self.best) < self.k else heapq.heappushpop)(self.best, (score, place, doc))


class _Reversed:
    """Orders ids the other way round, missing ones first, so that a heap drops the largest of equal scores."""

    __slots__ = ("id",)

    def __init__(self, id_: object):
        self.id = id_

    def __lt__(self, other: "_Reversed") -> bool:
        if self.id is None or other.id is None:
            return self.id is None and other.id is not None
        return self.id > other.id

    def __eq__(self, other: object) -> bool:
        return self.id == other.id


class Block:
    """The postings of a block of documents: per term, the documents with it and its frequency part there."""

    def __init__(self, ids: list, lengths: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], damping: tuple[int, int]):
        docs, total = damping
        self.ids = ids
        dampened = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * lengths * docs) // total
        owner = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        term, count = np.concatenate(terms).astype(np.int64), np.concatenate(counts).astype(np.int64)
        parts = (FREQUENCY_SCALE * count) // (1000 * count + 8 * dampened[owner])
        order = np.argsort(term, kind="stable")
        self.owner, self.parts, term = owner[order], parts[order], term[order]
        held, starts = np.unique(term, return_index=True)
        self.range = dict(zip(held.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))

    def search(self, item: Item, weights: np.ndarray) -> None:
        """Offer ``item`` every document of the block that may be among its best."""
        postings = [(weights[t], self.owner[a:b], self.parts[a:b]) for t in item.terms if t in self.range for a, b in [self.range[t]]]
        if not postings:
            return
        masks = np.zeros((len(self.ids), -(-len(postings) // MASK_BITS)), np.uint64)
        bounds = np.zeros(len(self.ids), np.int64)
        for bit, (weight, docs, parts) in enumerate(postings):
            masks[docs, bit // MASK_BITS] |= np.uint64(1 << bit % MASK_BITS)
            bounds[docs] += weight * parts.max()
        # Documents that cannot reach the list are in no group worth looking at.
        alive = np.flatnonzero(bounds >= item.least())
        if not len(alive):
            return
        keys = masks[alive, 0] if masks.shape[1] == 1 else np.ascontiguousarray(masks[alive]).view(f"V{8 * masks.shape[1]}")[:, 0]
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        highest = bounds[alive[first]]
        members = alive[np.argsort(group, kind="stable")]
        ends = np.cumsum(np.bincount(group))
        descending, done, step = np.argsort(-highest, kind="stable"), 0, 16
        while done < len(descending) and highest[descending[done]] >= item.least():
            chosen = descending[done : done + step]
            docs = np.sort(np.concatenate([members[ends[g - 1] if g else 0 : ends[g]] for g in chosen]))
            scores = np.zeros(len(docs), np.int64)
            for weight, owners, parts in postings:
                at = np.minimum(np.searchsorted(owners, docs), len(owners) - 1)
                scores += np.where(owners[at] == docs, weight * parts[at], 0)
            for doc in np.flatnonzero(scores >= item.least()):
                item.offer(int(scores[doc]), _Reversed(self.ids[docs[doc]]), self.ids[docs[doc]])
            done, step = done + step, step * 2


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    pass_bytes: int = 1 << 25,
) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank`` (from 1), ``id, score``.

    Terms are lower-case runs of letters and digits. A document's score sums, over the item's distinct
    terms, a weight that falls with the number of documents with the term, times a part that rises with
    its frequency in the document and falls with the document's length. Documents without any of the
    terms are not listed; equal scores go by ascending id, missing ids last. Null and empty texts have no
    terms. Repeated documents are each listed, and repeated items each get their lists under one id; other
    columns are ignored.

    Only the items' vocabulary reaches the tasks, for items of about ``pass_bytes`` of text at a time; each
    further such share is a further pass over the documents.
    """
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (items, item_id_col)))
    texts = items.select(F.col(item_id_col).alias("item_id"), text_of(item_text_col).cast("binary").alias("text"))
    passes = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_bytes + 1
    share = F.pmod(F.xxhash64("text"), F.lit(passes))
    found = None
    for number in range(passes):
        searched = [(r["item_id"], sorted(set(words_of(bytes(r["text"]))))) for r in texts.where(share == number).collect()]
        part = _best_documents(docs, searched, k, id_col, text_col, id_type, item_type).withColumn("share", F.lit(number))
        found = part if found is None else found.unionByName(part)
    best = F.row_number().over(Window.partitionBy("share", "number").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("item_id", "rank", "id", "score")


def _best_documents(docs: DataFrame, items: list[tuple], k: int, id_col: str, text_col: str, id_type: str, item_type: str) -> DataFrame:
    """For each task and item, the task's best documents: ``number`` (of the item), ``item_id, id, score``."""
    vocabulary = {word: n for n, word in enumerate(sorted({word for _, words in items for word in words}))}
    size = len(vocabulary)

    @F.arrow_udf("n_terms long, terms binary, counts binary")
    def postings(texts: pa.Array) -> pa.Array:
        lengths, terms, counts = [], [], []
        for text in texts:
            words = words_of(text.as_py())
            held = [(vocabulary[word], n) for word, n in Counter(words).items() if word in vocabulary]
            lengths.append(len(words))
            terms.append(np.array([t for t, _ in held], np.int32).tobytes())
            counts.append(np.array([n for _, n in held], np.int32).tobytes())
        columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
        return pa.StructArray.from_arrays(columns, names=["n_terms", "terms", "counts"])

    read = docs.select(F.col(id_col).alias("id"), postings.asNondeterministic()(text_of(text_col).cast("binary")).alias("found"))
    index = stored(read.select("id", "found.*").where("n_terms > 0"), "postings")
    n_docs, length = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for terms in batch["terms"]:
                total[np.frombuffer(terms.as_buffer(), np.int32)] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    weights = np.zeros(size, np.int64)
    for row in index.select("terms").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["n"] + 1)))
    wanted = [[vocabulary[word] for word in words] for _, words in items]
    item_ids = [item_id for item_id, _ in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Item(terms, k) for terms in wanted]
        id_array = pa.null()
        for batch in batches:
            id_array = batch["id"].type
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                numbers = [[np.frombuffer(v.as_buffer(), np.int32) for v in part[name]] for name in ("terms", "counts")]
                block = Block(part["id"].to_pylist(), part["n_terms"].to_numpy(), *numbers, (n_docs, length))
                for item in searched:
                    block.search(item, weights)
        rows = [(n, doc, score) for n, item in enumerate(searched) for score, _, doc in item.best]
        if rows:
            number, doc, score = zip(*rows)
            columns = [pa.array(number, pa.int64()), pa.array(doc, id_array), pa.array(score, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["number", "id", "score"])

    best = index.mapInArrow(search, f"number long, id {id_type}, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(item_ids)), f"number long, item_id {item_type}")
    return best.join(names, "number")
