"""Passages of test sets inside training documents, found by Wu-Manber multi-pattern search.

The patterns are windows of consecutive words of the test items. A table over blocks of
two words tells how far the search may jump; where it may not, the windows that end
in that block are compared word by word. All windows of one length share one table.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.tables import text_of
from tripclock.plans.workspace import stored

#: Every byte that ends a word: the ASCII characters that are neither letters nor digits.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
BLOCK_WORDS = 2
#: Shift tables have at most two to this power slots, of one byte each.
MOST_SLOT_BITS = 24
#: How much text of test items is searched for in one pass; its tables take about twenty times as much memory.
BLOCK_BYTES = 8 << 20


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.lower().translate(_TO_SPACE).split()


class WindowTable:
    """Shift table and suffix buckets for windows of ``size`` words, in flat arrays.

    ``shift`` has one byte per slot of hashed blocks. The windows lie sorted by the slot of their last
    block and then by their own hash, so a bucket of any size is searched by halving.
    """

    def __init__(self, size: int, items: list[tuple[object, bytes]]):
        """``items`` are pairs of an id and a text of words that are joined by one space."""
        self.size = size
        self.block = min(BLOCK_WORDS, size)
        self.ids = [item for item, _ in items]
        self.text = b" ".join(text for _, text in items)
        n_words = self.text.count(b" ") + 1
        self.mask = (1 << min(MOST_SLOT_BITS, (32 * n_words).bit_length())) - 1
        self.shift = bytearray([min(size - self.block + 1, 255)]) * (self.mask + 1)
        keys, starts, ends, owners = (array("q") for _ in range(4))
        first = 0
        for owner, (_, text) in enumerate(items):
            words = text.split()
            bounds = list(accumulate((len(word) + 1 for word in words), initial=first))
            for end in range(self.block, len(words) + 1):
                slot = self._slot(words, end)
                # All windows of the item are searched for, so only its first blocks allow a jump.
                self.shift[slot] = min(self.shift[slot], max(size - end, 0))
                if end >= size:
                    start, stop = bounds[end - size], bounds[end] - 1
                    keys.append(_bucket_key(slot, self.text[start:stop]))
                    starts.append(start)
                    ends.append(stop)
                    owners.append(owner)
            first = bounds[-1]
        self.keys, self.starts, self.ends, self.owners = self._sorted(keys, starts, ends, owners)

    def _slot(self, words: list[bytes], end: int) -> int:
        return hash(tuple(words[end - self.block : end])) & self.mask

    def _sorted(self, *columns: array) -> list[array]:
        """The windows by key and item, without those that an item repeats."""
        keys, starts, ends, owners = (np.frombuffer(column, np.int64) for column in columns)
        order = np.lexsort((owners, keys))
        keys, starts, ends, owners = keys[order], starts[order], ends[order], owners[order]
        keep = np.ones(len(keys), bool)
        for i in np.flatnonzero((keys[1:] == keys[:-1]) & (owners[1:] == owners[:-1])).tolist():
            keep[i + 1] = self.text[starts[i] : ends[i]] != self.text[starts[i + 1] : ends[i + 1]]
        return [array("q", column[keep].tobytes()) for column in (keys, starts, ends, owners)]

    def _equal(self, key: int, window: bytes) -> Iterator[int]:
        """Numbers of the items that hold ``window``."""
        at = bisect_left(self.keys, key)
        while at < len(self.keys) and self.keys[at] == key:
            if self.text[self.starts[at] : self.ends[at]] == window:
                yield self.owners[at]
            at += 1

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Start and end of every occurrence in ``words``, and the ids of the items that hold one of them."""
        size, block, shift, mask = self.size, self.block, self.shift, self.mask
        ranges, found, end, stop = [], {}, size, len(words)
        while end <= stop:
            slot = hash(tuple(words[end - block : end])) & mask
            if step := shift[slot]:
                end += step
                continue
            window = b" ".join(words[end - size : end])
            key = _bucket_key(slot, window)
            if window in found or next(self._equal(key, window), None) is not None:
                ranges.append((end - size, end))
                found[window] = key
            end += 1
        return ranges, {self.ids[owner] for window, key in found.items() for owner in self._equal(key, window)}


def _bucket_key(slot: int, window: bytes) -> int:
    """The slot of a window's last block, followed by 39 bits of the window's own hash."""
    return slot << 39 | hash(window) & (1 << 39) - 1


@lru_cache(maxsize=1)
def window_tables(items: tuple[tuple[object, bytes], ...], window_words: int) -> list[WindowTable]:
    """Tables of the windows of ``(item id, text)`` pairs, one table per window length.

    The newest tables stay in memory, so a Python worker builds them once for all its tasks.
    """
    by_size = defaultdict(list)
    for item, text in items:
        words = words_of(text)
        by_size[min(window_words, len(words))].append((item, b" ".join(words)))
    return [WindowTable(size, found) for size, found in by_size.items() if size]


def test_passages(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Which words of which documents lie in a passage of which test items.

    A passage is ``window_words`` consecutive words of an item, or a shorter item as a
    whole. Returns per row of ``docs``: ``id``, ``text_hash``, ``n_words``, ``hits`` (word
    ranges ``start``, ``end`` that passages cover, merged and in order) and ``items`` (ids
    of the items with a passage there, as sorted strings). Null and empty texts have no
    words; passages of items without an id are found, but not listed. Repeated rows are each returned; other columns are
    ignored. Test items reach the tasks in blocks of about ``block_bytes`` of text. Each block is a
    pass over the documents whose result is stored before the next block is read.
    """
    named = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_of(text_col)).alias("text_hash"),
        text_of(text_col).cast("binary").alias("text"),
    )
    first, *more = (
        stored(part.where("size(hits) > 0"), "passages") if number else part
        for number, part in enumerate(
            named.select("id", "text_hash", find("text").alias("found")).select("id", "text_hash", "found.*")
            for find in _finders(items, window_words, item_id_col, item_text_col, block_bytes)
        )
    )
    if not more:
        return first
    more = reduce(DataFrame.unionByName, more)
    more = more.groupBy("id", "text_hash").agg(
        F.flatten(F.collect_set("hits")).alias("more_hits"),
        F.flatten(F.collect_set("items")).alias("more_items"),
    )
    same = first["id"].eqNullSafe(more["id"]) & (first["text_hash"] == more["text_hash"])
    merged = first.join(more, same, "left").select(
        first["id"],
        first["text_hash"],
        "n_words",
        F.when(F.col("more_hits").isNull(), F.col("hits")).otherwise(F.concat("hits", "more_hits")).alias("hits"),
        F.when(F.col("more_items").isNull(), F.col("items"))
        .otherwise(F.array_sort(F.array_union("items", "more_items")))
        .alias("items"),
    )
    merge = F.arrow_udf(_merged_hits, "array<struct<start:int,end:int>>")
    return merged.withColumn("hits", merge("hits"))


def _finders(items: DataFrame, window_words: int, id_col: str, text_col: str, block_bytes: int) -> Iterator[Callable]:
    """A search function over a UTF-8 text column for each block of the test items."""
    tests = items.select(
        F.col(id_col).cast("string").alias("item"), text_of(text_col).cast("binary").alias("text")
    )
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    block_no = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = tests.where(block_no == block).collect()
        yield _finder(tuple((row["item"], bytes(row["text"])) for row in rows), window_words)


_RANGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _finder(items: tuple[tuple[str, bytes], ...], window_words: int) -> Callable:
    """Arrow function from texts to ``n_words``, ``hits`` and ``items``."""

    @F.arrow_udf("n_words long, hits array<struct<start:int,end:int>>, items array<string>")
    def find(texts: pa.Array) -> pa.Array:
        tables = window_tables(items, window_words)
        counts, ranges, names = [], [], []
        for text in texts:
            words = words_of(text.as_py())
            found = [table.search(words) for table in tables]
            counts.append(len(words))
            ranges.append(merged_ranges([at for places, _ in found for at in places]))
            names.append(sorted(set().union(*(ids for _, ids in found)) - {None}))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ranges, _RANGES), pa.array(names, pa.list_(pa.string()))],
            names=["n_words", "hits", "items"],
        )

    return find.asNondeterministic()  # so that the optimizer never runs it twice


def _merged_hits(hits: pa.Array) -> pa.Array:
    return pa.array([merged_ranges([(h["start"], h["end"]) for h in row]) for row in hits.to_pylist()], _RANGES)


def merged_ranges(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching ranges as one each, in order."""
    merged: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` without the rows that hold a passage of a test item, all columns as they are.

    Null and empty texts hold none and stay, repeated rows stay or go together, and without documents or
    test items nothing changes. Nothing is shuffled. Each further block of test items is a further pass over what is left.
    """
    for i, find in enumerate(_finders(items, window_words, item_id_col, item_text_col, block_bytes)):
        docs = stored(docs, "partly-clean") if i else docs
        row = docs.select(F.struct("*").alias("row"), find(text_of(text_col).cast("binary")).alias("found"))
        docs = row.where("size(found.hits) = 0").select("row.*")
    return docs
