"""Best-fit packing of tokenized documents into sequences of a fixed length.

Every partition packs its own pieces by best fit. Sequences that are nearly full are
done; each underfull one becomes a single item, and the items of several partitions
are packed again together, until one partition is left or merging no longer helps.
Only the fill of sequences moves between the steps, never tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripclock.llm.tables import text_of
from tripclock.plans.workspace import stored

#: Characters on which both tokenizer libraries are known to split alike.
_COMMON = regex.compile(r"[\n -~¡-¬®-ɏ‐-‧€]*+")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TASK_ITEMS = 200_000


@lru_cache(maxsize=1)
def _encoder(path: str):
    """Function from a text to its ids under the byte-level BPE tokenizer file at ``path``.

    The same merges run several times faster in the second library; texts with an added
    token, or with characters outside the common ones, go to the tokenizer itself.
    """
    import json

    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(path)
    added = {t["content"] for t in json.loads(exact.to_str())["added_tokens"]}
    to_byte = _byte_letters()
    ranks = {
        bytes(to_byte[c] for c in token): i
        for token, i in exact.get_vocab(with_added_tokens=True).items()
        if token not in added
    }
    fast = tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if _COMMON.fullmatch(text) and not any(token in text for token in added):
            return fast.encode_ordinary(text)
        return exact.encode(text, add_special_tokens=False).ids

    return encode


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    length: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents as pieces of at most ``length`` tokens: ``id``, ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers, the
    document's last one followed by ``end_id``. A document that is too long is cut so that
    all its pieces but the first are full. Null texts count as empty.
    """
    named = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    schema = named.drop("text").schema.add("piece", "integer").add("start", "long").add("length", "long")
    schema = schema.add("ids", "binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                source, rows = [], []
                for i, text in enumerate(part.column(1)):
                    ids = np.array([*encode(text.as_py()), end_id], "<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        source.append(i)
                        rows.append((piece, a, b - a, ids[a:b].tobytes()))
                piece, start, size, ids = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(source, pa.int32())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(size, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["id", "piece", "start", "length", "ids"],
                )

    return named.mapInArrow(read, schema)


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, largest first: each item's bin and offset, and each bin's fill."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set while a bin with room r exists
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            chosen, room = len(fills), length
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fills, np.int64)


def _packed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Pack each bounded run of a task's rows: the rows, their bins and offsets, and the bins' fills."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _TASK_ITEMS:
            rows = pa.Table.from_batches(held)
            yield rows, *best_fit(rows["length"].to_numpy(), length)
            held = []
    if sum(b.num_rows for b in held):
        rows = pa.Table.from_batches(held)
        yield rows, *best_fit(rows["length"].to_numpy(), length)


def pack_pieces(pieces: DataFrame, length: int = 1024, nearly_full: int = 8, fan_in: int = 8) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``length`` as best fit finds.

    ``pieces`` needs a column ``length`` of 1 to ``length``; all its columns but ``bin``, ``fill``
    and the two results are kept. A sequence with at most ``nearly_full`` tokens of
    room is done; of the others, ``fan_in`` partitions are merged at a time.
    An empty table gives no rows.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "bin", "fill")]
    pieces = pieces.select(*kept)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 40
        for rows, bins, offsets, fills in _packed(batches, length):
            for name, values in (("bin", made + bins), ("offset", offsets), ("fill", fills[bins])):
                rows = rows.append_column(name, pa.array(values))
            made += len(fills)
            yield from rows.to_batches(max_chunksize=10_000)

    schema = StructType([*pieces.schema.fields]).add("bin", "long").add("offset", "long").add("fill", "long")
    local = stored(pieces.mapInArrow(pack, schema), "packed")
    bins = local.where(F.col("fill") < length - nearly_full).select("bin", F.col("fill").alias("length"))
    open_bins = stored(bins.distinct(), "open-sequences")
    moves = None
    parts = max(1, -(-local.select(F.shiftright("bin", 40)).distinct().count() // fan_in))
    left = open_bins.count()
    while left > 1:
        parts = max(parts, -(-left // _TASK_ITEMS))
        step = _merge_step(open_bins, parts, length)
        moves = step if moves is None else _followed(moves, step)
        underfull = step.where(F.col("fill") < length - nearly_full)
        open_bins = stored(
            underfull.select(F.col("to").alias("bin"), F.col("fill").alias("length")).distinct(), "open-sequences"
        )
        before, left = left, open_bins.count()
        if parts == 1 or left > 0.98 * before and parts <= -(-left // _TASK_ITEMS):
            break
        parts = max(1, -(-parts // fan_in))
    if moves is None:
        return local.select(*kept, F.col("bin").alias("sequence_id"), "offset")
    moved = moves.select("bin", "to", "shift")
    return local.join(moved, "bin", "left").select(
        *kept,
        F.coalesce("to", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _merge_step(bins: DataFrame, parts: int, length: int) -> DataFrame:
    """Pack underfull sequences as items: ``bin`` goes to sequence ``to`` at ``shift``.

    The merged sequence keeps the name of its first member, so names stay unique.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, into, offsets, fills in _packed(batches, length):
            name, first = rows["name"].to_numpy(), offsets == 0
            names = np.empty(len(fills), np.int64)
            names[into[first]] = name[first]
            columns = {"bin": name, "to": names[into], "shift": offsets, "fill": fills[into]}
            yield from pa.table(columns).to_batches(max_chunksize=10_000)

    named = bins.select(F.col("bin").alias("name"), "length")
    spread = named.repartition(parts, "name") if parts > 1 else named.coalesce(1)
    return stored(spread.mapInArrow(merge, "bin long, to long, shift long, fill long"), "merged-sequences")


def _followed(moves: DataFrame, step: DataFrame) -> DataFrame:
    """Earlier moves continued by a later step."""
    later = step.selectExpr("bin AS to", "to AS then", "shift AS more", "fill AS now")
    return stored(
        moves.join(later, "to", "left").select(
            "bin",
            F.coalesce("then", "to").alias("to"),
            (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"),
            F.coalesce("now", "fill").alias("fill"),
        ),
        "sequence-moves",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token sequences: ``sequence_id`` and its ``ids`` in order (at most one sequence length)."""
    placed = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(placed.alias("placed")).select(
        "sequence_id",
        F.aggregate("placed", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"),
    )


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
