"""Byte-balanced shards through fixed virtual slots.

Every row hashes to one of thousands of slots, and a versioned map says which shard holds
which slot. Balancing looks at the bytes per slot only, and changing the number of shards
or evening out their sizes edits the map: the rows of an unmoved slot stay where they are.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripclock.llm.tables import text_of
from tripclock.plans.workspace import fresh_dir
from tripclock.plans.workspace import stored

#: Virtual slots; a slot should hold far fewer bytes than a shard.
SLOTS = 4096


def balanced_map(slot_bytes: list[int], shards: int, current: list[int] | None = None) -> list[int]:
    """Shard of every slot, with near equal bytes per shard.

    Without a ``current`` map the largest slots are placed first, each on the lightest shard.
    With one, slots move only from the heaviest to the lightest shard, and only
    while a move brings the two closer; a shard that is no longer there is emptied.
    """
    place = [s if s < shards else -1 for s in current] if current else [-1] * len(slot_bytes)
    loads = [0] * shards
    for slot, shard in enumerate(place):
        if shard >= 0:
            loads[shard] += slot_bytes[slot]
    light = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(light)
    for slot in sorted((i for i, s in enumerate(place) if s < 0), key=lambda i: -slot_bytes[i]):
        load, shard = heapq.heappop(light)
        place[slot] = shard
        loads[shard] = load + slot_bytes[slot]
        heapq.heappush(light, (loads[shard], shard))
    for _ in range(len(place)):
        heavy, least = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[heavy] - loads[least]
        fitting = [i for i, s in enumerate(place) if s == heavy and 0 < slot_bytes[i] < gap]
        if not fitting:
            break
        slot = min(fitting, key=lambda i: abs(gap - 2 * slot_bytes[i]))
        place[slot] = least
        loads[heavy] -= slot_bytes[slot]
        loads[least] += slot_bytes[slot]
    return place


def write_slot_map(spark: SparkSession, place: list[int], path: str, version: int) -> None:
    """Store a slot-to-shard map as one version of the map table at ``path``."""
    rows = spark.range(1).select(
        F.posexplode(F.from_json(F.lit(json.dumps(place)), "array<int>")).alias("virtual_slot", "shard")
    )
    rows.coalesce(1).write.parquet(f"{path.rstrip('/')}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``virtual_slot`` and ``shard`` of one version of the map, the newest by default."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("virtual_slot", "shard")


def sized_slots(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32`` and ``virtual_slot`` of every row."""
    text = text_of(text_col)
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col))
    return docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    slots: int = SLOTS,
    map_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The shard of every row of ``docs`` and its place there, with near equal bytes per shard.

    Returns ``id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``place`` (0, 1, ... in each
    shard without gaps). The map is stored at ``map_path`` as its next version, edited from the
    newest one if there is any; without a path a new map is made. Null texts count as
    empty, rows without an id are placed by their text, repeated rows go to one shard, other
    columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    sized = stored(sized_slots(docs, slots, id_col, text_col), "sized-slots")
    totals = stored(
        sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "slot-totals"
    )
    found = {r["virtual_slot"]: r["bytes"] for r in totals.collect()}  # a row for each slot, whatever the input
    slot_bytes = [found.get(slot, 0) for slot in range(slots)]
    version, current = _newest_map(spark, map_path) if map_path else (0, None)
    path = map_path or fresh_dir(spark, "slot-map")
    write_slot_map(spark, balanced_map(slot_bytes, shards, current), path, version + 1)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        totals.join(read_slot_map(spark, path, version + 1), "virtual_slot")
        .withColumn("first_place", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .select("virtual_slot", "shard", "first_place")
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")
    return (
        sized.withColumn("nth", F.row_number().over(in_slot))
        .join(F.broadcast(starts), "virtual_slot")  # at most one row for each slot
        .select(
            "id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first_place") + F.col("nth") - 1).alias("place")
        )
    )


def _newest_map(spark: SparkSession, path: str) -> tuple[int, list[int] | None]:
    """Version and shards by slot of the newest stored map; version 0 if nothing is stored yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return 0, None
    version = spark.read.parquet(path).agg(F.max("version")).first()[0]
    rows = read_slot_map(spark, path, version).orderBy("virtual_slot").collect()
    return version, [r["shard"] for r in rows]
