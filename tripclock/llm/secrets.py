"""Credentials in text, told from copied examples by who else has them.

Candidates come from patterns. A credential belongs to one owner; an example from a manual
turns up with many. So the hashes of all candidates are counted over the whole corpus by
distinct owners and repositories, and only those that few of both have count as live.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.llm.tables import text_of
from tripclock.plans.workspace import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_IS_HEX = bytes(49 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_IS_TOKEN = bytes(49 if chr(b).isascii() and (chr(b).isalnum() or chr(b) in "+/_-") else 32 for b in range(256))


def _bits(value: str) -> float:
    """Bits of entropy per character."""
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values())


def candidates(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and secret value of every candidate, positions in characters."""
    lower, raw = text.lower(), text.encode("utf-8", "replace")
    taken = []
    if any(name in lower for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                taken.append((m.start(), m.end()))
                yield "assign", m.start(), m.end(), m[2]
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if m.end() - m.start() >= 16:
                taken.append(m.span())
                yield "access", *m.span(), m[0]
    if b"1" * 32 in raw.translate(_IS_HEX):
        for m in _HEX.finditer(text):
            taken.append(m.span())
            yield "hex", *m.span(), m[0]
    if b"1" * 20 in raw.translate(_IS_TOKEN):
        taken.sort()
        ends = list(accumulate((end for _, end in taken), max))  # how far the spans up to each one reach
        for m in _RANDOM.finditer(text):
            value = m[0]
            mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
            before = bisect_left(taken, (m.end(), 0))
            free = not before or ends[before - 1] <= m.start()
            if mixed and free and _bits(value) >= 3.5:
                yield "random", *m.span(), value


_SPANS = "array<struct<start:int,kind:int,end:int,value:binary>>"
_SPAN_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())])
)


def _find(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        found = sorted((start, KINDS.index(kind), end, value) for kind, start, end, value in candidates(text.as_py()))
        rows.append([{"start": a, "kind": k, "end": b, "value": v.encode()} for a, k, b, v in found])
    return pa.array(rows, _SPAN_TYPE)


def find_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    most_owners: int = 2,
    most_repositories: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Candidate secrets of every row and whether their value looks live.

    Returns ``id`` and ``spans``, an array in text order of ``start``, ``kind`` (place in ``KINDS``),
    ``end``, ``owners`` and ``repositories`` (how many distinct ones have the value) and ``live`` (at
    most ``most_owners`` owners and ``most_repositories`` repositories have it). Values themselves are only kept as hashes. Null texts count as empty;
    a null owner or repository counts as one of its own. Repeated rows are each returned,
    other columns are ignored, and an empty table gives no rows.
    """
    find = F.arrow_udf(_find, _SPANS).asNondeterministic()  # so that the optimizer never runs it twice
    found = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col(id_col).alias("id"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(owner, repository).alias("repository"),
        find(text_of(text_col)).alias("spans"),
    )
    hashed = F.transform(
        "spans",
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.sha2(s["value"], 256).alias("value")),
    )
    rows = stored(found.withColumn("spans", hashed), "secret-candidates")
    each = rows.select("row_no", "owner", "repository", F.explode("spans").alias("span"))
    held = each.select(F.col("span.value").alias("value"), "owner", "repository").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = stored(
        by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")),
        "secret-owners",
    )
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = (
        each.select("row_no", "span.*")
        .join(spread, "value")
        .groupBy("row_no")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("start", "kind", "end", "owners", "repositories", live.alias("live"))
                )
            ).alias("judged")
        )
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,owners:bigint,repositories:bigint,live:boolean>>")
    return rows.join(judged, "row_no", "left").select("id", F.coalesce("judged", none).alias("spans"))
