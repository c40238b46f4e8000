"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.plans.workspace import stored


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every linked node.

    ``links`` has columns ``a`` and ``b``. In every step each node joins its first
    neighbour in an order drawn anew by hash, and links inside a merged node vanish; what is
    left shrinks by about a constant share whatever the nodes' own order, so the number of steps
    grows with the logarithm of the longest chain. Only aggregates by node are made, never
    a node's list of links.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a <> b").distinct(), "links")
    roots = stored(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct(), "roots")
    step = 0
    while not edges.isEmpty():
        step += 1
        first = F.min(F.struct(F.xxhash64("b", F.lit(step)), "b"))
        own = F.struct(F.xxhash64("a", F.lit(step)), F.col("a").alias("b"))
        near = stored(edges.groupBy("a").agg(F.least(first, own)["b"].alias("to")), "nearest")
        moved = near.select(F.col("a").alias("root"), "to")
        roots = stored(
            roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")),
            "roots",
        )
        edges = stored(
            edges.join(near, "a")
            .select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(near, "a")
            .select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    smallest = roots.groupBy("root").agg(F.min("node").alias("smallest"))
    return stored(roots.join(smallest, "root").select("node", F.col("smallest").alias("root")), "roots")
