"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vellum.sources.intermediate import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the ``(a, b)`` links that is not itself the least of its component.

    Alternates the large-star and small-star steps: each node's larger neighbours,
    then its smaller ones, are linked to the least node it knows.  The number of
    rounds grows with the logarithm of the longest chain.  Each round is stored, so
    the plan stays short and a lost executor costs one round.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node")
                 .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")))
        edges = saved(small.where("node <> root").distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, to see whether a round changed anything."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")),
                    F.sum(F.xxhash64("root", "node") % 1_000_003)).first()
    return tuple(row)
