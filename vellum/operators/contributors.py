"""Contributor counts per work type."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vellum.operators.common import ranked


def top_contributors_per_work_type(works: DataFrame, k: int = 5) -> DataFrame:
    """``(work_type, rank, agent_label, mentions)``: most frequent agent labels per work type."""
    # Exploding the label array (not the contributor structs) lets the scan read one leaf.
    rows = (works.where(F.col("workType.label").isNotNull())
            .select("id", F.col("workType.label").alias("work_type"),
                    F.posexplode("contributors.agent.label").alias("pos", "agent_label"))
            .where(F.col("agent_label").isNotNull())
            .dropDuplicates(["id", "pos"]))
    counts = rows.groupBy("work_type", "agent_label").agg(F.count(F.lit(1)).alias("mentions"))
    top = ranked(counts, [F.desc("mentions"), F.asc("agent_label")], k, ["work_type"])
    return top.select("work_type", F.col("rank").cast("int"), "agent_label", "mentions")


def approx_distinct_agents(works: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(work_type_id, works, agents)``: exact works and a HyperLogLog++ estimate of distinct agents.

    The sketch has a fixed size set by ``rsd`` (relative standard deviation),
    so memory does not grow with the number of agents.
    """
    rows = works.select("id", F.col("workType.id").alias("work_type_id"),
                        F.explode_outer("contributors.agent.id").alias("agent"))
    return rows.groupBy("work_type_id").agg(F.count_distinct("id").alias("works"),
                                            F.approx_count_distinct("agent", rsd).alias("agents"))
