"""Serials that continue one another under new titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vellum.operators.components import components
from vellum.sources.intermediate import saved


def title_histories(works: DataFrame, relations=("precededBy", "succeededBy")) -> DataFrame:
    """``(id, history_id, members, in_catalogue)`` for every id with a predecessor or successor link.

    A history holds all ids that a chain of links joins, in either direction and
    through works the catalogue lacks; its id is the least of theirs.  A work linked
    only to itself is a history of one.
    """
    none = F.array().cast("array<string>")
    linked = F.concat(*[F.coalesce(F.col(f"{r}.id"), none) for r in relations])
    links = saved(works.select(F.col("id").alias("a"), F.explode(linked).alias("b")).where("b IS NOT NULL").distinct(),
                  "title-links")
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    roots = components(links).withColumnRenamed("node", "id")
    found = ids.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("history_id"))
    members = found.groupBy("history_id").agg(F.count("*").alias("members"))
    held = works.select("id", F.lit(True).alias("held")).distinct()
    return (found.join(members, "history_id").join(held, "id", "left")
            .select("id", "history_id", "members", F.coalesce("held", F.lit(False)).alias("in_catalogue")))
