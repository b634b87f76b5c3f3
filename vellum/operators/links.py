"""Links between catalogue records that lead nowhere or are not returned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

OPPOSITES = {"partOf": "parts", "parts": "partOf", "precededBy": "succeededBy", "succeededBy": "precededBy",
             "images": "source_work", "source_work": "images"}


def record_links(works: DataFrame, images: DataFrame) -> DataFrame:
    """``(source_id, link, target_id)``: the distinct links of works and images."""
    parts = [works.select(F.col("id").alias("source_id"), F.lit(link).alias("link"), F.explode(f"{link}.id").alias("target_id"))
             for link in OPPOSITES if link != "source_work"]
    parts.append(images.select(F.col("id").alias("source_id"), F.lit("source_work").alias("link"), F.col("source_work_id").alias("target_id")))
    return reduce(DataFrame.unionByName, parts).where("source_id is not null and target_id is not null").distinct()


def broken_links(works: DataFrame, images: DataFrame) -> DataFrame:
    """``(source_id, link, target_id, problem)`` of every link with a problem.

    'missing': no record has the target's id.  'one_sided': the target does not hold the opposite
    link back.  A link and its opposite meet in one group, and many links to one record are joined
    to its id alone.
    """
    links = record_links(works, images)
    opposite = F.create_map(*(F.lit(x) for pair in OPPOSITES.items() for x in pair))
    back = links.select(F.col("target_id").alias("source_id"), opposite[F.col("link")].alias("link"), F.col("source_id").alias("target_id"))
    one_sided = links.join(back, ["source_id", "link", "target_id"], "left_anti")
    ids = (works.select("id", F.lit(False).alias("is_image")).unionByName(images.select("id", F.lit(True).alias("is_image")))
           .distinct().select(F.col("id").alias("target_id"), "is_image", F.lit(True).alias("known")))
    # A link that is returned has a target, so only one-sided ones are looked up.
    found = one_sided.withColumn("is_image", F.col("link") == "images").join(ids, ["target_id", "is_image"], "left")
    return found.select("source_id", "link", "target_id", F.when(F.col("known"), "one_sided").otherwise("missing").alias("problem"))
