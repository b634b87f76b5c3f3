"""What a concept page shows: a person, organisation, subject or genre and the works that name it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vellum.operators.common import non_blank, ranked


def _mentions(place: str, concepts: Column) -> Column:
    return F.transform(concepts, lambda c: F.struct(
        F.lit(place).alias("place"), c["id"].alias("concept_id"), c["label"].alias("label"),
        c["identifiers"]["value"].alias("identifiers")))


def _inner(lists: Column) -> Column:
    return F.flatten(F.filter(lists, lambda inner: inner.isNotNull()))


def concept_mentions(works: DataFrame) -> DataFrame:
    """``(id, place, concept_id, label, identifiers)``: concepts named ``by``, ``about`` or as ``genre``."""
    places = {"by": F.col("contributors.agent"), "about": _inner(F.col("subjects.concepts")),
              "genre": _inner(F.col("genres.concepts"))}
    found = [F.coalesce(_mentions(place, concepts), F.array()) for place, concepts in places.items()]
    return (works.select("id", F.inline(F.concat(*found))).where("concept_id IS NOT NULL").distinct())


def related_concepts(mentions: DataFrame, k: int = 10) -> DataFrame:
    """``(concept_id, related)``: up to ``k`` other concepts that share the most works, most first."""
    named = mentions.select("id", "concept_id").distinct()
    pairs = (named.join(named.withColumnRenamed("concept_id", "other"), "id").where("concept_id <> other")
             .groupBy("concept_id", "other").agg(F.count("*").alias("shared")))
    best = ranked(pairs, [F.desc("shared"), F.asc("other")], k, ["concept_id"])
    return best.groupBy("concept_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "other")))["other"].alias("related"))


def concept_pages(works: DataFrame) -> DataFrame:
    """One row per concept id: label, identifiers, works by place and related concepts.

    The label is the one under which most works name the concept, ties by byte order.
    Each count first reduces to one row per concept and work, so a concept that a
    large share of works name is summed from partial counts.
    """
    mentions = concept_mentions(works)
    places = mentions.select("id", "place", "concept_id").distinct()
    counts = places.groupBy("concept_id").agg(
        *[F.count_if(F.col("place") == place).alias(f"works_{place}") for place in ("by", "about", "genre")])
    labels = (mentions.where(non_blank(F.col("label"))).select("id", "concept_id", "label").distinct()
              .groupBy("concept_id", "label").agg(F.count("*").alias("n"))
              .groupBy("concept_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "label"))["label"].alias("label")))
    values = (mentions.select("concept_id", F.explode("identifiers").alias("value"))
              .groupBy("concept_id").agg(F.array_sort(F.collect_set("value")).alias("identifiers")))
    none = F.array().cast("array<string>")
    return (counts.join(labels, "concept_id", "left").join(values, "concept_id", "left")
            .join(related_concepts(mentions), "concept_id", "left")
            .select("concept_id", "label", F.coalesce("identifiers", none).alias("identifiers"),
                    "works_by", "works_about", "works_genre", F.coalesce("related", none).alias("related")))
