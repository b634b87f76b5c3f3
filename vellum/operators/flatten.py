"""Flatten nested catalogue records into text columns for text analysis.

Three layouts exist.  The full layout has sixteen columns with '' for missing
lists; the compact and labelled layouts keep NULL for missing or empty lists
and differ in how notes are rendered.  Lists join with '; ' in list order and
skip NULL entries.  Each layout is computed row by row before copies of a
work are dropped, so the deduplicating shuffle carries flat strings only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vellum.operators.common import spread

SEP = "; "


def _labels(col: str) -> Column:
    # A dot path into the list reads only the label leaf; NULL elements give NULL labels.
    return F.col(f"{col}.label")


def _or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def _listed(arr: Column, values: Column) -> Column:
    """``values`` joined with '; ' when ``arr`` has elements, else NULL ('' if every value is NULL).

    ``arr`` may be any projection of the list that keeps its length (a dot path
    such as ``subjects.label``), so the size test does not force a read of
    every field of the list.
    """
    return F.when(F.size(arr) > 0, F.array_join(values, SEP))


def contributor_name(c: Column) -> Column:
    """``label (first role)`` of a zipped (label, roles) element; the role defaults to
    'contributor', a NULL label gives NULL."""
    role = F.coalesce(F.get(c["roles"], 0)["label"], F.lit("contributor"))
    return F.concat(c["label"], F.lit(" ("), role, F.lit(")"))


def contributor_names() -> Column:
    """Each contributor as ``label (first role)``, read from the label and role leaves only."""
    zipped = F.arrays_zip(F.col("contributors.agent.label").alias("label"), F.col("contributors.roles").alias("roles"))
    return F.transform(zipped, contributor_name)


def flatten_text(works: DataFrame) -> DataFrame:
    """Sixteen text columns per work; the nine derived columns are '' when missing."""
    notes = F.transform(F.col("notes.contents"), lambda c: F.array_join(c, " "))
    flat = spread(works).select(
        "id", "title", "description", "physicalDescription", "lettering", "referenceNumber", "edition",
        _or_empty(F.array_join(contributor_names(), SEP)).alias("contributor_names"),
        _or_empty(F.array_join("alternativeTitles", SEP)).alias("alternative_titles"),
        _or_empty(F.array_join(_labels("subjects"), SEP)).alias("subject_labels"),
        _or_empty(F.array_join(_labels("genres"), SEP)).alias("genre_labels"),
        _or_empty(F.array_join(_labels("languages"), SEP)).alias("language_labels"),
        _or_empty(F.array_join(_labels("production"), SEP)).alias("production_info"),
        _or_empty(F.array_join(notes, SEP)).alias("note_contents"),
        _or_empty(F.col("workType.label")).alias("work_type"),
        _or_empty(F.array_join(_labels("availabilities"), SEP)).alias("availability_labels"),
    )
    return flat.dropDuplicates(["id"])


def flatten_text_compact(works: DataFrame) -> DataFrame:
    """Thirteen columns; every note paragraph is its own entry; empty lists are NULL."""
    paragraphs = F.flatten(F.filter(F.col("notes.contents"), lambda c: c.isNotNull()))
    agents = F.col("contributors.agent.label")
    flat = spread(works).select(
        "id", "title", "description", "physicalDescription", "referenceNumber", "lettering",
        _listed(F.col("alternativeTitles"), F.col("alternativeTitles")).alias("alternativeTitles"),
        _listed(F.col("notes.contents"), paragraphs).alias("note_contents"),
        _listed(_labels("subjects"), _labels("subjects")).alias("subject_labels"),
        _listed(_labels("genres"), _labels("genres")).alias("genre_labels"),
        _listed(agents, agents).alias("contributor_labels"),
        F.col("workType.label").alias("work_type"),
        "type",
    )
    return flat.dropDuplicates(["id"])


def flatten_text_labelled(works: DataFrame) -> DataFrame:
    """Fourteen columns; each note reads ``type label: paragraphs``; empty lists are NULL."""
    typed = F.arrays_zip(F.col("notes.noteType.label").alias("label"), F.col("notes.contents").alias("contents"))
    notes = F.transform(typed, lambda n: F.concat(n["label"], F.lit(": "), F.array_join(n["contents"], " ")))
    agents = F.col("contributors.agent.label")
    flat = spread(works).select(
        "id", "title", "description", "physicalDescription", "lettering", "referenceNumber",
        _listed(F.col("alternativeTitles"), F.col("alternativeTitles")).alias("alternativeTitles"),
        _listed(F.col("notes.contents"), notes).alias("notes"),
        _listed(_labels("subjects"), _labels("subjects")).alias("subjects"),
        _listed(_labels("genres"), _labels("genres")).alias("genres"),
        _listed(agents, agents).alias("contributors"),
        _listed(_labels("languages"), _labels("languages")).alias("languages"),
        _listed(_labels("production"), _labels("production")).alias("production"),
        F.col("workType.label").alias("workType"),
    )
    return flat.dropDuplicates(["id"])
