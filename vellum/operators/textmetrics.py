"""Per-work length, count, complexity and overlap metrics of catalogue text.

Words here are whitespace words: pieces between Unicode white space (the
no-break space included), punctuation attached.  All metrics are array
expressions evaluated row by row inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vellum.functions.text import whitespace_words
from vellum.operators.common import non_blank, spread

# Prose fields of the flattened layout and their metric prefixes.
PROSE_FIELDS = {"title": "title", "description": "description",
                "physicalDescription": "physical_desc", "note_contents": "notes"}
# Label-list fields of the flattened layout and their metric names.
LIST_FIELDS = {"subject_labels": ("subjects_length", "subject_count"),
               "genre_labels": ("genres_length", "genre_count"),
               "contributor_names": ("contributors_length", "contributor_count")}

STATS_COLUMNS = ["title_length", "title_word_count", "description_length", "description_word_count",
                 "physical_desc_length", "physical_desc_word_count", "notes_length", "notes_word_count",
                 "subjects_length", "genres_length", "contributors_length", "subject_count", "genre_count",
                 "contributor_count"]
COMPLEXITY_COLUMNS = [f"{p}_{m}" for p in PROSE_FIELDS.values() for m in ("avg_word_length", "lexical_diversity")]
JOINED_COLUMNS = [f"{p}_{m}" for p in PROSE_FIELDS.values()
                  for m in ("length", "word_count", "avg_word_length", "lexical_diversity")]


def word_count(text: Column) -> Column:
    return F.when(text.isNotNull(), F.size(whitespace_words(text))).cast("int")


def entry_count(text: Column, sep: str = ";") -> Column:
    """Pieces of ``text`` split on ``sep`` that are not blank; '' gives 0."""
    return F.size(F.filter(F.split(text, sep, -1), non_blank)).cast("int")


def avg_word_length(text: Column) -> Column:
    """Mean character length of the whitespace words; NULL for NULL or blank text."""
    words = whitespace_words(text)
    total = F.aggregate(words, F.lit(0).cast("bigint"), lambda acc, w: acc + F.length(w))
    return F.try_divide(total.cast("double"), F.size(words))


def lexical_diversity(text: Column) -> Column:
    """Distinct lower-cased words over all words; NULL for NULL or blank text."""
    words = whitespace_words(text)
    distinct = F.size(F.array_distinct(F.transform(words, F.lower)))
    return F.try_divide(distinct.cast("double"), F.size(words))


def _stats_cols() -> list[Column]:
    cols = {}
    for field, prefix in PROSE_FIELDS.items():
        cols[f"{prefix}_length"] = F.length(F.col(field)).cast("int")
        cols[f"{prefix}_word_count"] = word_count(F.col(field))
    for field, (length_name, count_name) in LIST_FIELDS.items():
        cols[length_name] = F.length(F.col(field)).cast("int")
        cols[count_name] = entry_count(F.col(field))
    return [cols[name].alias(name) for name in STATS_COLUMNS]


def _complexity_cols() -> dict[str, Column]:
    cols = {}
    for field, prefix in PROSE_FIELDS.items():
        cols[f"{prefix}_avg_word_length"] = avg_word_length(F.col(field))
        cols[f"{prefix}_lexical_diversity"] = lexical_diversity(F.col(field))
    return cols


def text_stats(flat: DataFrame) -> DataFrame:
    """Fourteen length and count metrics per flattened work."""
    return flat.select("id", *_stats_cols())


def text_complexity(flat: DataFrame) -> DataFrame:
    """Average word length and lexical diversity of the four prose fields."""
    cols = _complexity_cols()
    return flat.select("id", *[cols[c].alias(c) for c in COMPLEXITY_COLUMNS])


def joined_metrics(flat: DataFrame) -> DataFrame:
    """The sixteen prose metrics side by side, computed in one projection (no join needed)."""
    cols = _complexity_cols()
    for field, prefix in PROSE_FIELDS.items():
        cols[f"{prefix}_length"] = F.length(F.col(field)).cast("int")
        cols[f"{prefix}_word_count"] = word_count(F.col(field))
    return flat.select("id", *[cols[c].alias(c) for c in JOINED_COLUMNS])


def word_set(text: Column) -> Column:
    return F.array_distinct(F.transform(whitespace_words(text), F.lower))


def overlap(a: Column, b: Column) -> tuple[Column, Column]:
    """(similarity, uniqueness) of two texts' lower-cased word sets; NULL if either is NULL or blank."""
    sa, sb = word_set(a), word_set(b)
    present = non_blank(a) & non_blank(b)
    similarity = F.size(F.array_intersect(sa, sb)) / F.size(F.array_union(sa, sb))
    uniqueness = F.size(F.array_except(sb, sa)) / F.size(sb)
    return (F.when(present, similarity), F.when(present, uniqueness))


def field_overlap(works: DataFrame, pairs=(("title_desc", "title", "description"),
                                           ("desc_phys", "description", "physicalDescription"),
                                           ("title_phys", "title", "physicalDescription"))) -> DataFrame:
    cols = []
    for name, a, b in pairs:
        sim, uniq = overlap(F.col(a), F.col(b))
        cols += [sim.alias(f"{name}_similarity"), uniq.alias(f"{name}_uniqueness")]
    return spread(works.select("id", *{a for _, a, b in pairs} | {b for _, a, b in pairs})).select("id", *cols) \
        .dropDuplicates(["id"])
