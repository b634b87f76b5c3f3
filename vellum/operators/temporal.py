"""Years, decades and centuries mentioned in catalogue text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from vellum.functions.patterns import TEMPORAL, matches_with_offsets
from vellum.operators import stats
from vellum.operators.common import ranked

# Parts of a free-text date that name a time: a century from the 1st to the 21st, a decade or a year.
DATE_PART = (r"(?i)(?<![\p{L}\p{Nd}])(?:(?:2[01]|1[0-9]|[1-9])(?:st|nd|rd|th)(?U:\s+)century"
             r"|(?:1[0-9]|20)[0-9]0s|(?:1[0-9]|20)[0-9]{2})(?![\p{L}\p{Nd}])")

TEXT_FIELDS = ("title", "description", "note_contents")


def kind_of(value) -> F.Column:
    return (F.when(value.endswith("century"), F.lit("century"))
            .when(value.endswith("s"), F.lit("decade")).otherwise(F.lit("year")))


def temporal_references(flat: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """``(id, field, kind, start, value)`` for every year, decade and century occurrence.

    Matching is case-sensitive and at word boundaries of any script; a decade
    such as 1850s is not also a year, and 2100 or 19st century are nothing.
    """
    texts = flat.select("id", F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])))
    rows = texts.select("id", "field", F.explode(matches_with_offsets(F.col("text"), TEMPORAL)).alias("m"))
    return rows.select("id", "field", kind_of(F.col("m.text")).alias("kind"),
                       F.col("m.start").cast("int").alias("start"), F.col("m.text").alias("value"))


def top_temporal_references(refs: DataFrame, limits=(("year", 10), ("decade", 5), ("century", 5))) -> DataFrame:
    """``(kind, rank, value, occurrences)``: most mentioned values of each kind."""
    counts = refs.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    top = ranked(counts, [F.desc("occurrences"), F.asc("value")], max(k for _, k in limits), ["kind"])
    keep = reduce(lambda a, b: a | b, [(F.col("kind") == kind) & (F.col("rank") <= k) for kind, k in limits])
    return top.where(keep).select("kind", F.col("rank").cast("int"), "value", "occurrences")


def year_distribution(refs: DataFrame, width: float = 20.0) -> DataFrame:
    """Histogram of mentioned years in ``max(1, floor(range / width))`` equal bins."""
    years = refs.where(F.col("kind") == "year").select(F.col("value").cast("int").alias("year"))
    return stats.histogram(years, "year", min_width=width)


def _years(part) -> F.Column:
    """First and last year of one part of a date."""
    number = F.regexp_extract(part, "^[0-9]+", 0).cast("int")
    span = F.when(F.lower(part).endswith("century"), 100).when(F.lower(part).endswith("s"), 10).otherwise(1)
    first = F.when(span == 100, (number - 1) * 100).otherwise(number)
    return F.struct(first.alias("first"), (first + span - 1).alias("last"))


def production_date_ranges(works: DataFrame) -> DataFrame:
    """``(id, event, pos, label, from_year, to_year)`` per production date that has a label.

    The range runs from the earliest to the latest year that any part of the label
    names; labels that name no time, such as 'n.d.', have a NULL range.
    """
    events = works.select("id", F.posexplode("production.dates").alias("event", "dates"))
    dates = (events.select("id", "event", F.posexplode("dates.label").alias("pos", "label")).where("label IS NOT NULL")
             .distinct())
    years = F.transform(F.regexp_extract_all("label", F.lit(DATE_PART), 0), _years)
    return (dates.withColumn("years", years)
            .select("id", "event", "pos", "label", F.array_min("years.first").alias("from_year"),
                    F.array_max("years.last").alias("to_year")))
