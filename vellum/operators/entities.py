"""Named entities from a gazetteer, plus dates and numbers from fixed patterns.

Each word of a text is joined with the words that begin some phrase.  Where one does, the
text from there on is cut to the lengths of those phrases and joined with the gazetteer.
Both joins carry a word or a phrase, not the text, and Spark broadcasts a gazetteer that
is small enough.  Mentions lying inside a longer mention of the same text are dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from vellum.functions.patterns import DATES_AND_NUMBERS, WORD_CHAR, WORD_RUN, YEAR, matches_with_offsets
from vellum.operators.common import ranked, spread

MIN_CHARS = 50
MAX_CHARS = 10_000
MENTION = "struct<start:int,end:int,text:string,label:string>"


def phrase_mentions(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``(id, field, start, text, label)`` of every gazetteer phrase in the texts that starts and ends with a whole word.

    A phrase with several labels gives a row for each.
    """
    phrases = gazetteer.where(F.regexp_like("phrase", F.lit(rf"(?s)^{WORD_CHAR}(.*{WORD_CHAR})?$"))).select(
        F.col("phrase").alias("text"), "label").distinct()
    size = F.length("text")
    longest = phrases.agg(F.coalesce(F.max(size), F.lit(0))).first()[0]
    beginnings = phrases.groupBy(F.regexp_extract("text", WORD_RUN, 0).alias("word")).agg(F.collect_set(size).alias("sizes"))

    def ahead(word: Column) -> Column:
        return F.struct(word["start"].alias("start"), word["text"].alias("word"),
                        F.substring(F.col("text"), word["start"] + 1, F.lit(longest + 1)).alias("ahead"))

    words = texts.select("id", "field", F.inline(F.transform(matches_with_offsets(F.col("text"), WORD_RUN), ahead)))
    found = words.join(beginnings, "word").select("id", "field", "start", "ahead", F.explode("sizes").alias("size"))
    ends = (F.length("ahead") >= F.col("size")) & ~F.regexp_like(F.substring(F.col("ahead"), F.col("size") + 1, F.lit(1)), F.lit(WORD_CHAR))
    return (found.where(ends).select("id", "field", "start", F.substring(F.col("ahead"), F.lit(1), F.col("size")).alias("text"))
            .join(phrases, "text").select("id", "field", "start", "text", "label"))


def pattern_mentions(text: Column) -> Column:
    """Dates (years, decades, centuries) labelled DATE and other digit runs labelled CARDINAL."""
    found = matches_with_offsets(text, DATES_AND_NUMBERS)
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + F.length(m["text"])).alias("end"), m["text"].alias("text"),
        F.when(F.regexp_like(m["text"], F.lit(r"^[0-9]+$")) & ~F.regexp_like(m["text"], F.lit(f"^{YEAR}$")),
               F.lit("CARDINAL")).otherwise(F.lit("DATE")).alias("label")))


def outermost(mentions: Column) -> Column:
    """Drop mentions lying inside a longer mention of the same text."""
    return F.filter(mentions, lambda m: ~F.exists(mentions, lambda o: (o["start"] <= m["start"])
                                                  & (o["end"] >= m["end"])
                                                  & ((o["end"] - o["start"]) > (m["end"] - m["start"]))))


def entity_texts(works: DataFrame, fields=("title", "description"),
                 min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS) -> DataFrame:
    """``(id, field, text)``: texts longer than ``min_chars``, cut to ``max_chars``, per distinct work."""
    works = spread(works.select("id", *fields))
    parts = [works.where(F.length(f) > min_chars)
             .select("id", F.lit(f).alias("field"), F.substring(f, 1, max_chars).alias("text")) for f in fields]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["id", "field"])


def extract_entities(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``(id, field, start, text, label)`` per mention that no longer mention contains."""
    mention = F.struct("start", (F.col("start") + F.length("text")).alias("end"), "text", "label")
    named = phrase_mentions(texts, gazetteer).select("id", "field", mention.cast(MENTION).alias("m"))
    patterned = texts.select("id", "field", F.explode(pattern_mentions(F.col("text")).cast(f"array<{MENTION}>")).alias("m"))
    per_text = named.unionByName(patterned).groupBy("id", "field").agg(F.collect_list("m").alias("ms"))
    rows = per_text.select("id", "field", F.explode(outermost(F.col("ms"))).alias("m"))
    return rows.select("id", "field", F.col("m.start").cast("int").alias("start"), "m.text", "m.label")


def entity_type_counts(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("field", "label").agg(F.count(F.lit(1)).alias("mentions"))


def top_entities(mentions: DataFrame, k: int = 5) -> DataFrame:
    counts = mentions.groupBy("label", "text").agg(F.count(F.lit(1)).alias("mentions"))
    top = ranked(counts, [F.desc("mentions"), F.asc("text")], k, ["label"])
    return top.select("label", F.col("rank").cast("int"), "text", "mentions")
