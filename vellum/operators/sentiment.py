"""Lexicon-based polarity and subjectivity of catalogue text.

Words are maximal runs of letters in any script, lower-cased.  A word in
the lexicon is a hit.  An intensifier or diminisher directly before a hit
scales its polarity (capped to [-1, 1]); a negation one word before it, or
two words before with a modifier between, flips the sign.  Polarity and
subjectivity are the means over hits; no hit scores 0, NULL or blank text
scores NULL.  The word lists are joined to the exploded words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vellum.operators.common import non_blank, unique_works

LETTER_RUN = r"\p{L}+"
SCALING = ("intensifier", "diminisher")


def letter_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), 0)


def in_context(words: Column, field: str) -> Column:
    """Each word with the one and two words before it and the name of its field."""
    none = F.array(F.lit(None).cast("string"))
    length = F.greatest(F.size(words), F.lit(1))
    return F.arrays_zip(F.array_repeat(F.lit(field), length).alias("field"), words.alias("word"),
                        F.slice(F.concat(none, words), 1, length).alias("before"),
                        F.slice(F.concat(none, none, words), 1, length).alias("before2"))


def sentiment_scores(works: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                     fields=("title", "description")) -> DataFrame:
    """``(id, <field>_polarity, <field>_subjectivity, ...)`` per distinct work."""
    no_words = F.array().cast("array<string>")
    staged = unique_works(works, *fields).select(
        "id", *[F.coalesce(non_blank(F.col(f)), F.lit(False)).alias(f"_has_{f}") for f in fields],
        *[F.coalesce(letter_words(F.col(f)), no_words).alias(f"_words_{f}") for f in fields])
    present = [f"_has_{f}" for f in fields]
    words = staged.select("id", *present, F.concat(*[in_context(F.col(f"_words_{f}"), f) for f in fields]).alias("_w"))
    words = words.select("id", *present, F.inline_outer("_w"))

    before = modifiers.select(F.col("word").alias("before"), F.col("kind").alias("kind"), "factor")
    before2 = modifiers.select(F.col("word").alias("before2"), F.col("kind").alias("kind2"))
    hits = (words.join(lexicon.select("word", "polarity", "subjectivity"), "word", "left")
            .join(before, "before", "left").join(before2, "before2", "left"))
    scaling = F.col("kind").isin(*SCALING)
    scaled = F.coalesce(F.when(scaling, F.col("polarity") * F.col("factor")), F.col("polarity"))
    capped = F.when(F.col("polarity").isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), scaled)))
    negated = (F.col("kind") == "negation") | (scaling & (F.col("kind2") == "negation"))
    hits = hits.select("id", *present, "field", "subjectivity",
                       F.when(F.coalesce(negated, F.lit(False)), -capped).otherwise(capped).alias("polarity"))

    measures = [(f, m) for f in fields for m in ("polarity", "subjectivity")]
    means = hits.groupBy("id").agg(
        *[F.max(p).alias(p) for p in present],
        *[F.avg(F.when(F.col("field") == f, F.col(m))).alias(f"{f}_{m}") for f, m in measures])
    return means.select("id", *[F.when(F.col(f"_has_{f}"), F.coalesce(f"{f}_{m}", F.lit(0.0))).alias(f"{f}_{m}")
                                for f, m in measures])
