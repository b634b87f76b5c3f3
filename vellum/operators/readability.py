"""Readability formulas computed from counts of words, sentences, syllables and letters.

W counts whitespace pieces holding a letter or digit; S runs of '.', '!'
or '?' (at least 1); Y per word the vowel groups of its lower-cased a-z
letters, less one for a final 'e', at least 1; P words of three or more
syllables; C letters and digits; D words whose lower-cased letters are not
on the easy-word list.  Words are exploded and counted again per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vellum.functions.text import WHITESPACE
from vellum.operators.common import spread

SCORES = ["flesch_reading_ease", "flesch_kincaid_grade", "smog_index", "coleman_liau_index",
          "automated_readability_index", "dale_chall_readability_score", "text_standard"]
ALNUM = r"[\p{L}\p{N}]"


def syllables(word: Column) -> Column:
    letters = F.regexp_replace(F.lower(word), "[^a-z]", "")
    groups = F.regexp_count(letters, F.lit("[aeiouy]+"))
    return F.greatest(F.lit(1), groups - F.when(letters.endswith("e"), 1).otherwise(0))


def scored_words(text: Column) -> Column:
    """Whitespace pieces of ``text`` holding a letter or digit."""
    return F.filter(F.split(text, WHITESPACE), lambda w: F.regexp_like(w, F.lit(ALNUM)))


def plain_word(w: Column) -> Column:
    """A word lower-cased with everything but letters removed, as looked up in the easy-word list."""
    return F.regexp_replace(F.lower(w), r"[^\p{L}]", "")


def counts(texts: DataFrame, text: str, easy_words: DataFrame) -> DataFrame:
    """``(id, W, S, Y, P, C, D)`` of each text; ids are unique."""
    staged = texts.select(
        "id", F.greatest(F.lit(1), F.regexp_count(text, F.lit("[.!?]+"))).alias("S"),
        F.regexp_count(text, F.lit(ALNUM)).alias("C"), scored_words(F.col(text)).alias("_words"))
    words = (staged.select("id", "S", "C", F.explode_outer("_words").alias("_word"))
             .select("id", "S", "C", plain_word(F.col("_word")).alias("word"), syllables(F.col("_word")).alias("y"),
                     F.col("_word").isNotNull().alias("present")))
    easy = easy_words.select("word", F.lit(True).alias("easy")).distinct()
    counted = words.join(easy, "word", "left").groupBy("id").agg(
        F.count_if("present").alias("W"), F.max("S").alias("S"), F.sum(F.when(F.col("present"), F.col("y"))).alias("Y"),
        F.count_if(F.col("present") & (F.col("y") >= 3)).alias("P"), F.max("C").alias("C"),
        F.count_if(F.col("present") & F.col("easy").isNull()).alias("D"))
    return counted.select("id", *[F.coalesce(F.col(k), F.lit(0)).cast("double").alias(k) for k in "WSYPCD"])


def _mode_lowest(values: list[Column]) -> Column:
    arr = F.array(*values)
    tallied = F.transform(arr, lambda v: F.struct((-F.size(F.filter(arr, lambda x: x == v))).alias("n"), v.alias("v")))
    return F.get(F.array_sort(tallied), 0)["v"]


def scores() -> list[Column]:
    """The scores in the order of ``SCORES``, from the columns of :func:`counts`."""
    W, S, Y, P, C, D = (F.col(k) for k in "WSYPCD")
    wps, spw, ypw = F.try_divide(W, S), F.try_divide(Y, W), F.try_divide(S, W)
    cpw, dpw = F.try_divide(C, W), F.try_divide(D, W)
    fre = 206.835 - 1.015 * wps - 84.6 * spw
    fk = 0.39 * wps + 11.8 * spw - 15.59
    smog = 1.043 * F.sqrt(30 * P / S) + 3.1291
    cl = 5.88 * cpw - 29.6 * ypw - 15.8
    ari = 4.71 * cpw + 0.5 * wps - 21.43
    dc = 15.79 * dpw + 0.0496 * wps + F.when(dpw > 0.05, 3.6365).otherwise(0.0)
    # Grades are rounded half up after trimming floating-point noise, so a grade of exactly
    # 11.5 counts as 12 whatever order the arithmetic ran in.
    rounded = [F.floor(F.round(x, 9) + 0.5).cast("double") for x in (fk, smog, cl, ari)]
    standard = F.when(W > 0, _mode_lowest(rounded))
    return [fre, fk, smog, cl, ari, dc, standard]


def readability_scores(works: DataFrame, easy_words: DataFrame, column: str = "description",
                       min_chars: int = 100) -> DataFrame:
    """Seven scores per distinct work whose ``column`` is longer than ``min_chars``."""
    texts = spread(works.select("id", column)).where(F.length(column) > min_chars).dropDuplicates(["id"])
    return counts(texts, column, easy_words).select("id", *[s.alias(n) for s, n in zip(scores(), SCORES)])
