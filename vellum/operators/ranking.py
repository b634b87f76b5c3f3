"""Relevance ranking of works for a batch of search phrases, in any script."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from vellum.operators.common import ranked
from vellum.sources.intermediate import saved

BETWEEN_WORDS = r"[^\p{L}\p{M}\p{Nd}]+"
# How soon repeats of a word stop counting, and how much a long text lowers a score.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts with letters and their accents composed (Unicode NFC), which Spark has no function for."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def words(text: Column) -> Column:
    """Lower-case runs of letters, combining marks and digits; NULL gives []."""
    found = F.filter(F.split(composed(F.lower(text)), BETWEEN_WORDS), lambda word: word != "")
    return F.coalesce(found, F.array().cast("array<string>"))


def ranked_search(documents: DataFrame, phrases: DataFrame, k: int = 10) -> DataFrame:
    """``(phrase, rank, id, score)``: the ``k`` most relevant documents of each phrase, by BM25.

    ``documents`` are ``(id, text)`` with one row per id, ``phrases`` has a column
    ``phrase``.  Words are cut once and stored; only words that some phrase asks for are
    counted and shuffled.  Equal scores, to 6 decimals, rank by id.
    """
    cut = saved(documents.select("id", words(F.col("text")).alias("words")), "search-words")
    sizes = cut.agg(F.count("*").alias("documents"), F.avg(F.size("words")).alias("mean_length"))
    asked = (phrases.where("phrase IS NOT NULL").select("phrase").distinct()
             .select("phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word")))
    hits = saved(cut.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
                 .join(asked.select("word").distinct(), "word", "left_semi")
                 .groupBy("id", "length", "word").agg(F.count("*").alias("f")), "search-hits")
    rarity = hits.groupBy("word").agg(F.count("*").alias("n")).join(F.broadcast(sizes)).select(
        "word", "mean_length", F.log1p((F.col("documents") - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    score = F.col("weight") * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    scored = (hits.join(asked.join(rarity, "word"), "word").groupBy("phrase", "id")
              .agg(F.round(F.sum(score), 6).alias("score")))
    best = ranked(scored, [F.desc("score"), F.asc("id")], k, ["phrase"])
    return best.select("phrase", F.col("rank").cast("int"), "id", "score")
