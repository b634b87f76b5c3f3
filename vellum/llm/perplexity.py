"""Quality rules: plain measures of a text, and bands of n-gram perplexity for each language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vellum.llm import kneser_ney as KN, words as W
from vellum.sources.intermediate import saved

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeat_words(found: W.Words, window: int = 3) -> np.ndarray:
    """Per text, the words that lie in a window of words which the text holds at least twice."""
    texts = found.texts()
    if len(texts) < window:
        return np.zeros(len(found.bounds) - 1, np.int64)
    n = len(texts) - window + 1
    own = np.flatnonzero(texts[:n] == texts[window - 1:])
    keys = W.combine(texts[own].astype(np.uint64), *(found.keys[i:n + i][own] for i in range(window)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(texts), bool)
    for i in range(window):
        covered[own[twice] + i] = True
    return found.sums(covered).astype(np.int64)


def measure(table: KN.Lookup, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """The measures of each text, its number of n-grams, the sum of their log10 chances, and the n-grams that ``table`` lacks."""
    out = {name: np.zeros(len(texts), np.int64) for name in (*MEASURES, "n_grams")} | {"log_chance": np.zeros(len(texts))}
    rare, number = [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
    for block in W.blocks(texts):
        rows = slice(block.first, block.last)
        found = W.split(block, fold_case=False)
        values, told = KN.score_words(table, block, found)
        out["log_chance"][rows], out["n_grams"][rows] = found.sums(values), found.sums(told)
        grams, number[rows] = table.missing(block, found)
        rare.append(grams)
        out["n_words"][rows] = found.counts()
        out["n_repeat_words"][rows] = repeat_words(found)
        for name, flags in (("word_chars", ~W.SPACES[block.data] & ((block.data & 0xC0) != 0x80)),
                            ("n_symbols", SYMBOLS[block.data])):
            out[name][rows] = np.diff(np.concatenate(([0], np.cumsum(flags)))[block.offsets])
        content = block.data.tobytes()
        for i, (a, b) in enumerate(zip(block.offsets, block.offsets[1:]), block.first):
            lines = [x for x in content[a:b].split(b"\n") if x and not x.isspace()]
            out["n_dup_lines"][i] = len(lines) - len(set(lines))
    ends = np.concatenate(([0], np.cumsum(number))).astype(np.int32)
    return out | {"rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare)))}


def log_perplexity(documents: DataFrame, order: int, most_grams: int) -> DataFrame:
    """``(doc_id, lang, measures, perplexity)``: log10 of each text's perplexity for each byte (0 without words).

    The model counts all documents.  Its ``most_grams`` most frequent n-grams travel to the
    tasks; the others that a text holds are joined with their values.
    """
    counts = KN.count_grams(documents.select("text", F.lit(0).alias("label")), order, fold_case=False)
    model = saved(KN.chances(saved(counts.select("gram", F.col("n0").alias("n")), "grams"), order), "chances")
    table = KN.most_frequent(model, order, most_grams)
    shared = documents.sparkSession.sparkContext.broadcast(table)
    fields = ", ".join(f"{name}: long" for name in (*MEASURES, "n_grams"))

    @F.arrow_udf(f"struct<{fields}, log_chance: double, rare: array<long>>")
    def apply(texts: pa.Array) -> pa.Array:
        found = measure(shared.value, texts)
        return pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in found.values()], list(found))

    rows = saved(documents.select("doc_id", "lang", apply("text").alias("m"))
                 .select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "m.*"), "measures")
    total = F.col("log_chance")
    if len(table.keys) < model.count():
        rest = (rows.select("row", F.explode("rare").alias("gram")).join(model, "gram")
                .groupBy("row").agg(F.sum("chance").alias("rest")))
        rows, total = rows.join(rest, "row", "left"), total + F.coalesce("rest", F.lit(0.0))
    return rows.select("doc_id", "lang", *MEASURES, (-total / F.greatest("n_grams", F.lit(1))).alias("perplexity"))


def assess(documents: DataFrame, order: int = 5, most_grams: int = 3_000_000, min_words: int = 50,
           most_repeated: int = 50, reach: float = 2.5) -> DataFrame:
    """``(doc_id, measures, perplexity, lower, upper, base_failed, kept)`` for each document.

    A document fails with fewer than ``min_words`` words or over ``most_repeated`` percent of
    repeated words.  The perplexity comes from a modified Kneser-Ney model of all documents.
    The others must lie in their language's band, which reaches from the quartiles outwards by
    ``reach`` times the distance between them.  Null languages share a band; a null text has
    no words and fails.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = saved(log_perplexity(documents, order, most_grams).withColumn("base_failed", failed), "perplexity")
    quartiles = F.percentile_approx("perplexity", [0.25, 0.75], 10_000)
    bands = rows.where(~F.col("base_failed")).groupBy(F.col("lang").alias("band")).agg(quartiles.alias("q")).select(
        "band", (F.col("q")[0] - reach * (F.col("q")[1] - F.col("q")[0])).alias("lower"),
        (F.col("q")[1] + reach * (F.col("q")[1] - F.col("q")[0])).alias("upper"))
    return (rows.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left").drop("band")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("perplexity").between(F.col("lower"), F.col("upper")), F.lit(False))))
