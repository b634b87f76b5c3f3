"""Terms, vocabularies, n-grams and term-count vectors of catalogue text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vellum.functions import text as T
from vellum.operators.common import ranked, unique_works


def documents(works: DataFrame, field: str) -> DataFrame:
    """``(id, text)`` for each distinct work whose ``field`` is non-NULL and non-empty."""
    return (unique_works(works, F.col(field).alias("text"))
            .where(F.col("text").isNotNull() & (F.col("text") != "")))


def tokenize(docs: DataFrame, stop_words: DataFrame, text: str = "text", key: str = "id",
             unicode: bool = False) -> DataFrame:
    """Add ``filtered_words`` and ``clean_words`` to each document, dropping ``text``.

    Filtered words: lower-cased, split on runs other than ASCII letters, digits
    and '_', at least 2 long, stop words removed.  Clean words: filtered words
    at least 3 long that are not all digits.  With ``unicode``, letters and
    digits of every script belong to words.
    """
    split = docs.select(key, T.split_filtered(F.col(text), unicode=unicode).alias("filtered_words"))
    filtered = T.remove_listed(split, key, "filtered_words", stop_words)
    return filtered.withColumn("clean_words", T.clean(F.col("filtered_words")))


def term_frequencies(tokens: DataFrame, column: str = "clean_words", key: str = "id") -> DataFrame:
    """``(id, term, count)``: occurrences of each term in each document.

    Partial aggregation happens before the shuffle, so a long document sends
    each of its distinct terms once per task.
    """
    return (tokens.select(key, F.explode(column).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def build_vocabulary(tokens: DataFrame, min_df: int = 5, size: int = 10_000,
                     column: str = "clean_words", key: str = "id") -> DataFrame:
    """``(rank, term, total_count, doc_freq)`` of the most frequent terms in at least ``min_df`` documents.

    Terms rank by total occurrences, then by term in byte order; the first
    ``size`` are kept, so the result never exceeds ``size`` rows.
    """
    tf = term_frequencies(tokens, column, key)
    stats = (tf.groupBy("term")
             .agg(F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("doc_freq"))
             .where(F.col("doc_freq") >= min_df))
    top = ranked(stats, [F.desc("total_count"), F.asc("term")], size)
    return top.select(F.col("rank").cast("int"), "term", "total_count", "doc_freq")


def doc_term_counts(tokens: DataFrame, vocab: DataFrame,
                    column: str = "clean_words", key: str = "id") -> DataFrame:
    """``(id, term, count)`` for each vocabulary term occurring in each document."""
    tf = term_frequencies(tokens, column, key)
    return tf.join(vocab.select("term"), "term").select(key, "term", "count")


def term_vectors(tokens: DataFrame, vocab: DataFrame,
                 column: str = "clean_words", key: str = "id") -> DataFrame:
    """Sparse count vector per document: ``(id, size, indices, counts)``.

    ``indices`` are 0-based vocabulary ranks in ascending order and ``counts``
    the matching occurrences; documents without vocabulary terms get empty arrays.
    """
    tf = term_frequencies(tokens, column, key)
    hits = tf.join(vocab.select("term", "rank"), "term")
    packed = (hits.groupBy(key)
              .agg(F.array_sort(F.collect_list(F.struct((F.col("rank") - 1).cast("int").alias("i"),
                                                        F.col("count").cast("double").alias("c"))))
                   .alias("entries")))
    vocab_size = vocab.agg(F.count(F.lit(1)).cast("int").alias("size"))
    out = (tokens.select(key).join(packed, key, "left").crossJoin(vocab_size)
           .select(key, "size",
                   F.coalesce(F.transform("entries", lambda e: e["i"]), F.array().cast("array<int>")).alias("indices"),
                   F.coalesce(F.transform("entries", lambda e: e["c"]), F.array().cast("array<double>")).alias("counts")))
    return out


def top_terms(vocab: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` vocabulary terms with most occurrences: ``(rank, term, total_count)``."""
    return vocab.where(F.col("rank") <= k).select("rank", "term", "total_count")


def add_ngrams(tokens: DataFrame, sizes=(2, 3), column: str = "filtered_words") -> DataFrame:
    """Add one array column per n-gram size (``bigrams``, ``trigrams`` or ``n<k>grams``)."""
    names = {2: "bigrams", 3: "trigrams"}
    for n in sizes:
        tokens = tokens.withColumn(names.get(n, f"n{n}grams"), T.ngrams(F.col(column), n))
    return tokens


def top_ngrams(tokens: DataFrame, n: int, k: int = 40, column: str = "filtered_words") -> DataFrame:
    """``(rank, ngram, count)``: the ``k`` most frequent n-grams over all documents."""
    counts = (tokens.select(F.explode(T.ngrams(F.col(column), n)).alias("ngram"))
              .groupBy("ngram").agg(F.count(F.lit(1)).alias("count")))
    return ranked(counts, [F.desc("count"), F.asc("ngram")], k).select(
        F.col("rank").cast("int"), "ngram", "count")
