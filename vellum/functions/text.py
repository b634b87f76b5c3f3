"""Tokenising expressions.

Three kinds of token appear in catalogue text analysis and must not be mixed:

* whitespace words: pieces between Unicode white space, punctuation attached;
  they feed word counts, word lengths, lexical diversity and field overlap;
* filtered words: lower-cased pieces between runs of characters other than
  ASCII letters, digits and underscore, at least two long, stop words removed;
  they feed n-grams, which therefore keep numbers;
* clean words: filtered words at least three long that are not all digits;
  they feed vocabularies, topic models and word vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Unicode-aware white space: includes the no-break space and other separators.
WHITESPACE = r"(?U)\s+"
# Word splitter of filtered words: anything but ASCII letters, digits and '_'.
# Java matches this class several times as fast as the same one spelt out.
NON_WORD_ASCII = r"\W+"
# The same for every script: combining marks stay with their letters.
NON_WORD_UNICODE = r"[^\p{L}\p{M}\p{N}_]+"


def whitespace_words(text: Column) -> Column:
    """Pieces of ``text`` between Unicode white space, empty pieces dropped (NULL stays NULL)."""
    return F.filter(F.split(text, WHITESPACE), lambda w: w != "")


def split_filtered(text: Column, min_len: int = 2, unicode: bool = False) -> Column:
    """Lower-case and split between words, keeping pieces of ``min_len`` or more.

    Words are runs of ASCII letters, digits and '_', or with ``unicode`` of
    letters and digits of any script: 'café' is then one word, not 'caf'.
    """
    separators = NON_WORD_UNICODE if unicode else NON_WORD_ASCII
    return F.filter(F.split(F.lower(text), separators), lambda w: F.length(w) >= min_len)


def clean(tokens: Column, min_len: int = 3) -> Column:
    """Keep tokens of ``min_len`` or more characters that are not all digits; NULL gives []."""
    kept = F.filter(tokens, lambda w: (F.length(w) >= min_len) & ~F.regexp_like(w, F.lit("^[0-9]+$")))
    return F.coalesce(kept, F.array().cast("array<string>"))


def ngrams(tokens: Column, n: int) -> Column:
    """Space-joined runs of ``n`` consecutive tokens; [] when there are fewer than ``n``.

    The ``n`` shifted slices are zipped, so each gram is built from its own
    zipped element and the token array is not re-read per element.
    """
    count = F.greatest(F.size(tokens) - n + 1, F.lit(0))
    shifted = [F.slice(tokens, k + 1, F.greatest(count, F.lit(1))).alias(f"t{k}") for k in range(n)]
    grams = F.transform(F.arrays_zip(*shifted), lambda z: F.array_join(F.array(*[z[f"t{k}"] for k in range(n)]), " "))
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def remove_listed(docs: DataFrame, key: str, tokens: str, words: DataFrame, column: str = "word",
                  most_inlined: int = 2_000) -> DataFrame:
    """``(key, tokens)`` without the listed words, keeping order and repeats; no tokens left gives [].

    Keys are unique.  A list of up to ``most_inlined`` words becomes part of the
    plan, and each document is filtered where it is.  A longer one is joined to
    the exploded tokens, so the list may have any size.
    """
    listed = words.select(F.col(column).alias("_word")).where(F.col("_word").isNotNull()).distinct()
    inlined = [r["_word"] for r in listed.limit(most_inlined + 1).collect()]
    if len(inlined) <= most_inlined:
        kept = F.filter(tokens, lambda w: w.isNull() | ~w.isin(inlined))
        return docs.select(key, F.coalesce(kept, F.array().cast("array<string>")).alias(tokens))
    placed = docs.select(key, F.posexplode_outer(tokens).alias("_pos", "_word"))
    kept = F.when(F.col("_listed").isNull() & F.col("_pos").isNotNull(), F.struct("_pos", "_word"))
    return (placed.join(listed.withColumn("_listed", F.lit(True)), "_word", "left")
            .groupBy(key).agg(F.sort_array(F.collect_list(kept)).alias("_kept"))
            .select(key, F.col("_kept._word").alias(tokens)))
