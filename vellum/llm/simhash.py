"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits, and their groups."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from vellum.llm.storage import small_side
from vellum.operators.components import components
from vellum.sources.intermediate import saved

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = (np.arange(8) * 256).astype(np.int64)


def fingerprint_of(text: bytes | None, shingle_words: int = 3) -> int:
    """Each bit is set if it is set in over half of the shingles' hashes; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    values = hashes.view(np.uint8).reshape(-1, 8) + _BYTE
    ones = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each whole text as a signed long; null texts count as empty."""

    @F.arrow_udf("long")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return apply(text.cast("binary"))


def block_masks(distance: int) -> list[int]:
    """Masks of which two fingerprints within ``distance`` bits share at least one.

    The 64 bits are cut into ``distance + 2`` blocks. At most ``distance`` of them can
    differ, so some two blocks are equal.
    """
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = (a | b for a, b in combinations(blocks, 2))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(fingerprints: DataFrame, distance: int = 2, crowd: int = 12) -> DataFrame:
    """``(a, b)`` pairs that connect all distinct fingerprints within ``distance`` bits of each other.

    Fingerprints that share a block are joined and verified by their Hamming distance.
    Copies with small edits crowd into few blocks, where pairs would grow with the square
    of their number.  Fingerprints from a block with over ``crowd`` members are therefore
    linked by what lies between them instead: two within ``distance`` bits are both within
    half of it of a common value, and all that reach one value are linked to the least of
    them.  For a ``distance`` of 1, each is linked to those that equal a one-bit neighbour of it.
    """
    if distance not in (0, 1, 2):
        raise ValueError("the distance must be 0, 1 or 2")
    blocks = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("v"))
                                 for i, m in enumerate(block_masks(distance))]))
    keyed = fingerprints.select("fp", blocks.alias("block"))
    sizes = keyed.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    keyed = saved(keyed.join(sizes, "block").select("block", "fp", "n"), "blocks")
    few = keyed.where(F.col("n") <= crowd)
    pairs = (few.select("block", F.col("fp").alias("a")).join(few.select("block", F.col("fp").alias("b")), "block")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    many = keyed.where(F.col("n") > crowd).select("fp").distinct()
    single = [1 << i if i < 63 else -(1 << 63) for i in range(64)] if distance else []
    reach = F.explode(F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(bit)) for bit in single]))
    reached = many.select("fp", reach.alias("between"))
    least = reached.groupBy("between").agg(F.min("fp").alias("a"), F.max("fp").alias("z")).where("a < z")
    between = (reached.join(least.select("between", "a"), "between").where("a < fp")
               .select("a", F.col("fp").alias("b")))
    if distance == 1:
        between = (reached.join(many.select(F.col("fp").alias("between")), "between").where("fp < between")
                   .select(F.col("fp").alias("a"), F.col("between").alias("b")))
    return pairs.unionByName(between).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id, stays)`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, and ``stays``
    marks that document (of rows that share its ``doc_id``, the one with the least
    ``text_key``, a hash of the text; identical rows are all marked).  Null ids come last.
    """
    rows = saved(documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                                  fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    name = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    distinct = rows.groupBy("fp").agg(F.min(name).alias("first"))
    groups = components(links(distinct.select("fp"), distance))
    roots = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    firsts = roots.groupBy("root").agg(F.min("first").alias("group_first"))
    named = roots.join(firsts, "root").select("fp", "group_first")
    return rows.join(named, "fp").select(
        "doc_id", "text_key", F.col("fp").alias("fingerprint"), F.col("group_first.doc_id").alias("component_id"),
        name.eqNullSafe(F.col("group_first")).alias("stays"))


def one_of_each(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` with one row for each group of near-duplicates.

    Most documents stay, so the others are looked up: the narrower list.  Only rows that
    are repeated with the same id and text are moved, to choose one of them.
    """
    names = saved(near_duplicates(documents, shingle_words, distance).groupBy("doc_id", "text_key").agg(
        F.max("stays").alias("stays"), F.count("*").alias("n")).where(~F.col("stays") | (F.col("n") > 1)), "copies")
    rows = documents.withColumn("_text_key", F.xxhash64("text"))

    def listed(names: DataFrame, how: str) -> DataFrame:
        names = small_side(names.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")))
        return rows.join(names, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), how)

    repeated = listed(names.where("stays"), "left_semi").dropDuplicates(["_text_key", "doc_id"])
    return listed(names, "left_anti").unionByName(repeated).drop("_text_key")
