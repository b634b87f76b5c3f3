"""Document fingerprints of closed syncmers, with built-in functions only.

A text is read as a sequence of words, and a run of over ``LONG`` characters without white space
as its overlapping pieces of ``PIECE`` characters, so scripts without spaces have anchors too. Of every run of ``K`` words, the runs of ``S`` words
inside it are hashed; the longer run is an anchor if the least of these hashes belongs to its
first or last inner run.  Whether a run is an anchor depends on its own words alone, so an edit
elsewhere never moves the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

K, S = 5, 2
LONG, PIECE = 20, 8
SPACE = "\\x20\\x09-\\x0D"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The words of a text, long ones as their pieces."""
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    pieces = F.transform(words, lambda w: F.when(F.char_length(w) > LONG, F.regexp_extract_all(
        w, F.lit(f"(?s)(?=(.{{{PIECE}}}))"), F.lit(1))).otherwise(F.array(w)))
    return F.when(F.regexp_like(text, F.lit(f"[^{SPACE}]{{{LONG + 1}}}")), F.flatten(pieces)).otherwise(words)


def anchors(text: Column) -> Column:
    """The anchors' hashes in text order.

    A text in which no run is chosen, as one of fewer than ``K`` words, has one anchor, all its
    words; a text without words has none.
    """
    hashes = F.transform(words_of(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w))

    def inner(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - (S - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(h, i + 1)))

    def chosen(m: Column) -> Column:
        last = K - S
        runs = F.transform(F.slice(m, 1, F.greatest(F.size(m) - last, F.lit(0))), lambda x, i: F.when(
            F.least(x, F.get(m, i + last)) <= F.least(*[F.get(m, i + j) for j in range(1, last)]),
            F.xxhash64(x, F.get(m, i + 2), F.get(m, i + last))))
        return F.filter(runs, lambda a: a.isNotNull())

    return bound(hashes, lambda h: F.when(F.size(h) == 0, F.array().cast("array<long>"))
                 .otherwise(bound(bound(inner(h), chosen), lambda c: F.when(F.size(c) == 0, F.array(F.xxhash64(h))).otherwise(c))))


def in_order(left: Column, right: Column) -> Column:
    """The most elements that two orders of the same distinct elements have in the same order.

    Stretches that are the same in both move as one, so the work depends on their number.  Of
    the chains of stretches found so far, only those that no other beats are kept.
    """

    def places(values: Column) -> Column:
        return F.sort_array(F.transform(values, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

    def longest(at: Column) -> Column:
        starts = F.filter(F.transform(at, lambda p, i: F.when(
            (i == 0) | (p != F.get(at, i - 1) + 1), F.struct(p.alias("p"), i.alias("i")))), lambda s: s.isNotNull())
        stretches = bound(starts, lambda found: F.transform(found, lambda s, i: F.struct(
            s["p"].alias("p"), (F.coalesce(F.get(found, i + 1)["i"], F.size(at)) - s["i"]).alias("n"))))

        def add(chains: Column, s: Column) -> Column:
            n = s["n"] + F.array_max(F.transform(F.filter(chains, lambda c: c["p"] < s["p"]), lambda c: c["n"]))
            return bound(n, lambda n: F.concat(F.filter(chains, lambda c: (c["p"] < s["p"]) | (c["n"] > n)),
                                               F.array(F.struct(s["p"].alias("p"), n.alias("n")))))

        none = F.array(F.struct(F.lit(-1).alias("p"), F.lit(0).alias("n")))
        return F.aggregate(stretches, none, add, lambda chains: F.array_max(F.transform(chains, lambda c: c["n"])))

    both = F.zip_with(places(left), places(right), lambda a, b: F.struct(a["i"].alias("a"), b["i"].alias("b")))
    return F.when(left == right, F.size(left)).otherwise(bound(F.transform(F.sort_array(both), lambda p: p["b"]), longest))


def likeness(left: Column, right: Column) -> Column:
    """The share of distinct anchors that two texts have in common and in the same order, from 0 to 1.

    An anchor's place is its first one.  Two texts without words are alike.
    """
    all_of = F.size(F.array_distinct(left)) + F.size(F.array_distinct(right))
    common = F.struct(F.array_intersect(left, right).alias("l"), F.array_intersect(right, left).alias("r"))
    return bound(common, lambda c: F.when(all_of == 0, F.lit(1.0)).otherwise(
        in_order(c["l"], c["r"]) / (all_of - F.size(c["l"]))))


def digest(found: Column) -> Column:
    """A short name for a fingerprint, the same for equal ones."""
    return F.lower(F.lpad(F.hex(F.xxhash64(found)), 16, "0"))


def with_next(documents: DataFrame, rows_per_range: int = 4_000) -> DataFrame:
    """``(doc_id, text, anchors, next_text, next_anchors)``, where next is the document with the next smaller id.

    Null ids come last, equal ids are ordered by a hash of the text, and the first document follows the last.
    Ids are cut into ranges, and each range also gets the first document after it, so every text is
    moved once and no task holds more than a range.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "place", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    n = rows.count()
    ranges = min(max(1, n // rows_per_range), 20_000)
    cuts = rows.where("doc_id is not null").agg(F.percentile_approx(
        "place", [i / ranges for i in range(1, ranges)] or [0.5], 100_000).alias("c")).first()["c"] or []
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows).drop("place").withColumn("range", F.col("range").cast("int"))
    name = F.struct(F.isnotnull("doc_id").alias("named"), F.col("doc_id"), F.xxhash64("text").alias("key"))
    heads = rows.groupBy("range").agg(F.max(name).alias("head"))
    above = Window.orderBy("range")
    upper = F.coalesce(F.lead("range").over(above), F.first("range").over(above))
    borders = heads.select("head", F.col("range").alias("own"), upper.alias("to"))
    follow = (rows.select("*", name.alias("name")).join(
        F.broadcast(borders), (F.col("range") == F.col("own")) & F.col("name").eqNullSafe(F.col("head")))
        .dropDuplicates(["own"]).select("doc_id", "text", F.col("to").alias("range"), F.lit(1).alias("after")))
    both = rows.withColumn("after", F.lit(0)).unionByName(follow)
    both = both.repartition("range").withColumn("anchors", anchors(F.col("text")))
    order = Window.partitionBy("range").orderBy("after", F.desc_nulls_last("doc_id"), F.desc(F.xxhash64("text")))
    return (both.withColumn("next_text", F.lead("text").over(order)).withColumn("next_anchors", F.lead("anchors").over(order))
            .where("after = 0").drop("after", "range"))
