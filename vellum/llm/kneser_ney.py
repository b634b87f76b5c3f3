"""Modified Kneser-Ney models over the bytes of words, held in sorted arrays.

A word is read as its UTF-8 bytes between spaces.  An n-gram of up to seven bytes
is packed into one integer, so its history is the key without the last byte and
its lower-order n-gram is the key without the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from vellum.llm import words as W
from vellum.llm.frequency import frequent
from vellum.sources.intermediate import saved


def grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the given words (one per byte and one for the word end), and each word's number of them."""
    sizes = ends - starts
    if not len(sizes):
        return np.zeros(0, np.int64), sizes
    room = sizes + order
    at = np.cumsum(room) - room + order - 1
    padded = np.full(int(room.sum()), 32, np.uint8)
    step = np.arange(int(sizes.sum()))
    before = np.cumsum(sizes) - sizes
    padded[np.repeat(at - before, sizes) + step] = data[np.repeat(starts - before, sizes) + step]
    keys = np.zeros(len(padded) - order + 1, np.int64)
    for shift in range(order):
        keys = (keys << 8) | padded[shift:len(padded) - order + 1 + shift]
    told = sizes + 1
    before = np.cumsum(told) - told
    return keys[np.repeat(at - order + 1 - before, told) + np.arange(int(told.sum()))], told


def count_grams(texts: DataFrame, order: int, fold_case: bool) -> DataFrame:
    """``(gram, n0, n1)``: how often each n-gram occurs in texts of class 0 and 1.

    ``texts`` has ``text`` and ``label`` (0 or 1).  Tasks add up their n-grams before
    the shuffle, so a frequent n-gram sends one row per task.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = W.Tally()

        def rows(part):
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in part], ["gram", "n0", "n1"])

        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            for block in W.blocks(batch.column("text")):
                found = W.split(block, fold_case)
                of = labels[block.first:block.last][found.texts()]
                _, index, inverse = np.unique(found.keys, return_index=True, return_inverse=True)
                n1 = np.bincount(inverse, of, len(index)).astype(np.int64)
                n0 = np.bincount(inverse, minlength=len(index)) - n1
                keys, told = grams(block.data, found.starts[index], found.ends[index], order)
                for part in tally.add(keys, np.repeat(n0, told), np.repeat(n1, told)):
                    yield rows(part)
        if (part := tally.take()) is not None:
            yield rows(part)

    return (texts.select("text", "label").mapInArrow(local, "gram long, n0 long, n1 long")
            .groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))


def fit_counts(texts: DataFrame, order: int, fold_case: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted n-grams of ``texts`` with their counts in class 0 and 1.

    If there are more than ``most``, half of the texts are counted instead, then a quarter, and
    so on.  No n-gram of the texts counted is left out, so the rare ones keep their share.
    """
    parts = 1
    while True:
        part = texts.where(F.pmod(F.xxhash64(F.lit("part"), "text"), F.lit(parts)) == 0)
        counts = saved(count_grams(part, order, fold_case), "grams")
        if counts.count() <= most:
            break
        parts *= 2
    table = counts.toArrow()
    keys, n0, n1 = (table.column(c).to_numpy() for c in ("gram", "n0", "n1"))
    by_key = np.argsort(keys)
    return keys[by_key], n0[by_key], n1[by_key]


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """The modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from the number of n-grams found 1 to 4 times."""
    if not (n1 and n2 and n3 and n4):  # too few n-grams to estimate them
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .1, .1], [0, .95, 1.9, 2.9])


def chances(counts: DataFrame, order: int) -> DataFrame:
    """``(gram, n, chance)`` for ``(gram, n)``: log10 of each n-gram's last byte given the bytes before it.

    Spark's form of ``Model``, for tables of any size.  A history has at most 256 next
    bytes and a shorter n-gram at most 256 longer ones, so no window or join key is hot.
    """
    def last(size: int) -> Column:
        return F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))

    parts = [F.struct(F.lit(size).alias("size"), last(size).alias("gram"), last(size + 1).alias("longer"))
             for size in range(1, order)]
    shorter = (counts.select(F.inline(F.array(*parts))).distinct()
               .groupBy("size", "gram").agg(F.count("*").alias("n")))
    levels = saved(counts.select(F.lit(order).alias("size"), "gram", "n").unionByName(shorter), "levels")
    seen = {(r["size"], r["n"]): r["count"] for r in levels.where("n < 5").groupBy("size", "n").count().collect()}
    taken = F.array(*[F.array(*map(F.lit, discounts(*(seen.get((size, n), 0) for n in (1, 2, 3, 4))).tolist()))
                      for size in range(1, order + 1)])
    history = Window.partitionBy("size", F.shiftright("gram", 8))
    total = F.sum("n").over(history)
    levels = saved(levels.withColumn("taken", F.get(F.get(taken, F.col("size") - 1), F.least("n", F.lit(3)).cast("int")))
                   .select("size", "gram", "n", ((F.col("n") - F.col("taken")) / total).alias("share"),
                           (F.sum("taken").over(history) / total).alias("left")), "shares")
    found = levels.where("size = 1").select("gram", "n", (F.col("share") + F.col("left") / 256).alias("chance"))
    for size in range(2, order + 1):
        below = found.select(F.col("gram").alias("end"), F.col("chance").alias("lower"))
        found = (levels.where(F.col("size") == size).join(below, last(size - 1) == F.col("end"))
                 .select("gram", "n", (F.col("share") + F.col("left") * F.col("lower")).alias("chance")))
    return found.withColumn("chance", F.log10("chance"))


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in a sorted array, and which of them are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _by_history(keys: np.ndarray, counts: np.ndarray):
    """Histories, each n-gram's history, discounted shares and the mass left for shorter n-grams."""
    history = keys >> 8
    first = np.flatnonzero(np.concatenate(([True], history[1:] != history[:-1])))
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    total = np.add.reduceat(counts, first).astype(np.float64)
    taken = discounts(*(int((counts == k).sum()) for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]
    share = np.where(total[of] > 0, (counts - taken) / np.maximum(total[of], 1), 0)
    left = np.where(total > 0, np.add.reduceat(taken, first) / np.maximum(total, 1), 1)
    return history[first], of, share, left


class Model:
    """Interpolated modified Kneser-Ney: per order, n-grams with log10 probabilities and histories with log10 weights."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int):
        self.order, levels = order, []
        for size in range(order, 0, -1):
            levels.append((keys, counts))
            shorter = np.sort(keys & ((1 << 8 * (size - 1)) - 1))
            keys, counts = np.unique(shorter, return_counts=True)
        self.levels, below = [], None
        for keys, counts in reversed(levels):
            if not len(keys):
                self.levels.append((keys, np.zeros(0), keys, np.zeros(0)))
                continue
            history, of, share, left = _by_history(keys, counts)
            lower = 1 / 256 if below is None else below[1][np.searchsorted(below[0], keys & below[2])]
            chance = share + left[of] * lower
            below = (keys, chance, (1 << 8 * (len(self.levels) + 1)) - 1)
            self.levels.append((keys, np.log10(chance), history, np.log10(np.maximum(left, 1e-9))))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 of each n-gram's last byte given the bytes before it."""
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        for size in range(self.order, 0, -1):
            known, chance, histories, weight = self.levels[size - 1]
            part = keys[left] & ((1 << 8 * size) - 1)
            at, hit = find(known, part)
            out[left[hit]] += chance[at[hit]] if hit.any() else 0
            left, part = left[~hit], part[~hit]
            at, hit = find(histories, part >> 8)
            if hit.any():
                out[left[hit]] += weight[at[hit]]
        out[left] -= np.log10(256)
        return out


class Contrast:
    """log10 of how much likelier an n-gram is in class 1 than in class 0.

    Each class has discounted counts of its own and gives the rest of its mass to one
    model of both classes together.  An n-gram that neither class knows has ratio 1.
    """

    def __init__(self, keys: np.ndarray, n0: np.ndarray, n1: np.ndarray, order: int):
        self.order, self.keys, self.ratio = order, keys, np.zeros(0)
        if len(keys):
            shared = 10.0 ** Model(keys, n0 + n1, order).log10(keys)
            chances = []
            for counts in (n0, n1):
                _, of, share, left = _by_history(keys, counts)
                chances.append(share + left[of] * shared)
            self.ratio = np.log10(chances[1] / chances[0]).astype(np.float32)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        at, hit = find(self.keys, keys)
        return np.where(hit, self.ratio[at] if len(self.ratio) else 0.0, 0.0)


def most_frequent(found: DataFrame, order: int, most: int) -> Lookup:
    """The values of at most ``most`` n-grams of ``chances``, the most frequent ones, as arrays."""
    table = found.where(frequent(found, F.col("n"), most)).select("gram", "chance").toArrow()
    return Lookup(table.column("gram").to_numpy(), table.column("chance").to_numpy(), order)


class Lookup:
    """log10 values of n-grams in sorted arrays; one that is not there has value 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, order: int):
        by_key = np.argsort(keys)
        self.keys, self.values, self.order = keys[by_key], values[by_key], order

    def log10(self, keys: np.ndarray) -> np.ndarray:
        at, hit = find(self.keys, keys)
        return np.where(hit, self.values[at] if len(self.values) else 0.0, 0.0)

    def missing(self, block: W.Block, found: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of a block that are not in the arrays, text by text and with repeats, and each text's number of them."""
        if not len(found.keys):
            return np.zeros(0, np.int64), np.zeros(len(found.bounds) - 1, np.int64)
        _, index, inverse = np.unique(found.keys, return_index=True, return_inverse=True)
        keys, told = grams(block.data, found.starts[index], found.ends[index], self.order)
        absent = ~find(self.keys, keys)[1]
        number = np.add.reduceat(absent.astype(np.int64), np.cumsum(told) - told)
        first, each = (np.cumsum(number) - number)[inverse], number[inverse]
        places = np.repeat(first - (np.cumsum(each) - each), each) + np.arange(int(each.sum()))
        return keys[absent][places], found.sums(each).astype(np.int64)


def score_words(model: Lookup | Contrast, block: W.Block, found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """For every word of a block, its summed log10 value and its number of n-grams; equal words are scored once."""
    if not len(found.keys):
        return np.zeros(0), np.zeros(0, np.int64)
    _, index, inverse = np.unique(found.keys, return_index=True, return_inverse=True)
    keys, told = grams(block.data, found.starts[index], found.ends[index], model.order)
    values = np.add.reduceat(model.log10(keys), np.cumsum(told) - told)
    return values[inverse], told[inverse]
