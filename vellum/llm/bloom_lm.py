"""A language model whose counts live in a log-frequency Bloom filter.

The filter holds a key once for each level of its count, where a level is half a power
of two.  Asking for level 1, 2, 3, ... until one is missing gives the count back, so
no key and no number is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vellum.llm import words as W
from vellum.llm.frequency import frequent
from vellum.llm.kneser_ney import find
from vellum.sources.intermediate import saved

SEGMENTS = 256  # at least; larger filters have more, of at most SEGMENT_BITS each
SEGMENT_BITS = 1 << 21
SHELF = 16  # neighbouring segments that are asked together
PROBES = 4
DISCOUNT = 0.5
END = np.uint64(0x51ED270B6A09E667)  # the key of the token that ends each text, and comes before its first word
WORD, PAIR, REST = 1, 0, 2  # kinds of keys: words, word pairs, and what a word leaves to single words
_HIGH = np.uint64(0xFFFFFFFF00000000)


def tokens(found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all tokens, each text's words and its end, and where each text begins."""
    texts = len(found.bounds) - 1
    keys = np.full(len(found.keys) + texts, END, np.uint64)
    keys[np.arange(len(found.keys)) + found.texts()] = found.keys
    return keys, found.bounds + np.arange(texts + 1)


def pairs(keys: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it: half of the bits name either."""
    before = np.concatenate(([END], keys[:-1]))
    return ((before & _HIGH) | (keys >> np.uint64(32))) & ~np.uint64(1)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(key, n)`` of words (odd keys) and pairs (even keys); tasks add up their own before the shuffle."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = W.Tally(1_000_000)

        def rows(part):  # in small batches, which either side holds whole
            for at in range(0, len(part[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[at:at + 100_000]) for x in (part[0].view(np.int64), part[1])], ["key", "n"])

        for batch in batches:
            for block in W.blocks(batch.column(0)):
                keys, _ = tokens(W.split(block))
                both, n = np.unique(np.concatenate((keys | np.uint64(1), pairs(keys))), return_counts=True)
                for part in tally.add(both, n):
                    yield from rows(part)
        if (part := tally.take()) is not None:
            yield from rows(part)

    # Tasks have added up what they can, so the rows are dealt out as they are.
    return texts.select("text").mapInArrow(local, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))


def level_of(count: Column) -> Column:
    """1 for a count of 1, and one more for each half power of two above it."""
    return (1 + F.floor(2 * F.log2(count) + 1e-9)).cast("int")


def entry(keys: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
    """The name under which the filter holds a key of a kind."""
    return W.mix(keys ^ (np.asarray(kind).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))


def _places(entries: np.ndarray, level: np.ndarray | int, per_segment: int) -> np.ndarray:
    """Bit positions of entries at a level within their segment, one row for each probe."""
    value = W.mix(entries + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = (value >> np.uint64(32)) | np.uint64(1)
    return np.array([((value + np.uint64(i) * step) % np.uint64(per_segment)).astype(np.int64) for i in range(PROBES)])


def segment_of(entries: np.ndarray, segments: int) -> np.ndarray:
    """The segment that holds all levels of an entry."""
    return (entries % np.uint64(segments)).astype(np.int64)


def highest(bits: np.ndarray, entries: np.ndarray, begins: np.ndarray, per_segment: int) -> np.ndarray:
    """The highest level that each entry has without a gap; its segment begins at a bit of ``bits``."""
    out, left = np.zeros(len(entries), np.int64), np.arange(len(entries))
    while len(left) and len(bits):
        level = out[left[0]] + 1
        places = _places(entries[left], level, per_segment) + begins[left]
        hit = ((bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)
        left = left[hit]
        out[left] = level
    return out


@dataclass
class BloomModel:
    """The filter and the size of the text it was counted on.

    A filter too large to travel whole is ``stored`` as a table of segments; ``told`` then has
    the sorted entries that a group of texts needs, with their levels.
    """

    bits: np.ndarray
    segments: int
    per_segment: int
    n_tokens: int
    n_distinct: int
    frequent_keys: np.ndarray
    frequent_counts: np.ndarray
    stored: DataFrame | None = None
    told: tuple[np.ndarray, np.ndarray] | None = None

    def levels(self, keys: np.ndarray, kind: int) -> np.ndarray:
        """The highest level that each key has without a gap."""
        entries = entry(keys, kind)
        if self.told is None:
            return highest(self.bits, entries, segment_of(entries, self.segments) * self.per_segment, self.per_segment)
        at, hit = find(self.told[0], entries)
        return np.where(hit, self.told[1][at], 0) if len(self.told[0]) else at

    def counts(self, keys: np.ndarray, kind: int) -> np.ndarray:
        """Counts to within half a power of two, 0 for keys that the filter lacks."""
        levels = self.levels(keys, kind)
        low, high = np.ceil(2 ** ((levels - 1) / 2) - 1e-9), np.ceil(2 ** (levels / 2) - 1e-9) - 1
        return np.where(levels > 0, np.sqrt(low * np.maximum(high, low)), 0)

    def log10(self, keys: np.ndarray, distinct: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        """log10 of the probability of each token after the one before it.

        A pair's discounted share of the word before it is added to what that word leaves to
        single words, times the smoothed share of the single word.
        """
        count = self.counts(distinct | np.uint64(1), WORD)
        single = (count + 1) / (self.n_tokens + self.n_distinct + 1)
        rest = 2.0 ** (-self.levels(distinct & _HIGH, REST) / 4)
        before = np.concatenate(([np.searchsorted(distinct, END)], inverse[:-1])) if len(keys) else inverse
        chance = rest[before] * single[inverse]
        followed = np.flatnonzero((rest[before] < 1) & (count[before] > 0))
        both, of = np.unique(pairs(keys)[followed], return_inverse=True)
        both = self.counts(both, PAIR)[of]
        chance[followed] += np.maximum(both - DISCOUNT, 0) / np.maximum(count[before[followed]], both)
        return np.log10(np.minimum(chance, 1))


def fit(texts: DataFrame, most_bits: int = 1 << 30, most_frequent: int = 1_000_000) -> tuple[BloomModel, DataFrame]:
    """Count all texts and build the model; also returns the exact counts, ``(key, n)``.

    The filter gets eight bits for each level of each key, so it grows with the text.  Tasks
    each build their own segments of it; over ``most_bits``, the segments stay in a stored table.
    """
    spark, is_word = texts.sparkSession, F.col("key").bitwiseAND(F.lit(1)) == 1
    counts = saved(count_tokens(texts), "counts")
    exact = counts.where(is_word)
    total = exact.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    table = exact.where(frequent(exact, F.col("n"), most_frequent)).toArrow()
    keys, n = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(keys)

    high = F.shiftright("key", 32)
    taken = counts.where(~is_word).groupBy(high.alias("h")).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
    before = exact.groupBy(high.alias("h")).agg(F.sum("n").alias("n"))
    share = 1 - F.least(F.col("taken") / F.col("n"), F.lit(0.999))
    rest = taken.join(before, "h").select(F.shiftleft("h", 32).alias("key"), F.lit(REST).alias("kind"),
                                          F.greatest(F.lit(1), F.round(-4 * F.log2(share))).cast("int").alias("level"))
    entries = counts.select("key", F.when(is_word, WORD).otherwise(PAIR).alias("kind"), level_of(F.col("n")).alias("level")).unionByName(rest)
    needed = int(8 * (counts.agg(F.sum(level_of(F.col("n"))).alias("n")).first()["n"] or 0)) + 10_000
    segments = max(SEGMENTS, -(-needed // SEGMENT_BITS))
    per_segment = 8 * -(-needed // (8 * segments))
    model = BloomModel(np.zeros(0, np.uint8), segments, per_segment, total["n"] or 0, total["v"], keys[order], n[order])
    parts = _segments(entries, segments, per_segment)
    if segments * per_segment > most_bits:
        return replace(model, stored=saved(parts, "filter")), exact
    model.bits = np.zeros(segments * per_segment // 8, np.uint8)
    parts = parts.toArrow()
    for segment, part in zip(parts.column("segment").to_pylist(), parts.column("bits")):
        at = segment * per_segment // 8
        model.bits[at:at + per_segment // 8] = np.frombuffer(part.as_buffer(), np.uint8)
    return model, exact


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each stretch of equal values starts and ends."""
    cuts = (np.flatnonzero(np.diff(values)) + 1).tolist()
    return zip([0, *cuts], [*cuts, len(values)]) if len(values) else iter(())


def _segments(entries: DataFrame, segments: int, per_segment: int) -> DataFrame:
    """The filter's segments, each built in the task that has all of its keys."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, kind = (batch.column(c).to_numpy() for c in ("key", "kind"))
            named = entry(keys.view(np.uint64), kind)
            yield pa.RecordBatch.from_arrays([pa.array(segment_of(named, segments).astype(np.int32)), pa.array(named.view(np.int64)),
                                              batch.column("level")], ["segment", "entry", "level"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            segment, named, level = (batch.column(c).to_numpy() for c in ("segment", "entry", "level"))
            order = np.argsort(segment, kind="stable")
            segment, named, level = segment[order], named[order].view(np.uint64), level[order]
            at = np.repeat(np.arange(len(named)), level)
            step = np.arange(len(at)) - np.repeat(np.cumsum(level) - level, level) + 1
            places = _places(named[at], step, per_segment)
            of = segment[at]
            for a, b in _runs(of):
                made.setdefault(int(of[a]), np.zeros(per_segment, bool))[places[:, a:b]] = True
        for number, flags in made.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array(
                [np.packbits(flags, bitorder="little").tobytes()])], ["segment", "bits"])

    return (entries.mapInArrow(route, "segment int, entry long, level int").repartition("segment")
            .mapInArrow(build, "segment int, bits binary"))


MEASURED = "struct<n_tokens: long, n_known: long, logs: double, score: double, rare: array<long>>"


def measured(own: BloomModel, texts: pa.Array) -> pa.Array:
    """What the model knows of each text, and the keys of the words whose exact counts it lacks."""
    parts = []
    for block in W.blocks(texts):
        keys, bounds = tokens(W.split(block))
        distinct, inverse = np.unique(keys, return_inverse=True)
        at, hit = find(own.frequent_keys, distinct | np.uint64(1))
        logs = np.where(hit, np.log10(own.frequent_counts[at] + 1.0) if len(own.frequent_counts) else 0.0, 0.0)
        sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in
                (hit[inverse], logs[inverse], own.log10(keys, distinct, inverse), ~hit[inverse])]
        rare = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sums[3]))), pa.int32()),
                                        pa.array((keys[~hit[inverse]] | np.uint64(1)).view(np.int64)))
        parts.append(pa.StructArray.from_arrays([pa.array(np.diff(bounds)), *map(pa.array, sums[:3]), rare],
                                                ["n_tokens", "n_known", "logs", "score", "rare"]))
    return pa.concat_arrays(parts)


def _asked(texts: pa.ChunkedArray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries that texts need, in the order of the shelves that hold them, and where each shelf begins."""
    named = [np.zeros(0, np.uint64)]
    for block in W.blocks(pa.concat_arrays(texts.chunks)):
        keys, _ = tokens(W.split(block))
        named.append(np.unique(np.concatenate((entry(keys | np.uint64(1), WORD), entry(keys & _HIGH, REST), entry(pairs(keys), PAIR)))))
    named = np.unique(np.concatenate(named))
    shelf = segment_of(named, segments) // SHELF
    order = np.argsort(shelf, kind="stable")
    return named[order], np.searchsorted(shelf[order], np.arange(-(-segments // SHELF) + 1))


def _measured_by_segment(rows: DataFrame, model: BloomModel) -> DataFrame:
    """``(_row, _m)`` for a stored filter: each task looks up what all texts need from its segments.

    ``rows`` has ``_row`` and ``text``.  Texts ask in groups of neighbours, once for each entry and
    with one row for each shelf of segments.  An answer is one byte for each entry asked for, in
    the same order, so entries are sent one way only.
    """
    segments, per_segment = model.segments, model.per_segment
    shared = rows.sparkSession.sparkContext.broadcast(replace(model, stored=None))
    grouped = rows.select(F.shiftright("_row", 9).alias("group"), "_row", "text").groupBy("group")

    def ask(texts: pa.Table) -> pa.Table:
        named, begins = _asked(texts["text"], segments)
        shelves = np.flatnonzero(np.diff(begins))
        return pa.table({"shelf": pa.array(shelves.astype(np.int32)), "group": texts["group"].take(pa.array(np.zeros(len(shelves), np.int64))),
                         "entries": pa.array([named[begins[i]:begins[i + 1]].tobytes() for i in shelves], pa.binary())})

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bits = -1, np.zeros(0, np.uint8)
        for batch in batches:
            shelves, groups = batch.column("shelf").to_numpy(), batch.column("group").to_numpy()
            answers = []
            for i, shelf in enumerate(shelves):
                if shelf != held:
                    held, bits = shelf, np.zeros(SHELF * per_segment // 8, np.uint8)
                if groups[i] < 0:
                    at = (batch.column("segment")[i].as_py() - shelf * SHELF) * per_segment // 8
                    bits[at:at + per_segment // 8] = np.frombuffer(batch.column("bits")[i].as_buffer(), np.uint8)
                else:
                    named = np.frombuffer(batch.column("entries")[i].as_buffer(), np.uint64)
                    level = highest(bits, named, (segment_of(named, segments) - shelf * SHELF) * per_segment, per_segment)
                    answers.append(level.astype(np.uint8).tobytes())
            asked = groups >= 0
            yield pa.RecordBatch.from_arrays([pa.array(shelves[asked]), pa.array(groups[asked]), pa.array(answers, pa.binary())], ["shelf", "group", "levels"])

    def weigh(texts: pa.Table, found: pa.Table) -> pa.Table:
        named, begins = _asked(texts["text"], segments)
        level = np.zeros(len(named), np.int64)
        for shelf, levels in zip(found["shelf"].to_pylist(), found["levels"].to_pylist()):
            level[begins[shelf]:begins[shelf + 1]] = np.frombuffer(levels, np.uint8)
        order = np.argsort(named)
        own = replace(shared.value, told=(named[order], level[order]))
        return pa.table({"_row": texts["_row"], "_m": measured(own, pa.concat_arrays(texts["text"].chunks))})

    asked = grouped.applyInArrow(ask, "shelf int, group long, entries binary").withColumns(
        {"segment": F.lit(None).cast("int"), "bits": F.lit(None).cast("binary")})
    held = model.stored.select(F.floor(F.col("segment") / SHELF).cast("int").alias("shelf"), F.lit(-1).cast("long").alias("group"),
                               F.lit(None).cast("binary").alias("entries"), "segment", "bits")
    found = (held.unionByName(asked).repartition("shelf").sortWithinPartitions("shelf", "group")
             .mapInArrow(look, "shelf int, group long, levels binary"))
    return grouped.cogroup(found.groupBy("group")).applyInArrow(weigh, f"_row long, _m {MEASURED}")


def score(documents: DataFrame, training: DataFrame, most_bits: int = 1 << 30) -> DataFrame:
    """``documents`` without ``text``, with token counts and log10 probabilities of each whole text.

    ``score`` is the model's.  ``base_score`` is that of single tokens with one added to each exact
    count, and ``n_known`` the number of tokens that the training texts hold.  Exact counts of
    frequent words travel with the model; only the rare words of a text are joined with theirs.
    A null text is one end token.  A filter of over ``most_bits`` is looked up by segment, with the same scores.
    """
    model, exact = fit(training, most_bits)
    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    if model.stored is None:
        shared = documents.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf(MEASURED)
        def apply(texts: pa.Array) -> pa.Array:
            return measured(shared.value, texts)

        rows = numbered.withColumn("_m", apply("text")).drop("text")
    else:
        numbered = saved(numbered, "texts")
        rows = numbered.drop("text").join(_measured_by_segment(numbered, model), "_row")
    rows = saved(rows, "scores")
    rare = (rows.select("_row", F.explode("_m.rare").alias("key")).join(exact, "key").groupBy("_row")
            .agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs")))
    per_token = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return rows.join(rare, "_row", "left").select(
        *[c for c in documents.columns if c != "text"], F.col("_m.n_tokens").alias("n_tokens"),
        (F.col("_m.n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("_m.logs") + F.coalesce("_logs", F.lit(0.0)) - F.col("_m.n_tokens") * per_token).alias("base_score"),
        F.col("_m.score").alias("score"))
